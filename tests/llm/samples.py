"""Small edge-case corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir, read_pandas
from yieldloom.session import create_small_dataframe

Rows = Sequence[tuple[int | None, str | None]]

# Extra columns whose names collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "spans",
    "start",
    "key",
    "count",
    "ids",
    "group",
    "shard",
    "language",
    "sections",
    "row",
    "digest",
    "id",
)
_SYLLABLES = ("ka", "lo", "mi", "tur", "é", "ßen", "日", "Or", "'s", "7", "😀", ",")


def words(seed: int, count: int) -> list[str]:
    """Generate random words with UTF-8 characters of one to four bytes."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace up to `n_edits` randomly chosen words in the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_rows() -> Rows:
    """Build rows with exact and near duplicates, shared passages, periodic, long and null texts, and null and duplicate ids."""
    base = random_text(1, 150)
    passage = random_text(2, 60)
    texts = [
        base,
        base,
        None,
        "",
        " \t\n",
        "one",
        random_text(3, 12),
        random_text(3, 12),
        random_text(4, 13),
        random_text(4, 13),
    ]
    texts += [replace_random_words(base, seed, seed % 5 + 1) for seed in range(12)]
    texts += [
        f"{random_text(100 + seed, seed)} {passage}\n{random_text(200 + seed, 9)}"
        for seed in range(25)
    ]
    texts += [
        base.replace(" ", " \t\x0b"),
        base.replace(" ", " "),
        f"{random_text(5, 40)} and again {random_text(5, 40)}",
    ]
    texts += [
        "a" * 700,
        "ab " * 300,
        "ab " * 20,
        "é" * 49,
        "é" * 50,
        "é" * 51,
        "x\0y <|endoftext|> İ ΟΔΟΣ é",
    ]
    texts += [f"{random_text(6, 45_000)} {passage}"]
    ids = random.Random(0).sample(range(-20, 500), len(texts) - 1) + [2**62]
    rows = list(zip(ids, texts, strict=True))
    return [
        *rows,
        rows[0],
        (ids[5], "an earlier version"),
        (ids[6], None),
        (None, base),
    ]


def expected_documents(rows: Rows) -> dict[int, str]:
    """Deduplicate rows as the operators do: keep the maximum text per non-null id, sorted by id. Null texts become empty."""
    valid_rows = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    return {doc_id: text.decode() for doc_id, text in valid_rows}


def create_dataframe(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a multi-partition DataFrame from the rows, with extra columns to test name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def sample_documents(scale: str = "sf0.001") -> dict[int, str]:
    """Load the texts of the sample `documents` table, keyed by id."""
    return expected_documents(
        list(
            read_pandas(data_dir(scale), "documents")[["doc_id", "text"]].itertuples(
                index=False
            )
        )
    )
