"""Reconstruct email or forum threads from quoted text, and format them for chat training.

These messages often lack reply headers, but quote their parent with `>` prefixes. Each sentence is normalised, hashed
and tagged with its quote level. Joining quoted sentences to the messages where they first appeared identifies each
reply's parent. The parent links determine the threads and their order, and the quoted text is dropped.
"""

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.llm.arrays import Batches, slice_batches
from yieldloom.llm.corpus import deduplicate_by_id
from yieldloom.llm.numbering import add_row_index
from yieldloom.llm.staging import ScratchSpace
from yieldloom.session import repartition_small_input

CHATML_TURN = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"

_LINE_BREAK = re.compile(r"\r\n?|\n")
_QUOTE_PREFIX = re.compile(r"(?: {0,3}>)*+")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$", re.IGNORECASE
)
# The separator that email clients insert above a message quoted without `>`, in English, German, French and Spanish.
_SEPARATOR = re.compile(
    r"\s*+--++\s*(?:original message|ursprüngliche nachricht|message d'origine|mensaje original)\s*--",
    re.IGNORECASE,
)
_HEADER = re.compile(
    r"\s*+(?:from|sent|date|to|cc|subject|von|gesendet|an|betreff|de|envoyé|à|objet|enviado|para|asunto)\s?:",
    re.IGNORECASE,
)
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]|\n\s*\n")
_WORD = re.compile(r"\w+")
_CODE_FENCE = "```"
_CONTROL_TOKEN_START = r"<(?=\|\w++\|>)"
_PASSAGES_TYPE = pa.list_(
    pa.struct([("level", pa.int32()), ("digest", pa.binary()), ("length", pa.int32())])
)


def _iter_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    separator_depths = []
    in_code = False
    in_header = False
    for line in _LINE_BREAK.split(text):
        prefix = "" if in_code else _QUOTE_PREFIX.match(line).group()
        prefix_depth = prefix.count(">")
        content = line[len(prefix) :]
        while separator_depths and separator_depths[-1] > prefix_depth:
            separator_depths.pop()
            in_header = False
        if not in_code and _SEPARATOR.match(content):
            separator_depths.append(prefix_depth)
            in_header = True
        elif not (in_header and _HEADER.match(content)):
            level = prefix_depth + len(separator_depths)
            in_header = False
            in_code ^= level == 0 and content.count(_CODE_FENCE) % 2 == 1
            yield level, content


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and its content without the quote prefix.

    Each `>` adds one level. A separator such as "--- Original Message ---" also adds one until the end of the enclosing
    message or quote. Separators and their header fields are dropped, as are attribution lines such as "Kim wrote:" that
    introduce a deeper quote. Quote markers inside unquoted fenced code blocks are treated as literal text.
    """
    lines, last_nonblank = [], None
    for level, content in _iter_quote_levels(text):
        if content.strip():
            if (
                last_nonblank is not None
                and lines[last_nonblank][0] < level
                and _ATTRIBUTION.search(lines[last_nonblank][1])
            ):
                del lines[last_nonblank]
            last_nonblank = len(lines)
        lines.append((level, content))
    return lines


def _iter_normalised_sentences(block: str) -> Iterator[str]:
    """Yield a block's sentences, normalised to ignore line wrapping, case and punctuation."""
    for sentence in _SENTENCE_END.split(block):
        if words := _WORD.findall(unicodedata.normalize("NFKC", sentence).casefold()):
            yield " ".join(words)


def _parse_message(
    text: str, channel: str | None
) -> tuple[str, list[tuple[int, bytes, int]]]:
    """Return the unquoted text and all distinct sentences as (level, digest, length). Digests are scoped by channel."""
    unquoted_blocks, passages = [], set()
    for level, lines in groupby(parse_quote_levels(text), key=lambda line: line[0]):
        block = "\n".join(content for _, content in lines)
        if level == 0 and block.strip():
            unquoted_blocks.append(block.strip("\n"))
        for sentence in _iter_normalised_sentences(block):
            digest = hashlib.blake2b(
                f"{channel!r} {sentence}".encode(), digest_size=16
            ).digest()
            passages.add((level, digest, len(sentence)))
    return "\n\n".join(unquoted_blocks), sorted(passages)


def _parse_messages(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        unquoted, passages = zip(
            *map(
                _parse_message, batch["text"].to_pylist(), batch["channel"].to_pylist()
            ),
            strict=True,
        )
        parsed = batch.drop_columns("text").append_column(
            "text", pa.array(unquoted, pa.string())
        )
        yield parsed.append_column("passages", pa.array(passages, _PASSAGES_TYPE))


def _find_parents(parsed: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (`message_id`, `parent_id`) rows. A parent always precedes its reply, so the graph is acyclic."""
    passages = parsed.select(
        F.struct("sent", "message_id").alias("message"), F.inline("passages")
    )
    originals = scratch.stage(
        passages.filter("level = 0")
        .groupBy("digest")
        .agg(F.min("message").alias("original"))
    )
    quoted = (
        passages.filter("level > 0")
        .join(originals, "digest")
        .filter(F.col("original") < F.col("message"))
    )
    candidates = quoted.groupBy("message.message_id", "original", "level").agg(
        F.sum("length").alias("length")
    )
    best_candidate = F.max(F.struct(-F.col("level"), "length", "original"))
    return candidates.groupBy("message_id").agg(
        best_candidate["original"]["message_id"].alias("parent_id")
    )


def _resolve_threads(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add each reply's `thread_id` and `depth`, using pointer jumping to find the thread's root."""
    replies = scratch.stage(
        parents.selectExpr(
            "*", "parent_id AS thread_id", "1L AS depth", "false AS at_root"
        )
    )
    while not (unresolved := replies.filter("NOT at_root")).isEmpty():
        ancestors = replies.select(
            F.col("message_id").alias("thread_id"), F.struct("*").alias("above")
        )
        updated = unresolved.join(ancestors, "thread_id", "left").selectExpr(
            "message_id",
            "parent_id",
            "coalesce(above.thread_id, thread_id) AS thread_id",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.at_root, true) AS at_root",
        )
        replies = scratch.stage(
            updated.union(replies.filter("at_root")).hint("rebalance")
        )
    return replies.drop("at_root")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Infer each message's parent from its quoted text, and order the messages within each thread.

    `messages` has an integer `message_id`, a `channel` that scopes quote matching, a sortable `sent`, a `role` and a
    `text`. A sentence's original is the first message in the channel that contains it unquoted. The parent is the
    earlier original quoted at the lowest level, with ties broken by greatest quoted length and then by recency.

    The result has one row per message with these columns, with quotes stripped from `text`, plus `parent_id`,
    `thread_id` (the root message's id), `depth` and `turn`, a zero-based index ordered by depth, time and id. A reply
    therefore always follows its parent.

    A message with no matched quotes starts a thread. Null text is treated as empty, and long text is not truncated.
    Null channels form one channel, null times sort first, and equal times are ordered by id. Rows with a null id are
    dropped, duplicate ids keep the row with the greatest text, and other columns are ignored. Empty input returns an
    empty result.
    """
    normalised = messages.select(
        F.col("message_id").cast("long"),
        F.col("channel").cast("string"),
        "sent",
        F.col("role").cast("string"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    deduplicated = repartition_small_input(
        deduplicate_by_id(normalised, "message_id", "text", "channel", "sent", "role")
    )
    schema = f"{deduplicated.schema.toNullable().toDDL()}, passages array<struct<level: int, digest: binary, length: int>>"
    with ScratchSpace(messages.sparkSession, "quotations") as scratch:
        parsed = scratch.stage(deduplicated.mapInArrow(_parse_messages, schema))
        linked = parsed.drop("passages").join(
            _resolve_threads(_find_parents(parsed, scratch), scratch),
            "message_id",
            "left",
        )
        root_defaults = {
            "thread_id": F.coalesce("thread_id", "message_id"),
            "depth": F.coalesce("depth", F.lit(0)),
        }
        return add_row_index(
            linked.withColumns(root_defaults),
            ["thread_id"],
            ["depth", "sent", "message_id"],
            "turn",
        )


def _escape_control_tokens(column: Column) -> Column:
    return F.regexp_replace(column, _CONTROL_TOKEN_START, "< ")


def format_chats(
    linked: DataFrame, turns_per_part: int = 256, template: str = CHATML_TURN
) -> DataFrame:
    """Render the threads from `link_quotations` with a chat template that takes a role and a text.

    The result has the columns `thread_id`, `part`, `channel`, `n_turns`, `message_ids`, `text` and `spans`. Each span
    holds a message's `role` and its `start` and `end` character offsets, so that a trainer can mask the loss by role.
    Threads longer than `turns_per_part` are split into parts, which limits row size without dropping turns.

    A null role defaults to the user. A quote-only message appears in `message_ids` but has no text or span. Control
    tokens such as `<|im_end|>` in a message or role are escaped with a space after the `<` to prevent turn injection.
    """
    if turns_per_part < 1 or template.count("%") != 2 or template.count("%s") != 2:
        raise ValueError(
            "turns_per_part must be positive, and the template needs %s twice and no other %"
        )
    part_keys = ["thread_id", "part", "channel"]
    template_suffix = template.rpartition("%s")[2]
    messages = linked.select(
        "thread_id",
        F.expr(f"turn div {turns_per_part:d}").alias("part"),
        "channel",
        "turn",
        "message_id",
        _escape_control_tokens(F.coalesce("role", F.lit(DEFAULT_ROLE))).alias("role"),
        _escape_control_tokens(F.col("text")).alias("text"),
    )
    has_text = F.col("text") != ""
    rendered = F.when(has_text, F.format_string(template, "role", "text"))
    end = F.sum(F.length(rendered)).over(
        Window.partitionBy(*part_keys).orderBy("turn")
    ) - len(template_suffix)
    span = F.when(
        has_text,
        F.struct("role", (F.col("end") - F.length("text")).alias("start"), "end"),
    )
    turn = F.struct("turn", "message_id", rendered.alias("text"), span.alias("span"))
    parts = (
        messages.withColumn("end", end)
        .groupBy(*part_keys)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    return parts.select(
        *part_keys,
        F.size("turns").cast("long").alias("n_turns"),
        F.col("turns.message_id").alias("message_ids"),
        F.array_join("turns.text", "").alias("text"),
        F.array_compact("turns.span").alias("spans"),
    )
