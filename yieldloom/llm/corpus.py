"""Input normalization shared by all operators.

Operators read only the specified columns, so other column names cannot conflict. Rows with a null id are dropped
because the output could not reference them. Rows are deduplicated by id, keeping the greatest value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.session import repartition_small_input


def deduplicate_by_id(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Keep one row per non-null id: the greatest by the `order_by` columns, with nulls ranked lowest.

    Checks the id column for duplicates first, to avoid shuffling full rows when ids are already unique.
    """
    valid_rows = df.filter(F.col(id_column).isNotNull())
    if (
        valid_rows.groupBy(F.col(id_column).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return valid_rows
    max_row = F.max_by(F.struct("*"), F.struct(*order_by)).alias("row")
    return valid_rows.groupBy(F.col(id_column).alias("id")).agg(max_row).select("row.*")


def texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one (`doc_id`, `text`) row per document, replacing null text with an empty string."""
    corpus = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    return repartition_small_input(deduplicate_by_id(corpus, "doc_id", "text"))


def total_bytes(corpus: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
