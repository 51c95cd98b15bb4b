"""Read corpus tables and normalize their rows into documents with unique IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace: space and the control characters from tab to CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts last.

    Only the IDs are shuffled unless there are duplicates.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", F.to_json(row)))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (null becomes empty), then apply :func:`deduplicate_by_id`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text))


def replace_text_column(docs: DataFrame, text: Column) -> list[Column]:
    """Return the columns of ``docs`` with ``text`` replaced; they stay unambiguous after a join."""
    return [
        text.alias(name) if name == "text" else docs[f"`{name}`"]
        for name in docs.columns
    ]


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    The result is false for a null ID.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
