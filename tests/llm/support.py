"""Synthetic text, edge-case DataFrames, and reference word splitting and shingling."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE",
    "just four short words",
    "Just  four\tshort\nwords ",
    "ÉCOLE école no\u00a0break \x00nul\x00 😀😀 你好世界",
    "12 34 ... !!! ###",
]
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "count size digest token tokens start end spans piece length ids offset sequence_id score kept "
    "n_words words weight item_id license directory lang_pred row text.length"
).split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Return ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame in up to three partitions, with dict keys or list indices as IDs."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def make_edge_case_documents_df(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    """Build a documents DataFrame with duplicate rows, a null ID and conflicting column names."""
    rows = [
        *enumerate(texts),
        *enumerate(texts),
        (len(texts) - 1, None),
        (None, texts[-1]),
    ]
    conflicting_exprs = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.selectExpr("*", *conflicting_exprs)


def read_archive_texts(archive: str | Path) -> dict[int, str | None]:
    """Return an archive's document texts keyed by ``doc_id``."""
    table = pq.read_table(f"{archive}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    num_shingles = max(len(words) - width + 1, min(len(words), 1))
    return [tuple(words[start : start + width]) for start in range(num_shingles)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
