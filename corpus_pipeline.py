"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory, which
also contains ``labels`` and ``benchmark``. All stages but the last preserve their input columns.
Null and empty texts pass every filter. From the second stage on, rows with a null ``doc_id`` are
dropped and rows are deduplicated by ``doc_id``, keeping the maximum ``text`` value.

    spark-submit corpus_pipeline.py CORPUS_FOLDER TARGET_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.llm.corpus import read_table
from welltally.llm.decontamination import drop_contaminated
from welltally.llm.jaccard import drop_near_duplicates
from welltally.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    tokenize_and_split,
    pack,
)
from welltally.llm.suffix_dedup import remove_repeated_spans
from welltally.llm.tokenizing import resolve_tokenizer_path
from welltally.llm.toxicity import drop_toxic, train_from_stored_labels
from welltally.llm.workspace import Workspace, materialize_result
from welltally.session import build_session


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    return drop_toxic(docs, train_from_stored_labels(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings and drop documents that become empty as a result."""
    deduplicated_df = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs and its position in a sequence of at most 4,096 tokens."""
    chunks_df = tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER))
    return pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_substrings),
    ("decontamination", remove_contaminated_documents),
    ("best_fit_packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in filter_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return materialize_result(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("target", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.target)


if __name__ == "__main__":
    main()
