"""Ingestion of uploaded files, either into the feeds' fixed schema or with schema evolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.csv_text import encode_column_name, decode_column_name
from welltally.plans.uploads import (
    FEED_FIELDS,
    TYPE_PARSERS,
    extra_fields,
    get_field,
    infer_columns,
    map_to_feed_columns,
    parse_data_lines,
)
from welltally.sources.archive import stream_uploads
from welltally.sources.lakehouse import Lakehouse, Table
from welltally.streaming.runner import run_available_now, add_batch_id
from welltally.tables import (
    MALFORMED_UPLOADS,
    MALFORMED_WIDE_UPLOADS,
    UPLOADS,
    WIDE_UPLOADS,
)

FIXED_COLUMNS = {
    **dict.fromkeys(("file_path", "feed", *FEED_FIELDS), "string"),
    "_rescued": "map<string,string>",
    "batch_id": "bigint",
}


def update_uploads(lake: Lakehouse, files: DataFrame) -> None:
    """Append the well-formed lines from the ``files`` stream and quarantine the malformed ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, df in _route_lines(batch_df).items():
            lake.replace_partitions(table, add_batch_id(df, batch_id))

    run_available_now(files, lake, UPLOADS, process_batch)
    if not lake.exists(MALFORMED_UPLOADS):
        for table, df in _route_lines(files).items():
            lake.declare(table, add_batch_id(df).dtypes)


def update_wide_uploads(lake: Lakehouse, files: DataFrame) -> None:
    """Append the well-formed lines from the ``files`` stream, evolving the schema as needed.

    Malformed lines are quarantined. Every new header name becomes a column, with no limit on names
    or column count. Its type is the narrowest that fits all its values in the first batch that has
    any, and never changes. Later values that don't fit go to ``_rescued`` as strings. The feeds'
    own fields remain strings, as everywhere in bronze. The schema is updated before a batch is
    written, so the columns already exist if the batch is replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _evolve_schema(lake, batch_df)
        typed_df = _parse_typed_lines(batch_df, _get_added_column_types(lake))
        malformed_df = _route_lines(batch_df)[MALFORMED_UPLOADS]
        lake.replace_partitions(WIDE_UPLOADS, add_batch_id(typed_df, batch_id))
        lake.replace_partitions(
            MALFORMED_WIDE_UPLOADS, add_batch_id(malformed_df, batch_id)
        )

    lake.declare(WIDE_UPLOADS, list(FIXED_COLUMNS.items()))
    run_available_now(files, lake, WIDE_UPLOADS, process_batch)


def _route_lines(files: DataFrame) -> dict[Table, DataFrame]:
    lines = parse_data_lines(files)
    malformed_df = lines.filter("fields IS NULL").selectExpr(
        "file_path", "feed", "line_no + 1 AS data_line_no", "line"
    )
    return {UPLOADS: map_to_feed_columns(lines), MALFORMED_UPLOADS: malformed_df}


def _get_added_column_types(lake: Lakehouse) -> dict[str, str]:
    """Return the data type of each column added by schema evolution, keyed by header name."""
    dtypes = lake.read(WIDE_UPLOADS).dtypes
    return {
        decode_column_name(name): dtype
        for name, dtype in dtypes
        if name not in FIXED_COLUMNS
    }


def _evolve_schema(lake: Lakehouse, files: DataFrame) -> None:
    inferred_df = infer_columns(
        files, by=(), skip=[*FEED_FIELDS, *_get_added_column_types(lake)]
    ).filter("n_values > 0")
    new_columns = sorted(inferred_df.select("column_name", "inferred_type").collect())
    lake.add_columns(
        WIDE_UPLOADS,
        [
            (encode_column_name(name, FIXED_COLUMNS), dtype)
            for name, dtype in new_columns
        ],
    )


def _parse_typed_lines(files: DataFrame, added: dict[str, str]) -> DataFrame:
    column_names = {name: encode_column_name(name, FIXED_COLUMNS) for name in added}
    lines = (
        parse_data_lines(files)
        .filter("fields IS NOT NULL")
        .select(
            "file_path",
            "feed",
            *(
                get_field(name).alias(column_names.get(name, name))
                for name in (*FEED_FIELDS, *added)
            ),
            extra_fields().alias("_rescued"),
        )
        .withColumns(
            {
                column_names[name]: _cast_column(column_names[name], dtype)
                for name, dtype in added.items()
            }
        )
    )
    parsed_names = (
        F.when(F.col(column).isNotNull(), name) for name, column in column_names.items()
    )
    rescued_entries = F.filter(
        "_rescued", lambda entry: ~F.array_contains("_placed", entry["name"])
    )
    return (
        lines.withColumn("_placed", F.array_compact(F.array(*parsed_names)))
        .withColumn(
            "_rescued",
            F.when(F.size(rescued_entries) > 0, F.map_from_entries(rescued_entries)),
        )
        .drop("_placed")
    )


def _cast_column(name: str, dtype: str) -> Column:
    return TYPE_PARSERS[dtype](f"`{name}`") if dtype in TYPE_PARSERS else F.col(name)


def upload_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed lines of all archived uploads, mapped to feed columns by name."""
    lake = Lakehouse.scratch(spark)
    update_uploads(lake, stream_uploads(spark, data_dir))
    return lake.read(UPLOADS).drop("batch_id")


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived uploads, evolving the feeds' base schema, and return the bronze table."""
    lake = Lakehouse.scratch(spark)
    update_wide_uploads(lake, stream_uploads(spark, data_dir))
    return (
        lake.read(WIDE_UPLOADS)
        .withColumn("_rescued", F.to_json("_rescued"))
        .drop("batch_id")
    )
