"""Readers and writers for the landing zone, which has one folder of source CSV files per feed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from welltally.errors import MissingInputError
from welltally.functions.csv_text import (
    encode_column_name,
    parse_header,
    split_blocks,
    split_fields,
    split_lines,
    split_records,
)
from welltally.session import LOW_MEMORY_TASK_CONF, temporary_conf_defaults
from welltally.sources.feeds import (
    METADATA_COLUMNS,
    LINEAGE_COLUMNS,
    UPLOAD_SCHEMA,
    Feed,
)
from welltally.sources.files import HadoopPath
from welltally.sources.streams import build_file_stream_reader

# RFC 4180 with a header; leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stored lines repeat their file name and timestamp, so even the fastest level compresses well.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Quoted fields may contain line breaks, so files are not splittable. Keep output files small.
MAX_ROWS_PER_FILE = 200_000
MIN_ROWS_PER_FILE = 10_000
FILES_PER_CORE = 3
# Sibling of the feed folders; holds Parquet files containing the uploaded CSV files of all feeds.
UPLOAD_FOLDER = "uploaded"


@dataclass(frozen=True)
class LandingZone:
    """Landing zone location and layout. Pass a plain path instead to use the defaults.

    ``folders`` overrides a feed's subfolder, which defaults to the feed name. Set ``one_line_rows``
    only if no field contains a line break and all files in a folder share one header; this allows
    a large file to be split across tasks.
    """

    path: str
    folders: Mapping[Feed, str] = field(default_factory=dict)
    one_line_rows: bool = False


Source = str | LandingZone


def get_feed_folder(spark: SparkSession, source: Source, feed: Feed) -> HadoopPath:
    """Return the feed's landing folder in ``source``."""
    landing = _as_landing_zone(source)
    return HadoopPath(spark, landing.path) / landing.folders.get(feed, feed.name)


def write_landing_lines(lines: DataFrame, source: Source, feed: Feed) -> None:
    """Append stored ``lines`` to the feed's folder, in enough gzip files to use every core."""
    target_file_count = (
        FILES_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(
        max(lines.count() // target_file_count, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE
    )
    write_feed_csv(lines, source, feed, "append", rows_per_file, **GZIP_OPTIONS)


def write_feed_csv(
    rows: DataFrame,
    source: Source,
    feed: Feed,
    mode: str,
    rows_per_file: int = MAX_ROWS_PER_FILE,
    **options: str,
) -> None:
    """Write ``rows`` to the feed's folder as CSV files, each with a header."""
    writer = rows.write.options(
        **CSV_OPTIONS,
        timestampFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=rows_per_file,
        **options,
    )
    with temporary_conf_defaults(rows.sparkSession, LOW_MEMORY_TASK_CONF):
        writer.csv(get_feed_folder(rows.sparkSession, source, feed).path, mode=mode)


def read_feed_csv(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read the feed's CSV files as string columns. Headers must match the feed's schema."""
    reader = spark.read.schema(_build_string_schema(feed.fields)).options(**CSV_OPTIONS)
    return reader.csv(get_feed_folder(spark, source, feed).path, enforceSchema=False)


def write_landing_uploads(uploads: DataFrame, source: Source) -> None:
    """Append ``uploads`` (``csv_uploads`` schema) to ``source`` for the feeds to ingest."""
    uploads.write.parquet(
        f"{_as_landing_zone(source).path}/{UPLOAD_FOLDER}", mode="append"
    )


def stream_feed_lines(
    spark: SparkSession, source: Source, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each ``line`` of the feed's new files and uploads, split but not mapped to columns.

    ``names`` is the file's header and ``new_names`` lists the header columns not in the feed's
    schema. ``fields`` is null if the line has malformed quoting or its field count differs from the
    header's. A file with no data lines yields one row with a null ``line``.
    """
    landing = _as_landing_zone(source)
    folder = get_feed_folder(spark, source, feed)
    if not folder.exists():
        raise MissingInputError(f"The {feed.name} feed has no folder at {folder.path}.")
    text_df = (
        build_file_stream_reader(spark, "value string", files_per_batch)
        .text(
            folder.path, wholetext=not landing.one_line_rows, recursiveFileLookup=True
        )
        .select(
            "value",
            "_metadata.file_path",
            "_metadata.file_modification_time",
            F.lit(True),
        )
        .toDF("csv_text", "file_path", "landed_at", "states_lineage")
    )
    # Use a glob so that the upload folder does not have to exist.
    uploads = (
        build_file_stream_reader(spark, UPLOAD_SCHEMA, files_per_batch)
        .parquet(f"{landing.path}/{{{UPLOAD_FOLDER}}}")
        .filter(F.col("feed") == feed.name)
        .selectExpr("csv_text", "file_path", "landed_at", "false AS states_lineage")
    )
    if landing.one_line_rows:
        lines = _split_with_shared_header(text_df, folder, feed)
    else:
        lines = _split_with_per_file_header(text_df, feed)
    return (
        lines.unionByName(_explode_upload_lines(uploads, feed))
        # The explode blocks predicate pushdown; otherwise each filter would split the line again.
        .withColumn(
            "fields", F.explode(F.array(split_fields(F.col("line"))))
        ).withColumn(
            "fields", F.when(_matches_header_length(F.col("fields")), F.col("fields"))
        )
    )


def to_raw_rows(
    lines: DataFrame, feed: Feed, new_names: Iterable[str] = ()
) -> DataFrame:
    """Convert well-formed :func:`stream_feed_lines` output to raw rows.

    ``_source`` holds the file path, and empty or missing fields become null. ``source_file`` and
    ``landed_at`` fall back to the file's path and modification time if the CSV does not provide
    them. Uploads always use their own path and timestamp.
    """

    def get_field(name: str) -> Column:
        return F.get("fields", F.array_position("names", name).cast("int") - 1)

    def get_lineage_field(name: str) -> Column:
        return F.when(F.col("states_lineage"), get_field(name))

    new_column_aliases = {
        name: encode_column_name(name, (*feed.columns, *METADATA_COLUMNS))
        for name in new_names
    }
    return lines.filter("fields IS NOT NULL").select(
        *(F.nullif(get_field(name), F.lit("")).alias(name) for name in feed.fields),
        F.coalesce(get_lineage_field("source_file"), "file_path").alias("source_file"),
        F.coalesce(
            get_lineage_field("landed_at").try_cast("timestamp"), "landed_at"
        ).alias("landed_at"),
        F.col("file_path").alias("_source"),
        *(
            F.nullif(get_field(name), F.lit("")).alias(column)
            for name, column in new_column_aliases.items()
        ),
    )


def stream_feed_csv(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Stream the well-formed lines of the feed's new files, mapped to the feed's columns."""
    return to_raw_rows(stream_feed_lines(spark, source, feed), feed)


def stream_upload_folder(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files under ``source/<feed>/``, one row each, in the ``csv_uploads`` schema."""
    folder = HadoopPath(spark, source).qualified()
    feed_segment_index = len([part for part in folder.path.split("/") if part])
    files_df = build_file_stream_reader(spark, "value string", files_per_batch).text(
        folder.path, wholetext=True, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "_metadata.file_path AS file_path",
        f"split(_metadata.file_path, '/+')[{feed_segment_index}] AS feed",
        "_metadata.file_modification_time AS landed_at",
        "value AS csv_text",
    )


def _as_landing_zone(source: Source) -> LandingZone:
    return LandingZone(source) if isinstance(source, str) else source


def _matches_header_length(fields: Column) -> Column:
    return F.coalesce(F.array_size(fields) == F.array_size("names"), F.lit(False))


def _new_column_names(feed: Feed) -> Column:
    lineage_names = F.when(
        F.col("states_lineage"), F.lit(list(LINEAGE_COLUMNS))
    ).otherwise(F.array())
    return F.array_except("names", F.concat(F.lit(list(feed.fields)), lineage_names))


def _add_header_columns(files_df: DataFrame, header: Column, feed: Feed) -> DataFrame:
    return files_df.withColumn("names", parse_header(header)).withColumn(
        "new_names", _new_column_names(feed)
    )


def _explode_upload_lines(uploads: DataFrame, feed: Feed) -> DataFrame:
    split_df = uploads.withColumn("lines", split_lines(F.col("csv_text")))
    return (
        _add_header_columns(split_df, F.get("lines", 0), feed)
        .withColumn("line", F.explode_outer(F.slice("lines", 2, F.array_size("lines"))))
        .drop("csv_text", "lines")
    )


def _split_with_per_file_header(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Split each file into records, one block at a time to limit memory use."""
    split_df = files_df.withColumn("blocks", split_blocks(F.col("csv_text")))
    data_records = F.filter(
        split_records(F.col("block")), lambda _, i: i + F.col("block_no") > 0
    )
    return (
        _add_header_columns(split_df, F.get(split_records(F.get("blocks", 0)), 0), feed)
        .select("*", F.posexplode_outer("blocks").alias("block_no", "block"))
        # A lambda keeps the generator out of codegen, which would buffer a whole file's rows.
        .withColumn(
            "line",
            F.explode_outer(
                F.flatten(F.transform(data_records, _split_malformed_record))
            ),
        )
        .drop("csv_text", "blocks", "block_no", "block")
    )


def _split_malformed_record(record: Column) -> Column:
    """Split a malformed multiline record into lines so that each is parsed separately.

    Two stray quotes can make the lines between them look like a single quoted field.
    """
    is_malformed = record.contains("\n") & ~_matches_header_length(split_fields(record))
    return F.when(is_malformed, split_lines(record)).otherwise(F.array(record))


def _split_with_shared_header(
    lines: DataFrame, folder: HadoopPath, feed: Feed
) -> DataFrame:
    """Apply one header to all files in ``folder`` and drop the header lines.

    A task reading a mid-file split cannot see that file's header, so a mismatch fails the stream.
    """
    line = F.get(split_lines(F.col("csv_text")), 0)
    header = list(feed.fields)
    if sample_file := folder.any_data_file():
        first_line_df = (
            folder.spark.read.text(sample_file.path)
            .toDF("csv_text")
            .filter(line.isNotNull())
            .limit(1)
        )
        header = (first_line_df.select(parse_header(line)).first() or [header])[0]
    expected_header = F.lit(header).cast("array<string>")
    mismatch_error = F.raise_error(
        F.format_string("%s has another header than its folder.", "file_path")
    )
    candidate_header = F.when(
        F.lower("line").contains("fecha"), parse_header(F.col("line"))
    )
    is_data = F.when(candidate_header == expected_header, False).when(
        F.array_contains(candidate_header, "fecha"), mismatch_error
    )
    return (
        lines.withColumns({"names": expected_header, "line": line})
        .filter(is_data.otherwise(True))
        .withColumn("new_names", _new_column_names(feed))
        .drop("csv_text")
    )


def _build_string_schema(names: tuple[str, ...]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
