"""Parsing, auditing and schema inference for contractor CSV uploads with varying headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.csv_text import split_fields, split_lines
from welltally.functions.parsing import parse_date, parse_integer, parse_number
from welltally.operators.salting import with_group_extreme
from welltally.sources.archive import read_uploads
from welltally.sources.feeds import FEEDS
from welltally.sources.scratch import checkpoint

FEED_FIELDS = tuple(dict.fromkeys(name for feed in FEEDS for name in feed.fields))
# Narrowest type first. A column that matches none of them is inferred as a string.
TYPE_PARSERS = {"bigint": parse_integer, "double": parse_number, "date": parse_date}


def parse_files(uploads: DataFrame) -> DataFrame:
    """Add each file's parsed header and its ``data_lines``.

    ``names`` is the header, or null if it is missing or malformed. ``header_columns`` holds each
    distinct name with its first position, and ``extra_columns`` those not in any feed's schema.
    """
    header_columns = """transform(array_distinct(names), name ->
        named_struct('name', name, 'position', int(array_position(names, name)) - 1))"""
    return (
        uploads.withColumn("lines", split_lines(F.col("csv_text")))
        .withColumn("header", split_fields(F.get("lines", 0)))
        .selectExpr(
            *uploads.columns,
            "transform(header, name -> lower(trim(name))) AS names",
            "slice(lines, 2, size(lines)) AS data_lines",
        )
        .withColumn("header_columns", F.expr(header_columns))
        .withColumn("extra_columns", _header_columns_excluding(FEED_FIELDS))
    )


def parse_data_lines(uploads: DataFrame) -> DataFrame:
    """Return one row per data line, with ``fields`` aligned to the header, or null if malformed."""
    return _explode_lines(parse_files(uploads)).filter("line IS NOT NULL")


def get_field(name: str) -> Column:
    """Return the first field called ``name``, or null if it is empty or missing.

    Applies to the output of :func:`parse_data_lines`.
    """
    position = F.array_position("names", name).cast("int") - 1
    return F.nullif(F.get("fields", position), F.lit(""))


def extra_fields() -> Column:
    """Return the non-empty fields not in any feed's schema, as ``name`` and ``value`` structs.

    Applies to the output of :func:`parse_data_lines`.
    """
    name_value_pairs = """transform(extra_columns, extra ->
        named_struct('name', extra.name, 'value', get(fields, extra.position)))"""
    return F.expr(f"filter({name_value_pairs}, extra -> extra.value != '')")


def map_to_feed_columns(lines: DataFrame) -> DataFrame:
    """Map well-formed lines to the feed columns, rescuing unknown columns into ``extra_fields``."""
    extras = F.transform(
        extra_fields(), lambda pair: F.concat_ws("=", pair["name"], pair["value"])
    )
    return lines.filter("fields IS NOT NULL").select(
        "file_path",
        "feed",
        *(get_field(name).alias(name) for name in FEED_FIELDS),
        F.nullif(F.array_join(extras, ";"), F.lit("")).alias("extra_fields"),
    )


def audit_files(uploads: DataFrame) -> DataFrame:
    """Report each file's well-formed and malformed line counts and its missing and extra columns.

    For a duplicate file, ``copy_of`` is the earliest file with the same content.
    """
    with_counts = parse_files(uploads).withColumn(
        "good_lines", _count_well_formed_lines()
    )
    expected_cols = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, F.lit(list(feed.fields)))
            for feed in FEEDS
        ),
        F.array(),
    )
    actual_cols = F.coalesce("names", F.array())
    files = checkpoint(
        with_counts.select(
            "file_path",
            "feed",
            "good_lines",
            F.expr("size(data_lines) - good_lines AS malformed_lines"),
            _format_name_list(F.array_except(expected_cols, actual_cols)).alias(
                "missing_columns"
            ),
            _format_name_list(F.array_except(actual_cols, expected_cols)).alias(
                "extra_columns"
            ),
            F.struct("landed_at", "file_path").alias("arrival"),
            F.sha2("csv_text", 256).alias("digest"),
        )
    )
    # Salt by file path: the digest is skewed when many files share content, such as empty files.
    return (
        with_group_extreme(
            files, "original", F.min, "arrival", by="digest", spread="file_path"
        )
        .withColumn("copy_of", F.nullif("original.file_path", "file_path"))
        .drop("arrival", "digest", "original")
    )


def infer_columns(
    uploads: DataFrame, by: Sequence[str] = ("feed",), skip: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column not in ``skip``."""
    files = (
        parse_files(uploads)
        .withColumn("wanted", _header_columns_excluding(skip))
        .withColumn(
            "data_lines", F.expr("CASE WHEN array_size(wanted) > 0 THEN data_lines END")
        )
    )
    values = (
        _explode_lines(files)
        # Use inline_outer: with plain inline, Spark would infer a filter that re-splits every file.
        .selectExpr(
            *by,
            "coalesce(line_no, 0) = 0 AS opens_file",
            "fields",
            "inline_outer(wanted)",
        )
        .filter("name IS NOT NULL")
        .withColumn("value", F.expr("nullif(get(fields, position), '')"))
    )
    matching_types = (
        F.when(
            (F.count(parse("value")) == F.count("value")) & (F.count("value") > 0),
            data_type,
        )
        for data_type, parse in TYPE_PARSERS.items()
    )
    return values.groupBy(*by, F.col("name").alias("column_name")).agg(
        F.count_if("opens_file").alias("n_files"),
        F.count("value").alias("n_values"),
        F.coalesce(*matching_types, F.lit("string")).alias("inferred_type"),
    )


def _header_columns_excluding(excluded: Sequence[str]) -> Column:
    return F.filter(
        "header_columns", lambda column: ~column["name"].isin(list(excluded))
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per data line. A file with none keeps one row with a null line."""
    fields_if_well_formed = (
        "CASE WHEN array_size(fields) = array_size(names) THEN fields END"
    )
    return (
        files.select("*", F.posexplode_outer("data_lines").alias("line_no", "line"))
        # The generator blocks predicate pushdown; with a projection, each filter would re-split the line.
        .withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))
        .withColumn("fields", F.expr(fields_if_well_formed))
        .drop("csv_text", "data_lines")
    )


def _count_well_formed_lines() -> Column:
    num_columns = F.array_size("names")
    well_formed = F.filter(
        "data_lines", lambda line: F.array_size(split_fields(line)) == num_columns
    )
    return F.size(well_formed).cast("bigint")


def _format_name_list(names: Column) -> Column:
    return F.when(F.size(names) > 0, F.array_join(F.sort_array(names), ","))


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation report for every uploaded file."""
    return audit_files(read_uploads(spark, data_dir))


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's columns and types from all of its uploaded files."""
    return infer_columns(read_uploads(spark, data_dir))
