"""Tests for how the library handles the configuration of a caller-provided SparkSession."""

from __future__ import annotations

from welltally.session import SMALL_SPLIT_CONF, temporary_conf_defaults
from welltally.sources.archive import read_archive
from welltally.sources.lakehouse import Lakehouse

CHOSEN = "spark.sql.parquet.compression.codec"
UNSET = "spark.sql.orc.compression.codec"


def test_temporary_defaults_preserve_user_conf_and_are_unset_on_exit(spark, settings):
    settings({CHOSEN: "gzip"})
    with temporary_conf_defaults(spark, {CHOSEN: "lz4", UNSET: "lz4"}):
        assert (spark.conf.get(CHOSEN), spark.conf.get(UNSET)) == ("gzip", "lz4")
    assert (spark.conf.get(CHOSEN), spark.conf.get(UNSET, None)) == ("gzip", None)


def test_reading_tables_does_not_modify_session_conf(spark, archive, tmp_path):
    session = spark.newSession()
    read_archive(session, archive, "price_feed")
    Lakehouse(session, "untouched", str(tmp_path))
    assert not any(session.conf.get(key, None) for key in SMALL_SPLIT_CONF)
