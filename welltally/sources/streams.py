"""Reader options shared by all file streams."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default Spark silently skips files a week older than the newest one. Accept files of any age.
MAX_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader for new files, optionally limited to ``files_per_batch`` per batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
