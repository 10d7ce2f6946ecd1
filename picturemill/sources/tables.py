"""Input tables, read from Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from picturemill.schemas import TABLE_SCHEMAS
from picturemill.session import configure
from picturemill.sources.filesystem import escape_glob, qualify


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the Parquet file or folder at ``location`` as the input table named ``table``."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[table])
        .parquet(escape_glob(qualify(spark, location)))
    )


def stream_table(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. A single file produces one micro-batch."""
    reader = configure(spark).readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, _, name = escape_glob(qualify(spark, location)).rpartition("/")
    # The file stream source rejects a plain file path, but accepts a glob that matches it.
    return reader.parquet(parent + "/{" + name.replace(",", r"\,") + "}")


def check_schema(spark: SparkSession, location: str, table: str) -> None:
    """Raise if a column is missing or has the wrong type; a declared schema would read a missing one as nulls."""
    actual_types = dict(
        spark.read.parquet(escape_glob(qualify(spark, location))).dtypes
    )
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(TABLE_SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{location} is not a {table} table: {'; '.join(mismatches)}")
