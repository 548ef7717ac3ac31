"""Reading the warehouse's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.schemas import FETCHED_FILES_SCHEMA, PUBLISHED_STANDINGS_SCHEMA, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table as a stream: a single file, or a folder to which files are added.

    Streams take folders, or patterns that match files of either kind. So the path is given as a pattern that matches
    only itself.
    """
    path = path.rstrip("/")
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """A raw match table (landed or late slices) read with the declared 31-column raw schema, never inferred."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_fetched_files(spark: SparkSession, path: str) -> DataFrame:
    """Downloaded source files, one row per download, bodies as text."""
    return spark.read.schema(FETCHED_FILES_SCHEMA).parquet(path)


def read_published_standings(spark: SparkSession, path: str) -> DataFrame:
    """The publisher's final league tables, read with a declared schema.

    CSV seeds (header line, quoted fields) and Parquet exports are both accepted.
    """
    if path.endswith(".csv"):
        return spark.read.schema(PUBLISHED_STANDINGS_SCHEMA).option("header", True).csv(path)
    return spark.read.schema(PUBLISHED_STANDINGS_SCHEMA).parquet(path)
