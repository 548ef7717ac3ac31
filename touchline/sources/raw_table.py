"""The raw match table: Parquet partitioned by (season, div_code), replaced one slice at a time.

It is a catalog table created with dynamic partition overwrite as a table option, so an overwriting
insert replaces only the slices that have rows in the insert and leaves every other slice untouched. Its
schema evolves additively: missing mapped columns are appended, nothing is dropped or retyped.

With thousands of leagues, several can share a partition of each season. Replacing a slice then rewrites the partition that it
lies in, other slices of it included; their rows stay as they are.
"""

from __future__ import annotations

import logging
import re
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.schemas import RAW_COLUMNS, RAW_SCHEMA
from touchline.session import new_work_folder

log = logging.getLogger(__name__)

SLICE_COLUMNS = ["season", "div_code"]
MAX_OWN_LEAGUES = 100  # of more leagues, several can share a partition of each season
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


GROUP = "_group"  # the partition column that stands for a group of leagues
GROUPS = 32  # changing it would misplace the rows of existing tables


def group_of(column: str) -> Column:
    return F.pmod(F.hash(column), F.lit(GROUPS))


def same_values(rows: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join on ``columns``, a missing value being equal to another."""
    renamed = others.select(*[F.col(c).alias(f"_of_{c}") for c in columns])
    return rows.join(renamed, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in columns]), how)


def in_partitions(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """A table's ``rows`` in the partitions that ``touched`` lists. Those with a missing value are matched apart, because
    only plain equality lets the scan skip the other partitions."""
    columns = touched.columns
    unnamed = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    named = rows.join(touched, columns, "left_semi").select(*rows.columns)
    return named.unionByName(same_values(rows.where(unnamed), touched, columns, "left_semi"))


def by_slice(rows: DataFrame) -> DataFrame:
    """Group rows by slice before a partitioned write, so each slice is written by few tasks into few
    files. The rebalance lets adaptive execution split an oversized slice across tasks and merge small
    ones, so a slice holding a large share of the rows does not land on a single task."""
    return rows.hint("rebalance", *SLICE_COLUMNS)


def many_leagues(rows: DataFrame) -> bool:
    """Whether ``rows`` have too many leagues for a partition each."""
    return rows.select("div_code").distinct().limit(MAX_OWN_LEAGUES + 1).count() > MAX_OWN_LEAGUES


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class RawTable:
    def __init__(self, spark: SparkSession, name: str):
        if not _NAME.match(name):
            raise ValueError(f"not a table name: {name}")
        self.spark = spark
        self.name = name

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: StructType = RAW_SCHEMA, grouped: bool = False) -> "RawTable":
        """Create the table if it is absent, with dynamic partition overwrite, partitioned by slice.

        With ``grouped`` its partitions are seasons and groups of leagues.
        """
        table = cls(spark, name)
        columns = [f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields] + [f"{GROUP} INT"] * grouped
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY (season, {GROUP if grouped else 'div_code'})"
        )
        return table

    def schema(self) -> StructType:
        return StructType([f for f in self.spark.table(self.name).schema.fields if f.name != GROUP])

    def _grouped(self) -> bool:
        return GROUP in self.spark.table(self.name).columns

    def ensure_columns(self, schema: StructType = RAW_SCHEMA) -> list[str]:
        return ensure_columns(self.spark, self.name, schema)

    def replace_slices(self, rows: DataFrame) -> None:
        """Overwrite exactly the slices that have rows in ``rows``; all other slices keep theirs.

        Rows are selected in the table's column order, since an insert binds by position; columns the rows
        lack are filled with NULL. A table that an overwrite would empty is refused.
        """
        require_partition_overwrite(self.spark, self.name)
        ordered = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema().fields
        ]
        rows = rows.select(*ordered)
        if not self._grouped():
            by_slice(rows).write.insertInto(self.name, overwrite=True)
            return
        if self.spark.table(self.name).limit(1).count():
            rows = self._stored(rows, "new")
            rows = rows.unionByName(self._others(rows.select(*SLICE_COLUMNS).distinct()))
        self._write_groups(rows)

    def _stored(self, rows: DataFrame, label: str) -> DataFrame:
        path = new_work_folder(self.spark, f"slices-{label}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _others(self, slices: DataFrame) -> DataFrame:
        """Rows of all other slices in the partitions of ``slices``, stored because an insert cannot read what it overwrites."""
        touched = slices.select("season", group_of("div_code").alias(GROUP)).distinct()
        others = same_values(in_partitions(self.spark.table(self.name), touched), slices, SLICE_COLUMNS, "left_anti")
        return self._stored(others.drop(GROUP), "kept")

    def _write_groups(self, rows: DataFrame) -> None:
        placed = rows.withColumn(GROUP, group_of("div_code")).select(*self.spark.table(self.name).columns)
        placed.hint("rebalance", "season", GROUP).write.insertInto(self.name, overwrite=True)

    def purge(self, slices: DataFrame) -> None:
        """Drop the (season, div_code) slices that ``slices`` lists; those without rows are ignored."""
        slices = slices.select(*SLICE_COLUMNS)
        if not self._grouped():
            drop_partitions(self.spark, self.name, slices)
            return
        slices = self._stored(slices.distinct(), "purged")
        kept = self._others(slices)
        self._write_groups(kept)
        touched, left = (rows.select("season", group_of("div_code").alias(GROUP)).distinct() for rows in (slices, kept))
        drop_partitions(self.spark, self.name, same_values(touched, left, ["season", GROUP], "left_anti"))

    def read(self) -> DataFrame:
        """The table's rows in the raw column order, with any extra evolved columns after them."""
        df = self.spark.table(self.name)
        extra = [c for c in df.columns if c not in RAW_COLUMNS and c != GROUP]
        return df.select(*[c for c in RAW_COLUMNS if c in df.columns], *extra)


def drop_partitions(spark: SparkSession, table: str, partitions: DataFrame) -> None:
    """Drop the partitions that ``partitions`` has a row for, some hundreds at a time.

    The rows pass through the driver one block after the other, so their number is not bound by its memory.
    They must not be read from the table itself.
    """

    def spec(row: Row) -> str:
        values = [f"{c}={'null' if v is None else _quote(str(v))}" for c, v in row.asDict().items()]
        return f"PARTITION ({', '.join(values)})"

    for some in batched(map(spec, partitions.toLocalIterator()), 500):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(some)}")


def require_partition_overwrite(spark: SparkSession, table: str) -> None:
    """Fail if an overwriting insert would replace the whole table instead of the partitions it has rows for."""
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    own = re.search(r"partitionOverwriteMode=(\w+)", details.get("Storage Properties") or "", re.IGNORECASE)
    mode = own.group(1) if own else spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    if mode.lower() != "dynamic":
        raise ValueError(f"{table} overwrites all partitions at once; create it with partitionOverwriteMode=dynamic")


def ensure_columns(spark: SparkSession, table: str, schema: StructType = RAW_SCHEMA) -> list[str]:
    """Append each column of ``schema`` the table lacks, warning once per column; returns their names.

    The table is altered in place and its rows are unchanged (added columns read as NULL). Existing
    columns are never dropped or retyped, even when ``schema`` types them differently.
    """
    if not _NAME.match(table):
        raise ValueError(f"not a table name: {table}")
    present = {f.name for f in spark.table(table).schema.fields}
    missing = [f for f in schema.fields if f.name not in present]
    if missing:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        for f in missing:
            log.warning("table %s: added column %s %s", table, f.name, f.dataType.simpleString())
    return [f.name for f in missing]


def describe_columns(spark: SparkSession, table: str, added: list[str]) -> DataFrame:
    """One row per column of ``table``: 1-based position, name, Spark type name, and whether just added."""
    fields = spark.table(table).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.name in added) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, added boolean")


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """A database whose managed tables live under ``location`` (a folder the cluster shares)."""
    if not _NAME.match(name):
        raise ValueError(f"not a database name: {name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote(location)}")
