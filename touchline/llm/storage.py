"""How tables pass between steps: stored in the folder that all machines share, or in batches through pandas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import new_work_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once and read it back: later steps neither repeat its work nor depend on an executor."""
    path = new_work_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


NO_ID = -(1 << 63)


def without_null_ids(frame: DataFrame) -> DataFrame:
    """Put NO_ID for null in every long column: pandas would turn the whole column into floats, which round."""
    return frame.withColumns({c: F.coalesce(c, F.lit(NO_ID)) for c, kind in frame.dtypes if kind == "bigint"})


def with_null_ids(frame: DataFrame) -> DataFrame:
    """Undo ``without_null_ids``."""
    return frame.withColumns({c: F.nullif(F.col(c), F.lit(NO_ID)) for c, kind in frame.dtypes if kind == "bigint" and c.endswith("_id")})


def map_batches(frame: DataFrame, function, schema) -> DataFrame:
    """``mapInPandas`` that keeps ids exact, null or not."""
    return with_null_ids(without_null_ids(frame).mapInPandas(function, schema))
