"""Reading document tables, and cutting a job into stored phases."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.session import materialize


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps restart from these files when executors are lost.  Spark keeps a job's
    shuffle files until its objects are collected, so a collection is asked for here:
    the disk then holds one phase at a time.
    """
    out = materialize(df, purpose)
    gc.collect()
    df.sparkSession._jvm.System.gc()
    return out


def whole_text(column: str = "text"):
    """A text column with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def known_id(column: str):
    """An id column with null as the smallest long, so that rows without an id stay whole."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-2**63))
