"""Ordering, ranking and top-k without routing a whole group through one task.

``rank_rows`` numbers rows in a total order, optionally within groups, the way a
``row_number()`` window would -- but a window sorts each group inside a single
task, so one group holding a third of the data would stall the job.  Here the
rows are range-partitioned on ``(group, order)`` instead, so a large group spans
many tasks; each task numbers its slice, and a small per-slice count table
supplies the offsets.  ``top_n`` is the bounded case: sort-and-limit, which Spark
plans as a per-partition top-k followed by a merge of at most ``k`` rows per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litspark.session import ensure_checkpoint_dir


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_rows(df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = (),
              rank_col: str = "rank", num_slices: int | None = None, rank_type: str = "int") -> DataFrame:
    """Add a 1-based ``rank_col``: row number within ``group`` in ``order``.

    ``order`` should make rows unique within a group; rows tied on every key
    get consecutive numbers in an arbitrary order, as with ``row_number``.
    Groups of over two billion rows need ``rank_type="long"``.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [_as_col(c) for c in order]
    group_cols = [F.col(g) for g in group]
    ensure_checkpoint_dir(spark)
    # The numbered slices are read twice below (for the offsets and for the
    # rows).  Range bounds are sampled from the input, and an input coming out
    # of a shuffle arrives in no fixed order, so two evaluations could cut the
    # slices differently; a reliable checkpoint fixes one snapshot in the
    # shared checkpoint folder, which also survives the loss of executors.
    sliced = (df.repartitionByRange(n, *group_cols, *order_cols)
              .sortWithinPartitions(*group_cols, *order_cols)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per (group, slice) pair; groups are contiguous in the range order,
    # so this table has about (groups + slices) rows.
    pieces = sliced.groupBy(*group, "_slice").agg(F.min("_row").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if not group:
        # Without groups the table has at most one row per slice: a proven bound.
        pieces = F.broadcast(pieces)
    pieces = pieces.select(*[F.col(g).alias(f"_group_{i}") for i, g in enumerate(group)],
                           F.col("_slice").alias("_in"), "_first", "_before")
    same = F.col("_slice") == F.col("_in")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_group_{i}"))
    return (sliced.join(pieces, same)
            .withColumn(rank_col, (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast(rank_type))
            .drop("_slice", "_row", "_first", "_before", "_in", *[f"_group_{i}" for i in range(len(group))]))


def top_n(df: DataFrame, order: Sequence[Column | str], k: int | None,
          rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None), with a rank.

    With a ``k`` the sort is a bounded top-k; ranking the ``k`` survivors is then
    cheap.  Without one, ranking falls back to :func:`rank_rows`.
    """
    order_cols = [_as_col(c) for c in order]
    if k is None:
        return rank_rows(df, order_cols, rank_col=rank_col or "rank") if rank_col else df
    limited = df.orderBy(*order_cols).limit(k)
    if not rank_col:
        return limited
    w = Window.orderBy(*order_cols)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group, with a 1-based rank.

    ``row_number() <= k`` with a literal ``k`` lets Spark cut every group to ``k``
    rows in each map task before the shuffle, so no reducer sees more than
    ``k`` rows per map task of a group.
    """
    w = Window.partitionBy(*group).orderBy(*[_as_col(c) for c in order])
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))
