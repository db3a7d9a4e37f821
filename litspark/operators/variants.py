"""Spelling-variant groups: raw spellings that share a normalised key.

The key is computed per *distinct* spelling (a small Arrow-batched Python
helper, since Spark has no Unicode normalisation built in), then joined back
to the occurrence counts, so the Python work grows with the vocabulary, not
with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def variant_groups(values: DataFrame, column: str, key_fn, key_name: str, count_name: str) -> DataFrame:
    """``(key, n_variants, variants, count)`` for keys with at least two distinct raw spellings.

    ``values`` has one row per occurrence of ``column``; ``key_fn`` maps a
    Column of spellings to their key.  ``variants`` is sorted by code point.
    """
    per_spelling = values.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("_occ"))
    keyed = per_spelling.withColumn(key_name, key_fn(F.col(column)))
    return (keyed.groupBy(key_name).agg(
                F.count(F.lit(1)).alias("n_variants"),
                F.array_sort(F.collect_list(column)).alias("variants"),
                F.sum("_occ").cast("long").alias(count_name))
            .filter(F.col("n_variants") >= 2))
