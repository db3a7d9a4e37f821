"""Co-occurrence counts of items (authors, keywords) listed together on articles.

A pair can be listed together on ``min_articles`` articles only if each of its
items is listed on at least that many, so items below the threshold are
dropped before any pair is formed (the a-priori rule) -- an exact pruning
that removes the long tail of one-off names and keywords.  The remaining items
of each article are sorted once, and every item row emits its pairs with the
items after it; those rows are spread over tasks before the pairs are
generated, so a consortium article with hundreds of authors does not
enumerate its pairs in one task.  Pair counts are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.operators.ranking import rank_rows
from litspark.session import materialize


def frequent_items(item_rows: DataFrame, item: str, min_articles: int) -> DataFrame:
    """Distinct ``(pmid, item)`` rows of items listed on at least ``min_articles`` articles."""
    distinct_rows = item_rows.select("pmid", item).filter(F.col(item).isNotNull()).distinct()
    keep = (distinct_rows.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_articles).select(item))
    return distinct_rows.join(keep, item, "left_semi")


def pair_counts(item_rows: DataFrame, item: str, min_articles: int = 2,
                names: tuple[str, str] = ("item_a", "item_b"), slices: int | None = None) -> DataFrame:
    """``(a, b, n_articles)`` for pairs of different items together on >= ``min_articles`` articles."""
    rows = materialize(frequent_items(item_rows, item, max(min_articles, 1)), "listed-items")
    # Numbered in their order; a pair is shuffled as one long, however long the names are.
    numbers = materialize(rank_rows(rows.select(item).distinct(), [item], rank_col="_no"), "item-numbers")
    lists = rows.join(numbers, item).groupBy("pmid").agg(F.array_sort(F.collect_list("_no")).alias("_items"))
    starts = lists.select("pmid", "_items", F.posexplode("_items").alias("_i", "_a"))
    if slices:
        starts = starts.repartition(slices, "pmid", "_i")
    later = F.slice("_items", F.col("_i") + 2, F.size("_items") - F.col("_i") - 1)
    pairs = starts.select(F.explode(F.transform(later, lambda b: F.shiftleft(F.col("_a").cast("long"), 32) + b)).alias("_pair"))
    counts = pairs.groupBy("_pair").agg(F.count(F.lit(1)).alias("n_articles")).filter(F.col("n_articles") >= min_articles)
    a, b = names
    side = lambda name: numbers.select(F.col("_no").alias(f"_{name}"), F.col(item).alias(name))
    return (counts.select(F.shiftright("_pair", 32).cast("int").alias(f"_{a}"),
                          F.col("_pair").bitwiseAND(0x7FFFFFFF).cast("int").alias(f"_{b}"), "n_articles")
            .join(side(a), f"_{a}").join(side(b), f"_{b}").select(a, b, "n_articles"))
