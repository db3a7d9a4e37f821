"""The standing reports over the three tables and the dashboard rows built from them.

Counts are hash aggregates with map-side partial aggregation, so a hot group
(a popular country or keyword) is pre-summed in every task before the shuffle.
Orderings always break ties on the group key, so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.operators.ranking import top_n



def _counted(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def pubs_by_month(pub_info: DataFrame, k: int | None = None) -> DataFrame:
    """``(month_label, n, rank)``: publications per month label, largest first."""
    ranked = top_n(_counted(pub_info, "month_label"), [F.desc("n"), F.asc("month_label")], k)
    return ranked.select("month_label", "n", "rank")


def pubs_by_country(pub_info: DataFrame, k: int | None = None) -> DataFrame:
    """``(country, n, rank)``: publications per journal country, largest first."""
    ranked = top_n(_counted(pub_info, "country"), [F.desc("n"), F.asc_nulls_last("country")], k)
    return ranked.select("country", "n", "rank")


def country_counts(pub_info: DataFrame) -> DataFrame:
    """``(country, n)`` without ranking."""
    return _counted(pub_info, "country")


def country_share(pub_info: DataFrame) -> DataFrame:
    """``(country, n, share)``: each country's fraction of all publications.

    The total is a scalar subquery over the small per-country result, so no
    row has to see all others (no global window).
    """
    counts = country_counts(pub_info)
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("country", "n", F.try_divide(F.col("n"), total).cast("double").alias("share"))


def total_publications(pub_info: DataFrame) -> DataFrame:
    """One row ``(total)``: the sum of the per-country counts, 0 when empty."""
    return country_counts(pub_info).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"))


def named_authors(authors: DataFrame) -> DataFrame:
    """Author rows that carry a full name."""
    return authors.filter(F.col("author").isNotNull())


def top_authors(authors: DataFrame, k: int | None = 10) -> DataFrame:
    """``(rank, author, n, affiliation)``: most frequent named authors.

    ``n`` counts rows; the affiliation shown is the smallest non-NULL one.
    """
    counts = (named_authors(authors).groupBy("author")
              .agg(F.count(F.lit(1)).alias("n"), F.min("affiliation").alias("affiliation")))
    ranked = top_n(counts, [F.desc("n"), F.asc("author")], k)
    return ranked.select("rank", "author", "n", "affiliation")


def keyword_counts(keywords: DataFrame) -> DataFrame:
    """``(keyword, n)`` where NULL keywords form a group counted as 0."""
    return keywords.groupBy("keyword").agg(F.count("keyword").alias("n"))


def top_keywords(keywords: DataFrame, k: int | None = 20) -> DataFrame:
    """``(rank, keyword, n)``: most frequent keywords; NULL sorts last with n 0."""
    ranked = top_n(keyword_counts(keywords), [F.desc("n"), F.asc_nulls_last("keyword")], k)
    return ranked.select("rank", "keyword", "n")


def month_value_counts(pub_info: DataFrame) -> DataFrame:
    """``(pub_month, n)`` over rows with a typed month (a batch's month distribution)."""
    return (pub_info.filter(F.col("pub_month").isNotNull())
            .groupBy("pub_month").agg(F.count(F.lit(1)).alias("n")))


def dashboard_panels(pub_info: DataFrame, authors: DataFrame, months: int = 13,
                     countries: int = 11, top_k_authors: int = 3) -> DataFrame:
    """Rows behind the three dashboard panels: ``(panel, rank, label, n, detail)``."""
    month_rows = pubs_by_month(pub_info, months).select(
        F.lit("month").alias("panel"), "rank", F.col("month_label").alias("label"), "n",
        F.lit(None).cast("string").alias("detail"))
    country_rows = pubs_by_country(pub_info, countries).select(
        F.lit("country").alias("panel"), "rank", F.col("country").alias("label"), "n",
        F.lit(None).cast("string").alias("detail"))
    author_rows = top_authors(authors, top_k_authors).select(
        F.lit("author").alias("panel"), "rank", F.col("author").alias("label"), "n",
        F.col("affiliation").alias("detail"))
    return month_rows.unionByName(country_rows).unionByName(author_rows)


def count_cube(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Counts of rows for every combination of ``columns`` and with each left out, in one pass.

    ``columns`` maps each column to the name of a flag that is true where the column is left out, which tells a subtotal from
    a real NULL.  The grand total is there even without rows: an extra row that counts nothing brings it up.
    """
    counted = rows.select(*columns, F.lit(1).alias("_n"))
    nothing = rows.sparkSession.range(1).select(*[F.lit(None).cast(counted.schema[c].dataType).alias(c) for c in columns],
                                                F.lit(0).alias("_n"))
    flags = [F.grouping(c).cast("boolean").alias(flag) for c, flag in columns.items()]
    total = " and ".join(columns.values())
    return (counted.unionByName(nothing).cube(*columns).agg(*flags, F.sum("_n").alias("n")).filter(f"n > 0 or ({total})"))
