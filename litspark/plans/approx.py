"""Approximate reports: distinct authors and keywords, length quantiles, frequent keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import articles as ops
from litspark.operators import sketches
from litspark.plans.corpus import Corpus
from litspark.session import scratch_path


def approx_distinct_authors_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(pub_month, approx_authors)``: estimated distinct named authors per publication month."""
    rows = ops.explode_authors(Corpus(spark, table_dir).accepted_with_month, carry=("pub_month",))
    rows = rows.filter(F.col("pub_month").isNotNull())
    return sketches.approx_distinct_by(rows, "pub_month", "author", "approx_authors")


def store_author_sketches(spark: SparkSession, table_dir: str, path: str) -> DataFrame:
    """One summary of its named authors per publication month, written to ``path`` as Parquet and read back."""
    rows = ops.explode_authors(Corpus(spark, table_dir).accepted_with_month, carry=("pub_month",))
    sketches.distinct_sketches(rows, "pub_month", "author").write.parquet(path)
    return spark.read.parquet(path)


def distinct_authors_any_span(spark: SparkSession, table_dir: str, summaries: str | None = None) -> DataFrame:
    """``(from_month, to_month, approx_authors)``: estimated distinct named authors over every span of months.

    Answers come from the monthly summaries at ``summaries`` alone (see :func:`store_author_sketches`); without a path
    they are made first.
    """
    if summaries is None:
        summaries = scratch_path(spark, "author-sketches")
        store_author_sketches(spark, table_dir, summaries)
    return sketches.distinct_over_spans(spark.read.parquet(summaries), "pub_month", "from_month", "to_month", "approx_authors")


def approx_distinct_keywords_by_country(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(country, approx_keywords)``: estimated distinct keywords per journal country."""
    rows = ops.explode_keywords(Corpus(spark, table_dir).accepted, carry=("country",))
    return sketches.approx_distinct_by(rows, "country", "keyword", "approx_keywords")


def approx_abstract_length_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(year, p50, p90, p99)``: approximate abstract-length quantiles per search year."""
    lengths = Corpus(spark, table_dir).accepted.select(
        F.year("search_date").alias("year"), F.char_length(F.get("abstract_sections", 0)).alias("len"))
    return sketches.approx_quantiles_by(lengths, "year", "len", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_top_keywords(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """``(keyword, approx_n)``: the most frequent keywords from bounded-memory summaries."""
    return sketches.heavy_hitters(Corpus(spark, table_dir).keywords, "keyword", k)
