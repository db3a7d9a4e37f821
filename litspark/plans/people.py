"""Author and affiliation reports over the author table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import articles as ops
from litspark.operators.reports import named_authors
from litspark.operators.stats import exact_median
from litspark.plans.corpus import Corpus
from litspark.plans.sql_common import articles_sql

# Author rows of accepted articles with the article's parsed month.
AUTHORS_WITH_MONTH_SQL = """
authors_m AS (
  SELECT a.*, p.pub_month FROM authors a JOIN pub_info p USING (pmid))"""


def _authors_with_month(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.explode_authors(Corpus(spark, table_dir).accepted_with_month, carry=("pub_month",))


def author_productivity_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many named authors have each number of distinct accepted articles."""
    per_author = (named_authors(Corpus(spark, table_dir).authors)
                  .groupBy("author").agg(F.count_distinct("pmid").alias("n_articles")))
    return per_author.groupBy("n_articles").agg(F.count(F.lit(1)).alias("n_authors"))


AUTHOR_PRODUCTIVITY_HISTOGRAM_SQL = articles_sql("""
SELECT n_articles, count(*) AS n_authors FROM (
  SELECT author, count(DISTINCT pmid) AS n_articles FROM authors WHERE author IS NOT NULL GROUP BY author)
GROUP BY n_articles""", "authors")


def first_author_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per named author who leads at least one article: lead rows and all rows."""
    return (named_authors(Corpus(spark, table_dir).authors).groupBy("author")
            .agg(F.sum(F.when(F.col("author_pos") == 0, 1).otherwise(0)).cast("long").alias("n_first"),
                 F.count(F.lit(1)).alias("n_total"))
            .filter(F.col("n_first") > 0))


FIRST_AUTHOR_COUNTS_SQL = articles_sql("""
SELECT author, count(*) FILTER (WHERE author_pos = 0) AS n_first, count(*) AS n_total
FROM authors WHERE author IS NOT NULL GROUP BY author HAVING count(*) FILTER (WHERE author_pos = 0) > 0""",
                                       "authors")


def affiliation_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per stored affiliation: author rows, distinct articles and distinct named authors."""
    return (Corpus(spark, table_dir).authors.filter(F.col("affiliation").isNotNull())
            .groupBy("affiliation").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_distinct("pmid").alias("n_articles"),
                                        F.count_distinct("author").alias("n_authors")))


AFFILIATION_COUNTS_SQL = articles_sql("""
SELECT affiliation, count(*) AS n_rows, count(DISTINCT pmid) AS n_articles,
  count(DISTINCT author) AS n_authors
FROM authors WHERE affiliation IS NOT NULL GROUP BY affiliation""", "authors")


def author_affiliation_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per named author and affiliation: articles and the first and last known month."""
    rows = _authors_with_month(spark, table_dir)
    return (rows.filter(F.col("author").isNotNull() & F.col("affiliation").isNotNull())
            .groupBy("author", "affiliation")
            .agg(F.count_distinct("pmid").alias("n_articles"),
                 F.min("pub_month").alias("first_month"), F.max("pub_month").alias("last_month")))


AUTHOR_AFFILIATION_HISTORY_SQL = articles_sql("""
SELECT author, affiliation, count(DISTINCT pmid) AS n_articles,
  min(pub_month) AS first_month, max(pub_month) AS last_month
FROM authors_m WHERE author IS NOT NULL AND affiliation IS NOT NULL
GROUP BY author, affiliation""", "authors", "pub_info", ctes=(AUTHORS_WITH_MONTH_SQL,))


def new_authors_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per month: named authors whose earliest known publication month it is."""
    rows = _authors_with_month(spark, table_dir)
    first = (rows.filter(F.col("author").isNotNull() & F.col("pub_month").isNotNull())
             .groupBy("author").agg(F.min("pub_month").alias("month")))
    return first.groupBy("month").agg(F.count(F.lit(1)).alias("n_new"))


NEW_AUTHORS_BY_MONTH_SQL = articles_sql("""
SELECT month, count(*) AS n_new FROM (
  SELECT author, min(pub_month) AS month FROM authors_m
  WHERE author IS NOT NULL AND pub_month IS NOT NULL GROUP BY author)
GROUP BY month""", "authors", "pub_info", ctes=(AUTHORS_WITH_MONTH_SQL,))


def consortium_articles(spark: SparkSession, table_dir: str, min_authors: int = 100) -> DataFrame:
    """Accepted articles with more than ``min_authors`` entries, and how many are people or groups."""
    acc = Corpus(spark, table_dir).accepted
    a = F.col("authors")
    return (acc.filter(F.size(a) > min_authors)
            .select("pmid", "journal", F.size(a).alias("n_entries"),
                    F.size(F.filter(a, lambda e: e["fore_name"].isNotNull() & e["last_name"].isNotNull()))
                    .alias("n_named"),
                    F.size(F.filter(a, lambda e: e["fore_name"].isNull() & e["last_name"].isNull()))
                    .alias("n_group")))


CONSORTIUM_ARTICLES_SQL = articles_sql("""
SELECT pmid, journal, CAST(len(authors) AS INT) AS n_entries,
  CAST(len(list_filter(authors, lambda e: e.fore_name IS NOT NULL AND e.last_name IS NOT NULL)) AS INT) AS n_named,
  CAST(len(list_filter(authors, lambda e: e.fore_name IS NULL AND e.last_name IS NULL)) AS INT) AS n_group
FROM accepted WHERE len(authors) > 100""", "accepted")


def authors_per_article_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per search year: author-list sizes of accepted articles (mean, exact median, max, >100)."""
    sized = Corpus(spark, table_dir).accepted.select(
        F.year("search_date").alias("year"), F.size("authors").alias("size"))
    basic = sized.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("size").cast("double").alias("mean_size"),
        F.max("size").cast("int").alias("max_size"),
        F.sum(F.when(F.col("size") > 100, 1).otherwise(0)).cast("long").alias("n_over_100"))
    med = exact_median(sized, ["year"], "size", "median_size")
    return basic.join(med, "year").select("year", "n_articles", "mean_size", "median_size",
                                          "max_size", "n_over_100")


AUTHORS_PER_ARTICLE_STATS_SQL = articles_sql("""
SELECT CAST(year(search_date) AS INT) AS year, count(*) AS n_articles, avg(len(authors)) AS mean_size,
  median(len(authors)) AS median_size, CAST(max(len(authors)) AS INT) AS max_size,
  count(*) FILTER (WHERE len(authors) > 100) AS n_over_100
FROM accepted GROUP BY 1""", "accepted")


def abstract_length_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per search year: code-point lengths of stored abstracts (min, max, mean, exact median)."""
    acc = Corpus(spark, table_dir).accepted
    lengths = (acc.select(F.year("search_date").alias("year"),
                          F.char_length(F.get("abstract_sections", 0)).alias("len"))
               .filter(F.col("len").isNotNull()))
    basic = lengths.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.min("len").cast("int").alias("min_len"),
        F.max("len").cast("int").alias("max_len"), F.avg("len").cast("double").alias("mean_len"))
    med = exact_median(lengths, ["year"], "len", "median_len")
    return basic.join(med, "year").select("year", "n", "min_len", "max_len", "mean_len", "median_len")


ABSTRACT_LENGTH_STATS_SQL = articles_sql("""
SELECT CAST(year(search_date) AS INT) AS year, count(*) AS n, CAST(min(l) AS INT) AS min_len,
  CAST(max(l) AS INT) AS max_len, avg(l) AS mean_len, median(l) AS median_len
FROM (SELECT search_date, length(abstract_sections[1]) AS l FROM accepted)
WHERE l IS NOT NULL GROUP BY 1""", "accepted")
