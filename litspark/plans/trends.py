"""Keyword, country and calendar reports: rankings, trends and weekly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import articles as ops
from litspark.operators.bursts import item_bursts
from litspark.operators.ranking import rank_rows, top_n, top_n_per_group
from litspark.operators.reports import count_cube
from litspark.operators.windows import as_date
from litspark.plans.corpus import Corpus
from litspark.plans.sql_common import articles_sql

FIRST_RUN = "2019-01-06"
LAST_RUN = "2023-01-01"

# Keyword rows of accepted articles with the article's parsed month and country.
KEYWORDS_WITH_MONTH_SQL = """
keywords_m AS (
  SELECT k.*, p.pub_month, p.country FROM keywords k JOIN pub_info p USING (pmid))"""


def _keywords_with_month(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.explode_keywords(Corpus(spark, table_dir).accepted_with_month,
                                carry=("pub_month", "country"))


def week_end(date_col) -> F.Column:
    """The Sunday on or after a date (a Sunday is its own week's end)."""
    return F.date_add(date_col, (8 - F.dayofweek(date_col)) % 7)


def _run_dates(spark: SparkSession, first: str, last: str) -> DataFrame:
    """Weekly run dates (every 7 days from ``first`` to ``last``) as a one-column frame."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(first)), F.lit(as_date(last)), F.expr("INTERVAL 7 DAYS")))
        .alias("run_date"))


# ---------------------------------------------------------------- keywords


def keyword_trends_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of each keyword per publication month (rows without a month left out)."""
    kw = _keywords_with_month(spark, table_dir)
    return (kw.filter(F.col("keyword").isNotNull() & F.col("pub_month").isNotNull())
            .groupBy("keyword", "pub_month").agg(F.count(F.lit(1)).alias("n")))


KEYWORD_TRENDS_MONTHLY_SQL = articles_sql("""
SELECT keyword, pub_month, count(*) AS n FROM keywords_m
WHERE keyword IS NOT NULL AND pub_month IS NOT NULL GROUP BY ALL""",
                                          "keywords", "pub_info", ctes=(KEYWORDS_WITH_MONTH_SQL,))


def emerging_keywords(spark: SparkSession, table_dir: str, since: str = "2021-01-01") -> DataFrame:
    """Keywords whose first month is on or after ``since``, with occurrences and active months."""
    trends = keyword_trends_monthly(spark, table_dir)
    return (trends.groupBy("keyword").agg(F.min("pub_month").alias("first_month"),
                                          F.sum("n").cast("long").alias("n_total"),
                                          F.count(F.lit(1)).alias("n_months"))
            .filter(F.col("first_month") >= F.lit(as_date(since))))


EMERGING_KEYWORDS_SQL = articles_sql("""
SELECT keyword, min(pub_month) AS first_month, count(*) AS n_total, count(DISTINCT pub_month) AS n_months
FROM keywords_m WHERE keyword IS NOT NULL AND pub_month IS NOT NULL GROUP BY keyword
HAVING min(pub_month) >= DATE '2021-01-01'""", "keywords", "pub_info", ctes=(KEYWORDS_WITH_MONTH_SQL,))


def top_keywords_by_country(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent keywords of each journal country."""
    kw = _keywords_with_month(spark, table_dir).filter(F.col("keyword").isNotNull())
    counts = kw.groupBy("country", "keyword").agg(F.count(F.lit(1)).alias("n"))
    return (top_n_per_group(counts, ["country"], [F.desc("n"), F.asc("keyword")], k)
            .select("country", "rank", "keyword", "n"))


TOP_KEYWORDS_BY_COUNTRY_SQL = articles_sql("""
SELECT country, rank, keyword, n FROM (
  SELECT country, keyword, n,
    CAST(row_number() OVER (PARTITION BY country ORDER BY n DESC, keyword) AS INT) AS rank
  FROM (SELECT country, keyword, count(*) AS n FROM keywords_m WHERE keyword IS NOT NULL GROUP BY ALL))
WHERE rank <= 5""", "keywords", "pub_info", ctes=(KEYWORDS_WITH_MONTH_SQL,))

# ---------------------------------------------------------------- countries and journals


def country_rank_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Journal countries ranked by publications within each publication year."""
    pub = Corpus(spark, table_dir).pub_info.filter(F.col("pub_month").isNotNull())
    counts = (pub.groupBy(F.year("pub_month").cast("int").alias("year"), "country")
              .agg(F.count(F.lit(1)).alias("n")))
    return (rank_rows(counts, [F.desc("n"), F.asc("country")], group=["year"])
            .select("year", "country", "n", "rank"))


COUNTRY_RANK_BY_YEAR_SQL = articles_sql("""
SELECT year, country, n, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, country) AS INT) AS rank
FROM (SELECT CAST(year(pub_month) AS INT) AS year, country, count(*) AS n FROM pub_info
      WHERE pub_month IS NOT NULL GROUP BY ALL)""", "pub_info")


def journal_leaderboard(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` journals with most accepted articles, with share and listed countries."""
    acc = Corpus(spark, table_dir).accepted
    counts = acc.groupBy("journal").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_distinct("country").alias("n_countries"))
    total = counts.agg(F.sum("n")).scalar()
    ranked = top_n(counts, [F.desc("n"), F.asc_nulls_last("journal")], k)
    return ranked.select("rank", "journal", "n", (F.col("n") / total).cast("double").alias("share"),
                         "n_countries")


JOURNAL_LEADERBOARD_SQL = articles_sql("""
SELECT rank, journal, n, share, n_countries FROM (
  SELECT journal, n, n / sum(n) OVER () AS share, n_countries,
    CAST(row_number() OVER (ORDER BY n DESC, journal NULLS LAST) AS INT) AS rank
  FROM (SELECT journal, count(*) AS n, count(DISTINCT country) AS n_countries FROM accepted GROUP BY journal))
WHERE rank <= 20""", "accepted")

# ---------------------------------------------------------------- calendar


def weekly_publication_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted articles per week, keyed by the Sunday that ends the week."""
    acc = Corpus(spark, table_dir).accepted
    return acc.groupBy(week_end(F.col("search_date")).alias("week_end")).agg(F.count(F.lit(1)).alias("n"))


WEEK_END_SQL = "search_date + CAST((7 - dayofweek(search_date)) % 7 AS INT)"

WEEKLY_PUBLICATION_COUNTS_SQL = articles_sql(f"""
SELECT {WEEK_END_SQL} AS week_end, count(*) AS n FROM accepted GROUP BY 1""", "accepted")


def rolling_four_week_counts(spark: SparkSession, table_dir: str, first: str = FIRST_RUN,
                             last: str = LAST_RUN) -> DataFrame:
    """Every weekly run date: that week's articles and the four weeks ending there.

    Each week's count is sent to itself and the three following run dates and
    summed there -- a fixed fan-out of four instead of a window over all weeks.
    """
    weekly = weekly_publication_counts(spark, table_dir)
    spread = weekly.select(
        F.explode(F.transform(F.array(*[F.lit(i) for i in range(4)]),
                              lambda i: F.date_add(F.col("week_end"), i * 7))).alias("week_end"),
        "n", F.col("week_end").alias("_src"))
    four = spread.groupBy("week_end").agg(F.sum("n").cast("long").alias("n_4week"))
    cal = _run_dates(spark, first, last).withColumnRenamed("run_date", "week_end")
    return (cal.join(weekly, "week_end", "left").join(four, "week_end", "left")
            .select("week_end", F.coalesce("n", F.lit(0)).cast("long").alias("n_week"),
                    F.coalesce("n_4week", F.lit(0)).cast("long").alias("n_4week")))


ROLLING_FOUR_WEEK_COUNTS_SQL = articles_sql(f"""
SELECT c.week_end, coalesce(w.n, 0)::BIGINT AS n_week,
  (SELECT coalesce(sum(n), 0) FROM weekly w2
   WHERE w2.week_end BETWEEN c.week_end - 21 AND c.week_end)::BIGINT AS n_4week
FROM cal c LEFT JOIN weekly w USING (week_end)""", "accepted", ctes=(
    f"weekly AS (SELECT {WEEK_END_SQL} AS week_end, count(*) AS n FROM accepted GROUP BY 1)",
    "cal AS (SELECT CAST(d AS DATE) AS week_end FROM "
    "generate_series(DATE '2019-01-06', DATE '2023-01-01', INTERVAL 7 DAY) t(d))"))


def month_over_month_growth(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each publication month's count against the calendar month before it."""
    pub = Corpus(spark, table_dir).pub_info.filter(F.col("pub_month").isNotNull())
    counts = pub.groupBy("pub_month").agg(F.count(F.lit(1)).alias("n"))
    prev = counts.select(F.add_months("pub_month", 1).alias("pub_month"), F.col("n").alias("prev_n"))
    return (counts.join(prev, "pub_month", "left")
            .select("pub_month", "n", F.coalesce("prev_n", F.lit(0)).cast("long").alias("prev_n"))
            .withColumn("growth", F.when(F.col("prev_n") != 0,
                                         (F.col("n") - F.col("prev_n")) / F.col("prev_n")).cast("double")))


MONTH_OVER_MONTH_GROWTH_SQL = articles_sql("""
SELECT c.pub_month, c.n, coalesce(p.n, 0) AS prev_n,
  CASE WHEN coalesce(p.n, 0) <> 0 THEN (c.n - p.n) / p.n END AS growth
FROM m c LEFT JOIN m p ON p.pub_month = CAST(c.pub_month - INTERVAL 1 MONTH AS DATE)""", "pub_info", ctes=(
    "m AS (SELECT pub_month, count(*) AS n FROM pub_info WHERE pub_month IS NOT NULL GROUP BY 1)",))


def overlap_double_count(spark: SparkSession, table_dir: str, first: str = FIRST_RUN,
                         last: str = LAST_RUN) -> DataFrame:
    """Per weekly run date: accepted articles in its 8-day window and those shared with the last one.

    Articles are first counted per search date; each date is then sent to the
    run dates whose window holds it (at most two), so the work is a fixed
    fan-out of a small per-date table.
    """
    acc = Corpus(spark, table_dir).accepted
    per_day = acc.groupBy("search_date").agg(F.count(F.lit(1)).alias("n"))
    cal = _run_dates(spark, first, last)
    windows = per_day.select(
        F.explode(F.sequence(F.col("search_date"), F.date_add("search_date", 7))).alias("run_date"),
        "search_date", "n")
    in_window = (windows.join(cal, "run_date", "left_semi")
                 .groupBy("run_date").agg(
                     F.sum("n").cast("long").alias("n_window"),
                     F.sum(F.when(F.col("search_date") == F.date_sub("run_date", 7), F.col("n")).otherwise(0))
                     .cast("long").alias("n_shared")))
    return (cal.join(in_window, "run_date", "left")
            .select("run_date", F.coalesce("n_window", F.lit(0)).cast("long").alias("n_window"),
                    F.coalesce("n_shared", F.lit(0)).cast("long").alias("n_shared")))


OVERLAP_DOUBLE_COUNT_SQL = articles_sql("""
SELECT c.run_date,
  (SELECT count(*) FROM accepted a WHERE a.search_date BETWEEN c.run_date - 7 AND c.run_date)::BIGINT AS n_window,
  (SELECT count(*) FROM accepted a WHERE a.search_date = c.run_date - 7)::BIGINT AS n_shared
FROM cal c""", "accepted", ctes=(
    "cal AS (SELECT CAST(d AS DATE) AS run_date FROM "
    "generate_series(DATE '2019-01-06', DATE '2023-01-01', INTERVAL 7 DAY) t(d))",))


def publication_cube(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(country, journal, year, all_countries, all_journals, all_years, n)``: accepted articles with every subtotal."""
    rows = Corpus(spark, table_dir).accepted_with_month.select("country", "journal", F.year("pub_month").alias("year"))
    return count_cube(rows, {"country": "all_countries", "journal": "all_journals", "year": "all_years"})


PUBLICATION_CUBE_SQL = articles_sql("""
SELECT country, journal, year, grouping(country) = 1 AS all_countries, grouping(journal) = 1 AS all_journals,
  grouping(year) = 1 AS all_years, count(*) AS n
FROM (SELECT a.country, a.journal, CAST(year(p.pub_month) AS INT) AS year FROM accepted a JOIN pub_info p USING (pmid))
GROUP BY CUBE (country, journal, year)""", "pub_info")


def keyword_bursts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(keyword, first_month, last_month, n_articles, weight)``: months in which a keyword was unusually frequent."""
    articles = Corpus(spark, table_dir).accepted_with_month.filter("pub_month is not null").select(
        "pmid", "title", "keyword_lists", F.col("pub_month").alias("month"))
    keywords = ops.explode_keywords(articles, carry=("month",)).filter("keyword <> ''")
    found = item_bursts(articles.select("pmid", "month"), keywords.withColumnRenamed("keyword", "item"))
    return found.withColumnRenamed("item", "keyword")
