"""Jobs over the current, validated and normalised articles.

Each job takes ``(spark, table_dir)`` plus keyword parameters and returns a lazy
DataFrame.  The ``*_SQL`` constants restate a job's result in DuckDB SQL over the
same Parquet tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import parse_pub_month as pub_month_parts
from litspark.operators import articles as ops
from litspark.operators import reports
from litspark.operators.windows import latest_in_window
from litspark.plans.corpus import Corpus
from litspark.plans.sql_common import CONTENT_ORDER_SQL, articles_sql
from litspark.session import materialize
from litspark.sources.tables import read_citations

# ---------------------------------------------------------------- current records


def latest_article_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current record of every article: its highest version, latest delivery, smallest request.

    Records that still tie are ordered by their content, field by field.
    """
    return ops.latest_versions(read_citations(spark, table_dir), by_content=True)


LATEST_ARTICLE_VERSIONS_SQL = f"""
SELECT pmid, version, fetched_at, search_date, journal, country, title, abstract_sections, pub_date, authors, keyword_lists
FROM citations
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY version DESC, fetched_at DESC, request_id, {CONTENT_ORDER_SQL}) = 1"""


def validate_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(pmid, accepted, reason)`` for every current article; reason names the first NULL field."""
    return ops.validate(Corpus(spark, table_dir).current_checked).select("pmid", "accepted", "reason")


VALIDATE_ARTICLES_SQL = articles_sql("""
SELECT pmid, reason IS NULL AS accepted, reason FROM (
  SELECT pmid, CASE WHEN title IS NULL THEN 'title' WHEN pub_date IS NULL THEN 'pub_date'
    WHEN authors IS NULL THEN 'authors' WHEN abstract_sections IS NULL THEN 'abstract_sections'
    WHEN country IS NULL THEN 'country' END AS reason
  FROM current)""", "current")


def rejected_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Side output of validation: ``(pmid, reason)`` of rejected current articles."""
    return ops.rejected(Corpus(spark, table_dir).current_checked).select("pmid", "reason")


def parse_pub_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(pmid, month_label, pub_month)`` of every current article."""
    parsed = pub_month_parts("pub_date")
    return Corpus(spark, table_dir).current.select(
        "pmid", parsed["month_label"].alias("month_label"), parsed["pub_month"].alias("pub_month"))


def _pub_month_sql() -> str:
    from litspark.plans.sql_common import PUB_MONTH_SQL_TEMPLATE
    return articles_sql(
        "SELECT pmid, month_label, pub_month FROM (" + PUB_MONTH_SQL_TEMPLATE.replace("{src}", "current") + ")",
        "current")


PARSE_PUB_MONTH_SQL = _pub_month_sql()

# ---------------------------------------------------------------- the three tables


def build_pub_info(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publication table: one typed row per accepted current article."""
    return Corpus(spark, table_dir).pub_info


BUILD_PUB_INFO_SQL = articles_sql("SELECT * FROM pub_info", "pub_info")


def explode_authors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Author table: one row per author entry of each accepted article."""
    return Corpus(spark, table_dir).authors


EXPLODE_AUTHORS_SQL = articles_sql("SELECT * FROM authors", "authors")


def explode_keywords(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keyword table: one lower-cased row per keyword occurrence of each accepted article."""
    return Corpus(spark, table_dir).keywords


EXPLODE_KEYWORDS_SQL = articles_sql("SELECT * FROM keywords", "keywords")

# ---------------------------------------------------------------- windows and batches


def filter_date_window(spark: SparkSession, table_dir: str, end: str | dt.date = "2021-03-07",
                       days: int = 7, start: str | dt.date | None = None) -> DataFrame:
    """``(pmid, search_date)`` of current articles inside the window, both ends included."""
    return latest_in_window(read_citations(spark, table_dir), end, days, start).select("pmid", "search_date")


FILTER_DATE_WINDOW_SQL = articles_sql(
    "SELECT pmid, search_date FROM current "
    "WHERE search_date BETWEEN DATE '2021-02-28' AND DATE '2021-03-07'", "current")


def batch_month_counts(spark: SparkSession, table_dir: str,
                       end: str | dt.date = "2021-03-07") -> DataFrame:
    """``(pub_month, n)`` of one weekly batch of accepted articles (NULL months not counted)."""
    batch = latest_in_window(read_citations(spark, table_dir), end, 7, with_reason=True)
    return reports.month_value_counts(ops.build_pub_info(ops.accepted(batch)))


BATCH_MONTH_COUNTS_SQL = articles_sql("""
SELECT p.pub_month, count(*) AS n FROM pub_info p JOIN accepted a USING (pmid)
WHERE a.search_date BETWEEN DATE '2021-02-28' AND DATE '2021-03-07' AND p.pub_month IS NOT NULL
GROUP BY p.pub_month""", "pub_info")


def join_article_authors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Author rows with their article's title, country and month.

    Country and month ride through the explode, so one scan serves and nothing is joined;
    ``operators.articles.join_article_authors`` does the same for tables stored apart.
    """
    rows = ops.explode_authors(Corpus(spark, table_dir).accepted_with_month, carry=("country", "month_label"))
    return rows.select("pmid", "author_pos", "title", "author", "affiliation", "country", "month_label")


JOIN_ARTICLE_AUTHORS_SQL = articles_sql("""
SELECT a.pmid, a.author_pos, p.title, a.author, a.affiliation, p.country, p.month_label
FROM authors a JOIN pub_info p USING (pmid)""", "authors", "pub_info")

# ---------------------------------------------------------------- standing reports


def pubs_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(month_label, n, rank)`` over all accepted articles, largest first."""
    return reports.pubs_by_month(Corpus(spark, table_dir).pub_info)


PUBS_BY_MONTH_SQL = articles_sql("""
SELECT month_label, n, CAST(row_number() OVER (ORDER BY n DESC, month_label) AS INT) AS rank
FROM (SELECT month_label, count(*) AS n FROM pub_info GROUP BY month_label)""", "pub_info")


def pubs_by_country(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(country, n, rank)`` over all accepted articles, largest first."""
    return reports.pubs_by_country(Corpus(spark, table_dir).pub_info)


PUBS_BY_COUNTRY_SQL = articles_sql("""
SELECT country, n, CAST(row_number() OVER (ORDER BY n DESC, country) AS INT) AS rank
FROM (SELECT country, count(*) AS n FROM pub_info GROUP BY country)""", "pub_info")


def country_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(country, n, share)``: each journal country's fraction of all publications."""
    return reports.country_share(Corpus(spark, table_dir).pub_info)


COUNTRY_SHARE_SQL = articles_sql("""
SELECT country, n, n / sum(n) OVER () AS share
FROM (SELECT country, count(*) AS n FROM pub_info GROUP BY country)""", "pub_info")


def total_publications(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row: the number of accepted publications, as the sum of the country counts."""
    return reports.total_publications(Corpus(spark, table_dir).pub_info)


TOTAL_PUBLICATIONS_SQL = articles_sql(
    "SELECT CAST(count(*) AS BIGINT) AS total FROM pub_info", "pub_info")


def top_authors(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """``(rank, author, n, affiliation)``: the ``k`` most frequent named authors."""
    return reports.top_authors(Corpus(spark, table_dir).authors, k)


TOP_AUTHORS_SQL = articles_sql("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, author) AS INT) AS rank, author, n, affiliation
FROM (SELECT author, count(*) AS n, min(affiliation) AS affiliation FROM authors
      WHERE author IS NOT NULL GROUP BY author)
ORDER BY n DESC, author LIMIT 10""", "authors")


def top_keywords(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """``(rank, keyword, n)``: the ``k`` most frequent lower-cased keywords."""
    return reports.top_keywords(Corpus(spark, table_dir).keywords, k)


TOP_KEYWORDS_SQL = articles_sql("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, keyword NULLS LAST) AS INT) AS rank, keyword, n
FROM (SELECT keyword, count(keyword) AS n FROM keywords GROUP BY keyword)
ORDER BY n DESC, keyword NULLS LAST LIMIT 20""", "keywords")


def dashboard_panels(spark: SparkSession, table_dir: str, months: int = 13, countries: int = 11,
                     authors: int = 3) -> DataFrame:
    """Rows behind the month, country and author panels of the dashboard.

    The current articles are picked once, and the few fields that the panels read are written for all three.
    """
    no_text = F.lit(None).cast("array<string>").alias("abstract_sections")
    picked = materialize(Corpus(spark, table_dir).accepted.select("pmid", "country", "pub_date", "authors"), "panel-articles")
    articles = picked.select("*", F.lit(None).cast("string").alias("title"), no_text)
    return reports.dashboard_panels(ops.build_pub_info(articles), ops.explode_authors(articles), months, countries, authors)


def dashboard_sql(src_pub_info: str = "pub_info", src_authors: str = "authors") -> str:
    """DuckDB statement of the dashboard rows over two named relations."""
    return f"""
SELECT 'month' AS panel, rank, month_label AS label, n, CAST(NULL AS VARCHAR) AS detail FROM (
  SELECT month_label, n, CAST(row_number() OVER (ORDER BY n DESC, month_label) AS INT) AS rank
  FROM (SELECT month_label, count(*) AS n FROM {src_pub_info} GROUP BY month_label)) WHERE rank <= 13
UNION ALL
SELECT 'country', rank, country, n, NULL FROM (
  SELECT country, n, CAST(row_number() OVER (ORDER BY n DESC, country NULLS LAST) AS INT) AS rank
  FROM (SELECT country, count(*) AS n FROM {src_pub_info} GROUP BY country)) WHERE rank <= 11
UNION ALL
SELECT 'author', rank, author, n, affiliation FROM (
  SELECT author, n, affiliation, CAST(row_number() OVER (ORDER BY n DESC, author) AS INT) AS rank
  FROM (SELECT author, count(*) AS n, min(affiliation) AS affiliation FROM {src_authors}
        WHERE author IS NOT NULL GROUP BY author)) WHERE rank <= 3"""


DASHBOARD_PANELS_SQL = articles_sql(dashboard_sql(), "pub_info", "authors")
