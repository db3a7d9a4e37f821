"""Delivery and search audits: what arrived, when, how often, and what the searches listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import articles as ops
from litspark.operators import delivery
from litspark.operators.asof import records_as_of
from litspark.plans.corpus import Corpus
from litspark.plans.sql_common import CONTENT_ORDER_SQL, TIE_BREAKERS_SQL, articles_sql
from litspark.sources.tables import read_citations, read_id_lists, read_search_requests


def delivery_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per pmid: how often, under how many searches, in which versions and over what time."""
    return delivery.delivery_history(read_citations(spark, table_dir))


DELIVERY_HISTORY_SQL = """
SELECT pmid, count(*) AS n_rows,
  count(DISTINCT (fetched_at, request_id, version)) AS n_deliveries,
  count(DISTINCT request_id) AS n_requests, max(version) AS max_version,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM citations GROUP BY pmid"""


def delivery_quality_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivery date: rows, distinct articles, exact repeats and missing or empty fields."""
    return delivery.delivery_quality_profile(read_citations(spark, table_dir))


DELIVERY_QUALITY_PROFILE_SQL = """
WITH copies AS (
  SELECT *, count(*) AS c FROM citations
  GROUP BY ALL)
SELECT CAST(fetched_at AS DATE) AS fetch_date, sum(c)::BIGINT AS n_rows,
  count(DISTINCT pmid) AS n_pmids, sum(c - 1)::BIGINT AS n_repeats,
  coalesce(sum(c) FILTER (WHERE title IS NULL), 0)::BIGINT AS n_null_title,
  coalesce(sum(c) FILTER (WHERE title = ''), 0)::BIGINT AS n_empty_title,
  coalesce(sum(c) FILTER (WHERE abstract_sections IS NULL), 0)::BIGINT AS n_null_abstract,
  coalesce(sum(c) FILTER (WHERE authors IS NULL), 0)::BIGINT AS n_null_authors,
  coalesce(sum(c) FILTER (WHERE country IS NULL), 0)::BIGINT AS n_null_country,
  coalesce(sum(c) FILTER (WHERE keyword_lists IS NULL), 0)::BIGINT AS n_null_keywords,
  coalesce(sum(c) FILTER (WHERE version > 1), 0)::BIGINT AS n_versions_gt1
FROM copies GROUP BY 1"""


def late_arrival_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivery date: rows, rows more than 7 days late, largest and mean lag."""
    return delivery.late_arrival_report(read_citations(spark, table_dir))


LATE_ARRIVAL_REPORT_SQL = """
SELECT fetch_date, count(*) AS n_rows, count(*) FILTER (WHERE lag > 7) AS n_late,
  CAST(max(lag) AS INT) AS max_lag_days, avg(lag) AS mean_lag_days
FROM (SELECT CAST(fetched_at AS DATE) AS fetch_date,
             CAST(fetched_at AS DATE) - search_date AS lag FROM citations)
GROUP BY fetch_date"""


def missed_by_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """Articles first delivered more than 7 days after their search date."""
    return delivery.missed_by_window(read_citations(spark, table_dir))


MISSED_BY_WINDOW_SQL = """
SELECT pmid, search_date, first_fetch_date, lag_days FROM (
  SELECT pmid, search_date, CAST(fetched_at AS DATE) AS first_fetch_date,
    CAST(CAST(fetched_at AS DATE) - search_date AS INT) AS lag_days,
    row_number() OVER (PARTITION BY pmid ORDER BY fetched_at, version DESC, request_id, search_date NULLS FIRST) AS rn
  FROM citations)
WHERE rn = 1 AND lag_days > 7"""


def reject_reason_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivery date and outcome: delivered rows accepted or rejected by each reason."""
    return delivery.reject_reason_summary(read_citations(spark, table_dir))


REJECT_REASON_SUMMARY_SQL = """
SELECT CAST(fetched_at AS DATE) AS fetch_date,
  CASE WHEN title IS NULL THEN 'title' WHEN pub_date IS NULL THEN 'pub_date'
    WHEN authors IS NULL THEN 'authors' WHEN abstract_sections IS NULL THEN 'abstract_sections'
    WHEN country IS NULL THEN 'country' ELSE 'accepted' END AS outcome,
  count(*) AS n
FROM citations GROUP BY ALL"""


def search_fetch_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per request: ids listed, delivered, missing and unlisted."""
    return delivery.search_fetch_audit(read_id_lists(spark, table_dir), read_citations(spark, table_dir))


SEARCH_FETCH_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT request_id, pmid FROM id_lists),
     f AS (SELECT DISTINCT request_id, pmid FROM citations),
     b AS (SELECT coalesce(l.request_id, f.request_id) AS request_id,
                  l.pmid IS NOT NULL AS listed, f.pmid IS NOT NULL AS fetched
           FROM l FULL OUTER JOIN f ON l.request_id = f.request_id AND l.pmid = f.pmid)
SELECT request_id, count(*) FILTER (WHERE listed) AS n_ids, count(*) FILTER (WHERE fetched) AS n_fetched,
  count(*) FILTER (WHERE listed AND NOT fetched) AS n_missing,
  count(*) FILTER (WHERE fetched AND NOT listed) AS n_unlisted
FROM b GROUP BY request_id"""


def fetch_requested_ids(spark: SparkSession, table_dir: str, request_id: int = 1300) -> DataFrame:
    """Current records of the ids listed for one request; unknown ids give nothing.

    The listed ids restrict the deliveries *before* the latest version is picked
    (a pmid's current record depends only on its own rows), so only the listed
    articles are shuffled.
    """
    ids = read_id_lists(spark, table_dir).filter(F.col("request_id") == request_id).select("pmid")
    rows = read_citations(spark, table_dir).join(ids.distinct(), "pmid", "left_semi")
    return ops.latest_versions(rows).select("pmid", "title", "search_date", "country")


FETCH_REQUESTED_IDS_SQL = articles_sql(
    "SELECT pmid, title, search_date, country FROM current "
    "WHERE pmid IN (SELECT pmid FROM id_lists WHERE request_id = 1300)", "current")


def duplicate_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Titles carried by more than one current article (NULL and empty titles left out)."""
    current = Corpus(spark, table_dir).current
    return (current.filter(F.col("title").isNotNull() & (F.col("title") != ""))
            .groupBy("title").agg(F.count_distinct("pmid").alias("n_pmids"),
                                  F.min("pmid").alias("min_pmid"), F.max("pmid").alias("max_pmid"))
            .filter(F.col("n_pmids") >= 2))


DUPLICATE_TITLES_SQL = articles_sql("""
SELECT title, count(DISTINCT pmid) AS n_pmids, min(pmid) AS min_pmid, max(pmid) AS max_pmid
FROM current WHERE title IS NOT NULL AND title <> ''
GROUP BY title HAVING count(DISTINCT pmid) >= 2""", "current")


def article_revision_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each later version of an article changed, field by field, and when the change arrived."""
    return delivery.revision_log(read_citations(spark, table_dir))


ARTICLE_REVISION_LOG_SQL = ("""
WITH versions AS (
  SELECT *, lag(version) OVER (PARTITION BY pmid ORDER BY version) AS from_version FROM (
    SELECT *, min(fetched_at) OVER (PARTITION BY pmid, version) AS arrived_at, row_number() OVER (
      PARTITION BY pmid, version ORDER BY fetched_at DESC, request_id, """ + TIE_BREAKERS_SQL + """) AS rn
    FROM citations) WHERE rn = 1)
""" + "UNION ALL".join(f"""
SELECT b.pmid, b.from_version, b.version AS to_version, '{field}' AS field, b.arrived_at
FROM versions b JOIN versions a ON a.pmid = b.pmid AND a.version = b.from_version
WHERE a.{field} IS DISTINCT FROM b.{field}
""" for field in delivery.REVISED_FIELDS))


def search_results_as_seen(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(request_id, pmid, version, fetched_at, title, latest_version)``: each listed id as its search saw it.

    The record is the one that was current when the search ran, whichever search delivered it; its
    columns are NULL if there was none yet.  ``latest_version`` tells what the article has become since.
    """
    asked = read_search_requests(spark, table_dir).select("request_id", F.col("requested_at").alias("asked_at"))
    listed = read_id_lists(spark, table_dir).select("request_id", "pmid").distinct().join(asked, "request_id")
    found = records_as_of(listed, read_citations(spark, table_dir))
    return found.select("request_id", "pmid", "seen.version", "seen.fetched_at", "seen.title", "latest_version")


SEARCH_RESULTS_AS_SEEN_SQL = f"""
WITH asked AS (SELECT DISTINCT request_id, pmid, requested_at FROM id_lists JOIN search_requests USING (request_id)),
     seen AS (SELECT a.request_id AS asking, a.requested_at, c.* FROM asked a
              JOIN citations c ON c.pmid = a.pmid AND c.fetched_at <= a.requested_at
              QUALIFY row_number() OVER (PARTITION BY a.request_id, a.pmid ORDER BY c.version DESC, c.fetched_at DESC,
                                         c.request_id, {CONTENT_ORDER_SQL}) = 1)
SELECT a.request_id, a.pmid, s.version, s.fetched_at, s.title,
  (SELECT max(version) FROM citations c WHERE c.pmid = a.pmid) AS latest_version
FROM asked a LEFT JOIN seen s ON s.asking = a.request_id AND s.pmid = a.pmid"""
