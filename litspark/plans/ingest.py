"""Batch ingest jobs: the weekly search run, a one-off backfill, plain appends and a replay.

Each job searches the current articles, validates the hits, normalises the
accepted ones into ``pub_info``, ``authors`` and ``keywords``, writes them to a
:class:`~litspark.plans.store.Store`, and reports over what is stored.  The
accepted batch is checkpointed once (in the shared checkpoint folder) so the
three table writes see the same rows, and ``pub_info`` is written last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litspark.functions import article_text, tokens
from litspark.operators import articles as ops
from litspark.operators import reports
from litspark.operators import search as search_ops
from litspark.operators.windows import latest_in_window, window_bounds
from litspark.plans.core import dashboard_sql
from litspark.plans.corpus import Corpus
from litspark.plans.search import docs_sql
from litspark.plans.sql_common import articles_sql
from litspark.plans.store import INGEST, Store, new_ingest_id
from litspark.schemas import REJECT, STORE_TABLES
from litspark.session import ensure_checkpoint_dir, materialize, scratch_path
from litspark.sources.tables import read_citations, read_id_lists, read_search_requests

DEFAULT_TERM = "kelvid-19 vaccine"

#: Reason stored for an id that the search listed but that has no record.
NO_RECORD = "no_record"

AUDIT = T.StructType([
    T.StructField("n_hits", T.LongType()),
    T.StructField("n_fetched", T.LongType()),
    T.StructField("n_accepted", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
])

INGEST_TABLES = {**STORE_TABLES, "rejects": REJECT, "audits": AUDIT}


def open_store(spark: SparkSession, root: str | None = None, purpose: str = "store") -> Store:
    """A store at ``root``, or a fresh one inside the shared checkpoint folder; tables created."""
    store = Store(spark, root or scratch_path(spark, purpose), INGEST_TABLES)
    store.create_tables()
    return store


def normalised_tables(accepted: DataFrame) -> dict[str, DataFrame]:
    """The three table batches of a set of accepted articles."""
    return {"pub_info": ops.build_pub_info(accepted),
            "authors": ops.explode_authors(accepted),
            "keywords": ops.explode_keywords(accepted)}


def fetch_checked(citations: DataFrame, ids: DataFrame) -> DataFrame:
    """Current records of the listed ids with ``accepted`` and ``reason``; an id without a record gives no row.

    ``ids`` should be a written table: Spark then knows its size and broadcasts it only when small.
    """
    return ops.validate(ops.latest_versions(citations.join(ids, "pmid", "left_semi"), with_reason=True))


def ingest_hits(store: Store, ids: DataFrame, citations: DataFrame, ingest_id: str | None = None) -> str:
    """Fetch the records of the ids that a search found, validate and store them.

    Besides the three tables it stores one audit row, which sets the ids found against the records
    fetched, and in ``rejects`` every rejected article with its reason and every id that has no
    record (``no_record``).
    """
    spark = ids.sparkSession
    ensure_checkpoint_dir(spark)
    ingest_id = ingest_id or new_ingest_id("ingest")
    ids = materialize(ids.select("pmid").distinct(), "hits")
    checked = fetch_checked(citations, ids).checkpoint(eager=True)
    accepted = checked.filter("accepted").drop("accepted", "reason")
    absent = ids.join(checked, "pmid", "left_anti").select("pmid", F.lit(NO_RECORD).alias("reason"))
    store.write("rejects", checked.filter(~F.col("accepted")).select("pmid", "reason").unionByName(absent), ingest_id)
    audit = checked.agg(
        F.lit(ids.count()).alias("n_hits"),
        F.count(F.lit(1)).alias("n_fetched"),
        F.coalesce(F.sum(F.col("accepted").cast("long")), F.lit(0)).alias("n_accepted"),
        F.coalesce(F.sum((~F.col("accepted")).cast("long")), F.lit(0)).alias("n_rejected"))
    store.write("audits", audit, ingest_id)
    store.append_batch(normalised_tables(accepted), ingest_id)
    return ingest_id


def stored_dashboard(store: Store) -> DataFrame:
    """Dashboard rows over everything stored so far."""
    return reports.dashboard_panels(store.read("pub_info"), store.read("authors"))


def search_hits(spark: SparkSession, table_dir: str, term: str, start: dt.date, end: dt.date) -> DataFrame:
    """``(pmid)`` of current articles matching ``term`` with search date in ``start``..``end``."""
    q = search_ops.term_tokens(spark, term)
    in_window = latest_in_window(read_citations(spark, table_dir), end, start=start)
    with_tokens = in_window.select("pmid", tokens(article_text()).alias("tokens"))
    return search_ops.match_all_tokens(with_tokens, q).select("pmid")


def weekly_search_ingest(spark: SparkSession, table_dir: str, term: str = DEFAULT_TERM,
                         end: str | dt.date = "2021-03-07", store_root: str | None = None) -> DataFrame:
    """The weekly run: search ``term`` in the 8 days ending ``end``, store, return the dashboard.

    ``end`` is an argument, never the clock.  A term without tokens is an error.
    """
    store = open_store(spark, store_root, "weekly")
    first, last = window_bounds(end, 7)
    ingest_hits(store, search_hits(spark, table_dir, term, first, last), read_citations(spark, table_dir),
                new_ingest_id(f"week-{last}"))
    return stored_dashboard(store)


def backfill_range_ingest(spark: SparkSession, table_dir: str, term: str = DEFAULT_TERM,
                          start: str | dt.date = "2020-03-01", end: str | dt.date = "2021-03-01",
                          store_root: str | None = None) -> DataFrame:
    """One-off backfill of ``start``..``end`` (both included) into a store, then the dashboard."""
    store = open_store(spark, store_root, "backfill")
    first, last = window_bounds(end, start=start)
    ingest_hits(store, search_hits(spark, table_dir, term, first, last), read_citations(spark, table_dir),
                new_ingest_id("backfill"))
    return stored_dashboard(store)


def append_batch_plain(spark: SparkSession, table_dir: str,
                       ends: tuple[str, ...] = ("2021-02-28", "2021-03-07"),
                       store_root: str | None = None) -> DataFrame:
    """Append the accepted articles of each weekly window with no key, then read all history back.

    Windows that share a date store the shared articles twice, as plain appends do.
    """
    store = open_store(spark, store_root, "plain")
    ensure_checkpoint_dir(spark)
    for end in ends:
        batch = ops.accepted(latest_in_window(read_citations(spark, table_dir), end, 7, with_reason=True))
        batch = batch.checkpoint(eager=True)
        store.append_batch(normalised_tables(batch), new_ingest_id(f"week-{end}"))
    return store.read("pub_info")


def weekly_runs(spark: SparkSession, table_dir: str, term: str) -> DataFrame:
    """Saved searches of ``term`` over a week, each with the ``ingest_id`` that its articles are stored under."""
    return (read_search_requests(spark, table_dir)
            .filter((F.col("term") == term) & (F.datediff("maxdate", "mindate") == 7))
            .withColumn("ingest_id", F.concat_ws("-", F.lit("week"), "maxdate", "request_id")))


def write_partitions(store: Store, name: str, rows: DataFrame) -> None:
    """Write rows to the partitions that their ``ingest_id`` names, replacing those."""
    cols = [f.name for f in store.schemas[name].fields]
    (rows.select(*cols, INGEST).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(INGEST).parquet(store.path(name)))


def write_runs(store: Store, hits: DataFrame) -> None:
    """Normalise accepted articles of many runs and write each run as its own partition."""
    write_partitions(store, "authors", ops.explode_authors(hits, carry=(INGEST,)))
    write_partitions(store, "keywords", ops.explode_keywords(hits, carry=(INGEST,)))
    write_partitions(store, "pub_info", ops.build_pub_info(hits, carry=(INGEST,)))


def weekly_history_replay(spark: SparkSession, table_dir: str, term: str = DEFAULT_TERM,
                          store_root: str | None = None) -> DataFrame:
    """Replay every stored weekly search of ``term`` with plain appends; count stored rows per month.

    All weeks are searched in one pass: the term is matched once, and each
    week's window is joined as the dates it covers.  Each week is written as its
    own ingest partition, exactly what week-by-week appends leave behind.
    """
    store = open_store(spark, store_root, "replay")
    q = search_ops.term_tokens(spark, term)
    weeks = weekly_runs(spark, table_dir, term).select(
        "ingest_id", F.explode(F.sequence("mindate", "maxdate")).alias("search_date"))
    accepted = Corpus(spark, table_dir).accepted
    docs = accepted.withColumn("tokens", tokens(article_text()))
    ensure_checkpoint_dir(spark)
    # The hits feed three writes; one checkpoint keeps them identical and computed once.
    hits = (search_ops.match_all_tokens(docs, q).drop("tokens").join(weeks, "search_date")
            .checkpoint(eager=True))
    write_runs(store, hits)
    return store.read("pub_info").groupBy("month_label").agg(F.count(F.lit(1)).alias("n"))


def weekly_listed_ids_ingest(spark: SparkSession, table_dir: str, term: str = DEFAULT_TERM,
                             store_root: str | None = None) -> DataFrame:
    """Run the weekly searches of ``term`` from the ids that the service listed; one audit row per run.

    Each accepted article is stored by the first run that lists it.  ``rejects`` takes, per run, the
    rejected articles with their reason and the listed ids without a record (``no_record``).  All
    runs are fetched in one pass; running the job again replaces their partitions.
    """
    store = open_store(spark, store_root, "listed")
    ensure_checkpoint_dir(spark)
    runs = weekly_runs(spark, table_dir, term).select(
        "request_id", "maxdate", INGEST, F.struct("requested_at", "request_id").alias("turn"))
    listed = materialize(read_id_lists(spark, table_dir).select("request_id", "pmid").distinct()
                         .join(runs.drop("maxdate"), "request_id"), "listed-ids")
    checked = fetch_checked(read_citations(spark, table_dir), listed).checkpoint(eager=True)
    outcome = listed.join(checked.select("pmid", "accepted", "reason"), "pmid", "left")
    firsts = outcome.filter("accepted").groupBy("pmid").agg(F.min("turn").alias("first_turn"),
                                                           F.min_by(INGEST, "turn").alias(INGEST))
    firsts = materialize(firsts, "first-runs")
    write_partitions(store, "rejects", outcome.filter("accepted IS NULL OR NOT accepted").select(
        "pmid", F.when(F.col("accepted").isNull(), NO_RECORD).otherwise(F.col("reason")).alias("reason"), INGEST))
    write_runs(store, checked.join(firsts, "pmid").drop("accepted", "reason").checkpoint(eager=True))

    new = firsts.groupBy(F.col("first_turn.request_id").alias("request_id")).agg(F.count(F.lit(1)).alias("n_new"))
    counts = outcome.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_ids"), F.count("accepted").alias("n_fetched"),
        F.count_if("accepted").alias("n_accepted"), F.count_if(~F.col("accepted")).alias("n_rejected"))
    names = ["n_ids", "n_fetched", "n_accepted", "n_rejected", "n_new"]
    # One row per week of a single search term, few enough for one running total.
    so_far = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return (runs.join(counts, "request_id", "left").join(new, "request_id", "left").fillna(0, names)
            .select("request_id", "maxdate", *names, F.sum("n_new").over(so_far).alias("n_stored")))


WEEKLY_LISTED_IDS_INGEST_SQL = articles_sql("""
SELECT request_id, maxdate, n_ids, n_fetched, n_accepted, n_rejected, n_new,
  CAST(sum(n_new) OVER (ORDER BY requested_at, request_id) AS BIGINT) AS n_stored
FROM (
  SELECT r.request_id, r.maxdate, r.requested_at, count(l.pmid) AS n_ids, count(c.pmid) AS n_fetched,
    count(a.pmid) AS n_accepted, count(c.pmid) - count(a.pmid) AS n_rejected,
    count(a.pmid) FILTER (WHERE l.turn = 1) AS n_new
  FROM runs r LEFT JOIN listed l USING (request_id)
  LEFT JOIN current c ON c.pmid = l.pmid LEFT JOIN accepted a ON a.pmid = l.pmid
  GROUP BY ALL)""", "accepted", ctes=("""runs AS (
  SELECT * FROM search_requests WHERE term = 'kelvid-19 vaccine' AND maxdate - mindate = 7)""", """listed AS (
  SELECT request_id, pmid, row_number() OVER (PARTITION BY pmid ORDER BY requested_at, request_id) AS turn
  FROM (SELECT DISTINCT request_id, pmid FROM id_lists) JOIN runs USING (request_id))"""))


def _hits_sql(start: str, end: str) -> str:
    return ("hits AS (SELECT pmid, search_date FROM docs WHERE list_has_all(toks, ['kelvid', '19', 'vaccine']) "
            f"AND search_date BETWEEN DATE '{start}' AND DATE '{end}')")


def _stored_dashboard_sql(start: str, end: str) -> str:
    return articles_sql(
        dashboard_sql("(SELECT p.* FROM pub_info p JOIN hits USING (pmid))",
                      "(SELECT a.* FROM authors a JOIN hits USING (pmid))"),
        "pub_info", "authors", ctes=(docs_sql(), _hits_sql(start, end)))


WEEKLY_SEARCH_INGEST_SQL = _stored_dashboard_sql("2021-02-28", "2021-03-07")

BACKFILL_RANGE_INGEST_SQL = _stored_dashboard_sql("2020-03-01", "2021-03-01")

APPEND_BATCH_PLAIN_SQL = articles_sql("""
SELECT p.* FROM pub_info p JOIN accepted a USING (pmid)
WHERE a.search_date BETWEEN DATE '2021-02-21' AND DATE '2021-02-28'
UNION ALL
SELECT p.* FROM pub_info p JOIN accepted a USING (pmid)
WHERE a.search_date BETWEEN DATE '2021-02-28' AND DATE '2021-03-07'""", "pub_info")

WEEKLY_HISTORY_REPLAY_SQL = articles_sql("""
SELECT p.month_label, count(*) AS n
FROM pub_info p JOIN docs d USING (pmid)
JOIN search_requests r ON d.search_date BETWEEN r.mindate AND r.maxdate
WHERE r.term = 'kelvid-19 vaccine' AND r.maxdate - r.mindate = 7
  AND list_has_all(d.toks, ['kelvid', '19', 'vaccine'])
GROUP BY p.month_label""", "pub_info", ctes=(docs_sql(),))
