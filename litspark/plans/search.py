"""Search jobs: keyword match, BM25 ranking, saved-search validation and replay, term trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import tokens
from litspark.operators import search as ops
from litspark.operators.articles import latest_versions
from litspark.operators.ranking import rank_rows
from litspark.plans.sql_common import articles_sql, full_lower_sql
from litspark.sources.tables import read_citations, read_search_requests

DEFAULT_TERM = "kelvid-19 vaccine"
#: Up to so many different query tokens are looked for while records are read; with more, all tokens are carried along.
MOST_QUERY_TOKENS = 2000


def _searched(spark: SparkSession, table_dir: str, wanted: list[str] | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current articles as ``(pmid, *keep, length, tokens)``, with the tokens that searches look for."""
    rows = ops.query_token_counts(read_citations(spark, table_dir), wanted)
    return latest_versions(rows, columns=("pmid", *keep, "length", "tokens"))


def _all_query_tokens(terms: DataFrame) -> list[str] | None:
    found = terms.select(F.explode("q").alias("t")).distinct().limit(MOST_QUERY_TOKENS + 1).collect()
    return [row.t for row in found] if len(found) <= MOST_QUERY_TOKENS else None


def search_keyword(spark: SparkSession, table_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """``(pmid)`` of current articles containing every token of ``term``."""
    q = ops.term_tokens(spark, term)
    return ops.match_all_tokens(_searched(spark, table_dir, q), q).select("pmid")


def phrase_search(spark: SparkSession, table_dir: str, term: str = DEFAULT_TERM, n: int = 10) -> DataFrame:
    """``(pmid, extra, phrase)``: current articles that have the words of ``term`` near each other in one field.

    ``extra`` is the number of other words in the shortest stretch that holds them all, at most ``n``; ``phrase`` tells
    whether they stand side by side in the order of the term.  Title, abstract sections and keywords are separate fields.
    """
    q = ops.phrase_tokens(spark, term)
    rows = read_citations(spark, table_dir).withColumn("fields", F.filter(
        ops.text_fields(), lambda field: F.size(F.array_intersect(field, F.array(*map(F.lit, q)))) == len(set(q))))
    rows = rows.withColumns({"extra": F.array_min(F.transform("fields", lambda field: ops.closest_run(field, q))).cast("int"),
                             "phrase": F.exists("fields", lambda field: ops.has_phrase(field, q))}).drop("fields")
    return latest_versions(rows, columns=("pmid", "extra", "phrase")).filter(F.col("extra") <= n)


def rank_by_relevance(spark: SparkSession, table_dir: str, term: str = DEFAULT_TERM,
                      k: int = 100000) -> DataFrame:
    """``(pmid, score, rank)``: BM25-ranked matches of ``term``, the first ``k`` ranks kept.

    The rank is computed by range partitioning on the score (no single-task
    global window), so it scales with the number of matches.
    """
    docs = _searched(spark, table_dir, ops.term_tokens(spark, term))
    hits = ops.term_matches(docs, ops.terms_frame(spark, term), keep=())
    ranked = rank_rows(hits, [F.desc("score"), F.asc("pmid")])
    return ranked.filter(F.col("rank") <= k).select("pmid", "score", "rank")


def request_problems(requests: DataFrame) -> DataFrame:
    """Add ``problem`` (``no_tokens``, ``window_reversed`` or NULL) and ``valid``."""
    problem = (F.when(F.size(tokens("term")) == 0, F.lit("no_tokens"))
               .when(F.col("mindate") > F.col("maxdate"), F.lit("window_reversed")))
    return requests.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull())


def validate_search_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(request_id, valid, problem)`` for every saved search."""
    return request_problems(read_search_requests(spark, table_dir)).select("request_id", "valid", "problem")


VALIDATE_SEARCH_REQUESTS_SQL = """
SELECT request_id, problem IS NULL AS valid, problem FROM (
  SELECT request_id, CASE
    WHEN len(list_filter(regexp_split_to_array(lower(term), '[^\\pL\\pN]+'), lambda t: t <> '')) = 0
      THEN 'no_tokens'
    WHEN mindate > maxdate THEN 'window_reversed' END AS problem
  FROM search_requests)"""


def run_saved_searches(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(request_id, pmid, position)``: each valid saved search's hits in its requested order.

    Hits of all requests are found at once: terms are matched per distinct token
    set, and each request's window is joined as the dates it covers, an
    equi-join on ``(term_key, search_date)`` instead of a range join.  Positions
    come from a range-partitioned ranking, so a request with very many hits is
    spread over many tasks; ``retmax`` then caps them.
    """
    requests = (request_problems(read_search_requests(spark, table_dir)).filter("valid")
                .withColumn("q", F.array_distinct(tokens("term")))
                .withColumn("term_key", ops.term_key(F.col("q"))))
    docs = _searched(spark, table_dir, _all_query_tokens(requests), keep=("search_date",))
    hits = ops.term_matches(docs, requests.select("term_key", "q").distinct())
    days = requests.select("request_id", "term_key", "sort", "retmax",
                           F.explode(F.sequence("mindate", "maxdate")).alias("search_date"))
    per_request = hits.join(days, ["term_key", "search_date"])
    by_date = F.col("sort") == F.lit("pub_date")
    first_key = F.when(by_date, -F.datediff("search_date", F.lit("1970-01-01").cast("date")).cast("double")) \
        .otherwise(-F.col("score"))
    ranked = rank_rows(per_request.withColumn("_k", first_key), [F.asc("_k"), F.asc("pmid")],
                       group=["request_id"], rank_col="position")
    return (ranked.filter(F.col("retmax").isNull() | (F.col("position") <= F.col("retmax")))
            .select("request_id", "pmid", "position"))


def term_match_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(term_key, month, n)``: current articles matching each distinct saved term, per month."""
    terms = (read_search_requests(spark, table_dir)
             .select(F.array_distinct(tokens("term")).alias("q"))
             .filter(F.size("q") > 0)
             .select(ops.term_key(F.col("q")).alias("term_key"), "q")
             .dropDuplicates(["term_key"]))
    docs = _searched(spark, table_dir, _all_query_tokens(terms), keep=("search_date",))
    hits = ops.term_matches(docs, terms, with_scores=False)
    return (hits.groupBy("term_key", F.trunc("search_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))


def docs_sql(src: str = "current") -> str:
    """DuckDB ``docs`` relation: pmid, search date and search tokens of each article."""
    text = ("concat_ws(' ', title, array_to_string(abstract_sections, ' '), "
            "array_to_string(list_transform(keyword_lists, lambda l: array_to_string(l, ' ')), ' '))")
    return (f"docs AS (SELECT pmid, search_date, list_filter(regexp_split_to_array("
            f"{full_lower_sql(text)}, '[^\\pL\\pN]+'), lambda t: t <> '') AS toks FROM {src})")


SEARCH_KEYWORD_SQL = articles_sql(
    "SELECT pmid FROM docs WHERE list_has_all(toks, ['kelvid', '19', 'vaccine'])",
    "current", ctes=(docs_sql(),))

RANK_BY_RELEVANCE_SQL = articles_sql("""
SELECT pmid, score, CAST(row_number() OVER (ORDER BY score DESC, pmid) AS INT) AS rank FROM (
  SELECT d.pmid, round(sum(ln(1 + (s.n - f.df + 0.5) / (f.df + 0.5))
           * len(list_filter(d.toks, lambda x: x = f.t)) * 2.2
           / (len(list_filter(d.toks, lambda x: x = f.t)) + 1.2 * (0.25 + 0.75 * len(d.toks) / s.avgdl))), 6)
         AS score
  FROM docs d, stats s, dfs f
  WHERE list_has_all(d.toks, ['kelvid', '19', 'vaccine'])
  GROUP BY d.pmid)
QUALIFY rank <= 100000""", "current", ctes=(
    docs_sql(),
    "stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM docs)",
    "q AS (SELECT unnest(['kelvid', '19', 'vaccine']) AS t)",
    "dfs AS (SELECT q.t, count(*) FILTER (WHERE list_contains(d.toks, q.t)) AS df FROM q, docs d GROUP BY q.t)"))

TERM_MATCH_TREND_SQL = articles_sql("""
SELECT t.term_key, CAST(date_trunc('month', d.search_date) AS DATE) AS month, count(*) AS n
FROM terms t JOIN docs d ON list_has_all(d.toks, t.q)
GROUP BY ALL""", "current", ctes=(
    docs_sql(),
    "terms AS (SELECT DISTINCT array_to_string(list_sort(list_distinct(q)), ' ') AS term_key, "
    "list_distinct(q) AS q FROM (SELECT list_filter(regexp_split_to_array(" + full_lower_sql("term")
    + ", '[^\\pL\\pN]+'), lambda t: t <> '') AS q FROM search_requests) WHERE len(q) > 0)"))

RUN_SAVED_SEARCHES_SQL = articles_sql("""
SELECT request_id, pmid, position FROM (
  SELECT r.request_id, d.pmid, r.retmax,
    CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY
      CASE WHEN r.sort = 'pub_date' THEN -(d.search_date - DATE '1970-01-01') ELSE -sc.score END, d.pmid)
      AS INT) AS position
  FROM reqs r JOIN docs d ON list_has_all(d.toks, r.q) AND d.search_date BETWEEN r.mindate AND r.maxdate
  JOIN scores sc ON sc.term_key = r.term_key AND sc.pmid = d.pmid)
WHERE retmax IS NULL OR position <= retmax""", "current", ctes=(
    docs_sql(),
    "stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM docs)",
    "reqs AS (SELECT request_id, sort, retmax, mindate, maxdate, list_distinct(q) AS q, "
    "array_to_string(list_sort(list_distinct(q)), ' ') AS term_key FROM (SELECT *, list_filter("
    "regexp_split_to_array(" + full_lower_sql("term") + ", '[^\\pL\\pN]+'), lambda t: t <> '') AS q "
    "FROM search_requests) WHERE len(q) > 0 AND mindate <= maxdate)",
    "qt AS (SELECT DISTINCT term_key, unnest(q) AS t FROM reqs)",
    "dfs AS (SELECT t, count(*) AS df FROM (SELECT DISTINCT t FROM qt) q JOIN docs d "
    "ON list_contains(d.toks, q.t) GROUP BY t)",
    "scores AS (SELECT qt.term_key, d.pmid, round(sum(ln(1 + (s.n - f.df + 0.5) / (f.df + 0.5)) "
    "* len(list_filter(d.toks, lambda x: x = qt.t)) * 2.2 / (len(list_filter(d.toks, lambda x: x = qt.t)) "
    "+ 1.2 * (0.25 + 0.75 * len(d.toks) / s.avgdl))), 6) AS score "
    "FROM qt JOIN dfs f USING (t) JOIN docs d ON list_contains(d.toks, qt.t), stats s GROUP BY ALL)"))
