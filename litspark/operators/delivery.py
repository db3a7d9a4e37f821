"""Audits of the raw deliveries: repeats, lateness, rejects and search coverage.

These read every delivered row (not only current versions) and reduce them with
partially aggregated group-bys keyed by delivery date, pmid or request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litspark.functions import reject_reason, utc_date
from litspark.operators.articles import latest_first
from litspark.session import materialize

REVISED_FIELDS = ("search_date", "journal", "country", "title", "abstract_sections", "pub_date", "authors",
                  "keyword_lists")


def _n(cond) -> F.Column:
    """Number of rows meeting ``cond`` (0, never NULL)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def delivery_history(citations: DataFrame) -> DataFrame:
    """Per pmid: rows, distinct deliveries and requests, highest version, first and last fetch."""
    return citations.groupBy("pmid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fetched_at", "request_id", "version").alias("n_deliveries"),
        F.count_distinct("request_id").alias("n_requests"),
        F.max("version").alias("max_version"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


DELIVERY_KEY = ("pmid", "version", "request_id", "fetched_at")


def exact_repeats_by_date(citations: DataFrame) -> DataFrame:
    """``(fetch_date, n_repeats)``: rows minus distinct rows per UTC delivery date (NULLs equal).

    Identical rows share their delivery key, so keys are counted first on four
    scalar columns; only rows whose key occurs more than once -- usually a few
    percent -- are compared on every column.
    """
    repeated_keys = (citations.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("_k"))
                     .filter(F.col("_k") > 1).drop("_k"))
    # The key columns are never NULL, so a plain equi-join on them is exact.
    suspects = citations.join(repeated_keys, list(DELIVERY_KEY), "left_semi")
    copies = suspects.groupBy(*citations.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.withColumn("fetch_date", utc_date("fetched_at"))
            .groupBy("fetch_date").agg(F.sum(F.col("_copies") - 1).cast("long").alias("n_repeats")))


def delivery_quality_profile(citations: DataFrame) -> DataFrame:
    """Per UTC delivery date: rows, distinct pmids, exact repeats and missing fields.

    Field counts are one partially aggregated pass over narrow flags; exact
    repeats come from :func:`exact_repeats_by_date`, so full nested rows are
    only shuffled for rows that share a delivery key.
    """
    per_date = (citations.withColumn("fetch_date", utc_date("fetched_at"))
                .groupBy("fetch_date").agg(
                    F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("pmid").alias("n_pmids"),
                    _n(F.col("title").isNull()).alias("n_null_title"),
                    _n(F.col("title") == "").alias("n_empty_title"),
                    _n(F.col("abstract_sections").isNull()).alias("n_null_abstract"),
                    _n(F.col("authors").isNull()).alias("n_null_authors"),
                    _n(F.col("country").isNull()).alias("n_null_country"),
                    _n(F.col("keyword_lists").isNull()).alias("n_null_keywords"),
                    _n(F.col("version") > 1).alias("n_versions_gt1")))
    repeats = exact_repeats_by_date(citations)
    return (per_date.join(repeats, "fetch_date", "left")
            .select("fetch_date", "n_rows", "n_pmids", F.coalesce("n_repeats", F.lit(0)).cast("long").alias("n_repeats"),
                    "n_null_title", "n_empty_title", "n_null_abstract", "n_null_authors", "n_null_country",
                    "n_null_keywords", "n_versions_gt1"))


def late_arrival_report(citations: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per UTC delivery date: rows, late rows, and the largest and mean lag in days."""
    lag = F.datediff(F.col("fetch_date"), F.col("search_date"))
    return (citations.select(utc_date("fetched_at").alias("fetch_date"), "search_date")
            .groupBy("fetch_date").agg(
                F.count(F.lit(1)).alias("n_rows"),
                _n(lag > late_after_days).alias("n_late"),
                F.max(lag).cast("int").alias("max_lag_days"),
                F.avg(lag).cast("double").alias("mean_lag_days"),
            ))


def first_deliveries(citations: DataFrame) -> DataFrame:
    """Each pmid's earliest delivered row (ties: highest version)."""
    w = Window.partitionBy("pmid").orderBy(F.asc("fetched_at"), F.desc("version"), F.asc("request_id"),
                                           F.asc_nulls_first("search_date"))
    return citations.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def missed_by_window(citations: DataFrame, window_days: int = 7) -> DataFrame:
    """Articles whose first delivery came more than ``window_days`` after their search date."""
    first = first_deliveries(citations.select("pmid", "fetched_at", "version", "request_id", "search_date"))
    first_date = utc_date("fetched_at")
    return (first.select("pmid", "search_date", first_date.alias("first_fetch_date"))
            .withColumn("lag_days", F.datediff("first_fetch_date", "search_date").cast("int"))
            .filter(F.col("lag_days") > window_days))


def reject_reason_summary(citations: DataFrame) -> DataFrame:
    """Per UTC delivery date and outcome (``accepted`` or the reason): delivered rows."""
    return (citations.select(utc_date("fetched_at").alias("fetch_date"),
                             F.coalesce(reject_reason(), F.lit("accepted")).alias("outcome"))
            .groupBy("fetch_date", "outcome").agg(F.count(F.lit(1)).alias("n")))


def search_fetch_audit(id_lists: DataFrame, citations: DataFrame) -> DataFrame:
    """Per request: ids listed, ids delivered, listed-but-missing and delivered-but-unlisted."""
    listed = id_lists.select("request_id", "pmid").distinct().withColumn("_listed", F.lit(True))
    fetched = citations.select("request_id", "pmid").distinct().withColumn("_fetched", F.lit(True))
    both = listed.join(fetched, ["request_id", "pmid"], "full_outer")
    is_listed = F.col("_listed").isNotNull()
    is_fetched = F.col("_fetched").isNotNull()
    return both.groupBy("request_id").agg(
        _n(is_listed).alias("n_ids"),
        _n(is_fetched).alias("n_fetched"),
        _n(is_listed & ~is_fetched).alias("n_missing"),
        _n(is_fetched & ~is_listed).alias("n_unlisted"),
    )


def revision_log(citations: DataFrame) -> DataFrame:
    """``(pmid, from_version, to_version, field, arrived_at)``: each field that a later version changed.

    Versions are compared with the next lower one delivered.  Their numbers are read first, so only
    articles that were revised at all have their records shuffled and compared.
    """
    by_version = Window.partitionBy("pmid").orderBy("version")
    steps = materialize(citations.groupBy("pmid", "version").agg(F.min("fetched_at").alias("arrived_at"))
                        .withColumn("from_version", F.lag("version").over(by_version))
                        .filter("from_version IS NOT NULL"), "revisions")
    pick = Window.partitionBy("pmid", "version").orderBy(*latest_first())
    records = (citations.join(steps, "pmid", "left_semi").withColumn("_rn", F.row_number().over(pick))
               .filter("_rn = 1").select("pmid", "version", *REVISED_FIELDS))
    compared = records.withColumn("before", F.lag(F.struct(*REVISED_FIELDS)).over(by_version))
    changed = F.array_compact(F.array(*[F.when(~F.col(f).eqNullSafe(F.col("before")[f]), F.lit(f))
                                        for f in REVISED_FIELDS]))
    return (compared.filter("before IS NOT NULL").select("pmid", "version", F.explode(changed).alias("field"))
            .join(steps, ["pmid", "version"])
            .select("pmid", "from_version", F.col("version").alias("to_version"), "field", "arrived_at"))
