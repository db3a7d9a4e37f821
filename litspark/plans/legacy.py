"""Migration of the old untyped store and reconciliation with the new tables.

The old store kept three all-text tables appended week by week with no key:
months were written either as ``YYYY-MM-DD hh:mm:ss`` or as ``YYYY-MM`` /
``YYYY-None``, affiliations were quoted text cut from a printed list, and
overlapping weeks stored the same article twice.  Migration types the month,
unquotes affiliations and collapses repeated publication rows into one row
with a ``copies`` count; author and keyword rows keep their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litspark.operators.ranking import rank_rows
from litspark.plans.corpus import Corpus
from litspark.plans.sql_common import articles_sql
from litspark.plans.store import Store, new_ingest_id
from litspark.session import scratch_path
from litspark.sources.tables import read_legacy

LEGACY_PERIOD = ("2020-03-01", "2021-06-27")

MIGRATED_TABLES = {
    "pub_info": T.StructType([
        T.StructField("title", T.StringType()), T.StructField("abstract", T.StringType()),
        T.StructField("country", T.StringType()), T.StructField("month_label", T.StringType()),
        T.StructField("pub_month", T.DateType()), T.StructField("copies", T.LongType())]),
    "authors": T.StructType([
        T.StructField("title", T.StringType()), T.StructField("author", T.StringType()),
        T.StructField("affiliation", T.StringType())]),
    "keywords": T.StructType([
        T.StructField("title", T.StringType()), T.StructField("keyword", T.StringType())]),
}


def legacy_month_label(pub_date) -> F.Column:
    """``YYYY-MM-DD hh:mm:ss`` becomes ``YYYY-MM``; any other value is kept."""
    return F.when(pub_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  F.substring(pub_date, 1, 7)).otherwise(pub_date)


def legacy_pub_month(label) -> F.Column:
    """First day of the month for a ``YYYY-MM`` label with a month from 01 to 12, else NULL."""
    return F.when(label.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"),
                  F.try_to_date(F.concat(label, F.lit("-01")), "yyyy-MM-dd"))


def unquote(text) -> F.Column:
    """Remove one pair of matching enclosing quotes (``'`` or ``"``); empty text becomes NULL."""
    quoted = (F.length(text) >= 2) & (
        (text.startswith("'") & text.endswith("'")) | (text.startswith('"') & text.endswith('"')))
    inner = F.when(quoted, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text)
    return F.when(inner == "", F.lit(None).cast("string")).otherwise(inner)


def migrated_pub_info(legacy_pub_info: DataFrame) -> DataFrame:
    """Typed publication rows, one per distinct row, with the number of legacy copies."""
    labelled = legacy_pub_info.select("title", "abstract", "country",
                                      legacy_month_label(F.col("pub_date")).alias("month_label"))
    return (labelled.groupBy("title", "abstract", "country", "month_label")
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("pub_month", legacy_pub_month(F.col("month_label")))
            .select("title", "abstract", "country", "month_label", "pub_month", "copies"))


def migrated_authors(legacy_authors: DataFrame) -> DataFrame:
    """Author rows with the affiliation unquoted (all rows kept)."""
    return legacy_authors.select("title", "author", unquote(F.col("affiliation_info")).alias("affiliation"))


def migrate_legacy_store(spark: SparkSession, table_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the typed old store (publications collapsed, authors unquoted, keywords as-is); return publications."""
    store = Store(spark, store_root or scratch_path(spark, "migrated"), MIGRATED_TABLES)
    store.create_tables()
    store.append_batch({
        "authors": migrated_authors(read_legacy(spark, table_dir, "authors")),
        "keywords": read_legacy(spark, table_dir, "keywords"),
        "pub_info": migrated_pub_info(read_legacy(spark, table_dir, "pub_info")),
    }, new_ingest_id("migration"))
    return store.read("pub_info")


_LEGACY_LABEL_SQL = ("CASE WHEN regexp_full_match(pub_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                     "THEN substr(pub_date, 1, 7) ELSE pub_date END")

MIGRATED_PUB_INFO_SQL = f"""
migrated AS (
  SELECT title, abstract, country, month_label,
    CASE WHEN regexp_full_match(month_label, '[0-9]{{4}}-(0[1-9]|1[0-2])')
         THEN CAST(month_label || '-01' AS DATE) END AS pub_month, count(*) AS copies
  FROM (SELECT title, abstract, country, {_LEGACY_LABEL_SQL} AS month_label FROM legacy_pub_info)
  GROUP BY ALL)"""

MIGRATE_LEGACY_STORE_SQL = "WITH " + MIGRATED_PUB_INFO_SQL + "\nSELECT * FROM migrated"


def legacy_duplicate_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per old table: rows, distinct rows, extra copies and distinct titles."""
    parts = []
    for name in ("pub_info", "authors", "keywords"):
        t = read_legacy(spark, table_dir, name)
        per_row = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(per_row.agg(
            F.lit(f"legacy_{name}").alias("table_name"),
            F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n_extra"),
            F.count_distinct("title").alias("n_titles")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LEGACY_DUPLICATE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT 'legacy_{n}' AS table_name, count(*) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM legacy_{n})) AS n_distinct, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM legacy_{n})) AS n_extra, "
    f"count(DISTINCT title) AS n_titles FROM legacy_{n}"
    for n in ("pub_info", "authors", "keywords"))


def legacy_new_month_reconciliation(spark: SparkSession, table_dir: str,
                                    period: tuple[str, str] = LEGACY_PERIOD) -> DataFrame:
    """Per month label: old-store copies and distinct rows against new publication rows of the same period."""
    old = (migrated_pub_info(read_legacy(spark, table_dir, "pub_info")).groupBy("month_label")
           .agg(F.sum("copies").cast("long").alias("n_legacy_rows"), F.count(F.lit(1)).alias("n_legacy")))
    corpus = Corpus(spark, table_dir)
    in_period = corpus.accepted_with_month.filter(F.col("search_date").between(F.lit(period[0]).cast("date"),
                                                                               F.lit(period[1]).cast("date")))
    new = in_period.groupBy("month_label").agg(F.count(F.lit(1)).alias("n_new"))
    joined = old.join(new, old["month_label"].eqNullSafe(new["month_label"]), "full_outer")
    return joined.select(F.coalesce(old["month_label"], new["month_label"]).alias("month_label"),
                         F.coalesce("n_legacy_rows", F.lit(0)).cast("long").alias("n_legacy_rows"),
                         F.coalesce("n_legacy", F.lit(0)).cast("long").alias("n_legacy"),
                         F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"))


LEGACY_NEW_MONTH_RECONCILIATION_SQL = articles_sql("""
SELECT coalesce(o.month_label, n.month_label) AS month_label, coalesce(o.r, 0)::BIGINT AS n_legacy_rows,
  coalesce(o.d, 0)::BIGINT AS n_legacy, coalesce(n.c, 0)::BIGINT AS n_new
FROM (SELECT month_label, sum(copies) AS r, count(*) AS d FROM migrated GROUP BY month_label) o
FULL OUTER JOIN (SELECT p.month_label, count(*) AS c FROM pub_info p JOIN accepted a USING (pmid)
                 WHERE a.search_date BETWEEN DATE '2020-03-01' AND DATE '2021-06-27' GROUP BY 1) n
ON o.month_label IS NOT DISTINCT FROM n.month_label""", "pub_info", ctes=(MIGRATED_PUB_INFO_SQL,))


def combined_history_by_country(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per journal country: migrated old rows, new rows, their sum and its rank."""
    old = (migrated_pub_info(read_legacy(spark, table_dir, "pub_info"))
           .groupBy("country").agg(F.count(F.lit(1)).alias("n_legacy")))
    new = Corpus(spark, table_dir).pub_info.groupBy("country").agg(F.count(F.lit(1)).alias("n_new"))
    joined = old.join(new, old["country"].eqNullSafe(new["country"]), "full_outer").select(
        F.coalesce(old["country"], new["country"]).alias("country"),
        F.coalesce("n_legacy", F.lit(0)).cast("long").alias("n_legacy"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"))
    joined = joined.withColumn("n", F.col("n_legacy") + F.col("n_new"))
    return (rank_rows(joined, [F.desc("n"), F.asc_nulls_last("country")])
            .select("country", "n_legacy", "n_new", "n", "rank"))


COMBINED_HISTORY_BY_COUNTRY_SQL = articles_sql("""
SELECT country, n_legacy, n_new, n_legacy + n_new AS n,
  CAST(row_number() OVER (ORDER BY n_legacy + n_new DESC, country NULLS LAST) AS INT) AS rank
FROM (SELECT coalesce(o.country, n.country) AS country, coalesce(o.c, 0)::BIGINT AS n_legacy,
        coalesce(n.c, 0)::BIGINT AS n_new
      FROM (SELECT country, count(*) AS c FROM migrated GROUP BY country) o
      FULL OUTER JOIN (SELECT country, count(*) AS c FROM pub_info GROUP BY country) n
      ON o.country IS NOT DISTINCT FROM n.country)""", "pub_info", ctes=(MIGRATED_PUB_INFO_SQL,))
