"""Jobs over landed article XML files: parse into nested rows, and audit every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litspark.operators.articles import validate
from litspark.plans.ingest import normalised_tables, stored_dashboard
from litspark.plans.store import Store, new_ingest_id
from litspark.schemas import QUARANTINE, REJECT, STORE_TABLES
from litspark.session import materialize, scratch_path
from litspark.sources import xml
from litspark.sources.tables import read_xml_files

XML_STORE = {**STORE_TABLES, "rejects": REJECT, "quarantine": QUARANTINE}


def _slices(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scan_article_xml(spark: SparkSession, table_dir: str) -> DataFrame:
    """One nested row per well-formed ``PubmedArticle`` record of every landed file."""
    return xml.scan_article_xml(read_xml_files(spark, table_dir), rebalance=_slices(spark))


def xml_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Malformed records of every landed file, with the file name and the reason."""
    return xml.quarantine(read_xml_files(spark, table_dir), rebalance=_slices(spark))


def xml_file_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per landed file: records parsed, malformed and skipped, and whether it is complete."""
    return xml.xml_file_audit(read_xml_files(spark, table_dir), rebalance=_slices(spark))


def xml_landing_to_dashboard(spark: SparkSession, table_dir: str, store_root: str | None = None) -> DataFrame:
    """Landed XML files all the way: parse, validate, store the three tables, return the dashboard rows.

    An article delivered in several files counts by its record in the earliest-landed one (ties: the
    smallest file name, then the first record).  The store also takes rejected articles with their
    reason, and malformed records with file name and text.
    """
    store = Store(spark, store_root or scratch_path(spark, "xml-store"), XML_STORE)
    store.create_tables()
    ingest_id = new_ingest_id("xml")
    files = read_xml_files(spark, table_dir)
    parsed = materialize(xml.parse_records(xml.split_records(files, _slices(spark))), "xml-records")
    store.write("quarantine", xml.malformed(parsed), ingest_id)
    articles = (parsed.filter("kind = 'article' AND well_formed AND pmid IS NOT NULL")
                .join(files.select("file_name", "landed_at"), "file_name"))
    first = Window.partitionBy("pmid").orderBy("landed_at", "file_name", "record_no")
    checked = materialize(validate(articles.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1")
                                   .select(*xml.ARTICLE_COLUMNS)), "xml-articles")
    store.write("rejects", checked.filter("NOT accepted"), ingest_id)
    store.append_batch(normalised_tables(checked.filter("accepted")), ingest_id)
    return stored_dashboard(store)
