"""Readers for the delivered tables kept as Parquet in one folder.

Each reader names the columns it returns so that Parquet scans prune to them,
and filters written on the result reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def read_citations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delivered article records: one row per delivery of a pmid version."""
    return read_table(spark, table_dir, "citations")


def read_search_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saved search runs: term, publication-date window, order and cap."""
    return read_table(spark, table_dir, "search_requests")


def read_id_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids the search service listed per request."""
    return read_table(spark, table_dir, "id_lists")


def read_xml_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed XML files, one row per file with its whole text."""
    return read_table(spark, table_dir, "xml_files")


def read_legacy(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One table of the old untyped store (``pub_info``, ``authors`` or ``keywords``)."""
    return read_table(spark, table_dir, f"legacy_{name}")
