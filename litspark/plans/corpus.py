"""Lazily derived article frames shared by the jobs.

``current``  -- one record per pmid, its latest delivered version
``accepted`` -- current records that pass validation
``pub_info``, ``authors``, ``keywords`` -- the three normalised tables

Nothing here runs a Spark job; each property only extends the logical plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litspark.operators import articles as ops
from litspark.sources.tables import read_citations


class Corpus:
    """Article frames derived from the ``citations`` table in ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir

    @property
    def citations(self) -> DataFrame:
        return read_citations(self.spark, self.table_dir)

    @property
    def current(self) -> DataFrame:
        return ops.latest_versions(self.citations)

    @property
    def current_checked(self) -> DataFrame:
        """Current records with their rejection ``reason`` (NULL when accepted)."""
        return ops.latest_versions(self.citations, with_reason=True)

    @property
    def accepted(self) -> DataFrame:
        return ops.accepted(self.current_checked)

    @property
    def accepted_with_month(self) -> DataFrame:
        """Accepted articles with ``month_label`` and ``pub_month`` added."""
        return ops.with_pub_month(self.accepted)

    @property
    def pub_info(self) -> DataFrame:
        return ops.build_pub_info(self.accepted)

    @property
    def authors(self) -> DataFrame:
        return ops.explode_authors(self.accepted)

    @property
    def keywords(self) -> DataFrame:
        return ops.explode_keywords(self.accepted)
