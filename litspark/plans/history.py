"""The dashboard as it stood after every weekly delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import articles as ops
from litspark.operators.ranking import rank_rows
from litspark.operators.reports import named_authors
from litspark.operators.series import running_top_k
from litspark.sources.tables import read_citations
from litspark.streaming.ingest import first_accepted


def weekly_dashboard_series(spark: SparkSession, table_dir: str, months: int = 13, countries: int = 11,
                            authors: int = 3) -> DataFrame:
    """``(fetched_at, panel, rank, label, n, detail)`` after every distinct delivery time.

    The store grows as the incremental ingest grows it: each article is stored
    at its first accepted delivery, once.  Steps that store nothing repeat the
    previous rows.  All steps are computed in one pass from per-step
    increments (see :mod:`litspark.operators.series`).
    """
    citations = read_citations(spark, table_dir)
    steps = rank_rows(citations.select("fetched_at").distinct(), [F.asc("fetched_at")], rank_col="step")
    last_step = steps.count()
    stored = (first_accepted(ops.validate(citations).filter("accepted").drop("accepted", "reason"))
              .join(steps, "fetched_at"))
    pub = ops.build_pub_info(stored, carry=("step",))
    by_month = pub.select(F.col("month_label").alias("key"), "step", F.lit(1).alias("n_inc"))
    by_country = pub.select(F.col("country").alias("key"), "step", F.lit(1).alias("n_inc"))
    author_rows = named_authors(ops.explode_authors(stored, carry=("step",))).select(
        F.col("author").alias("key"), "step", F.lit(1).alias("n_inc"), F.col("affiliation").alias("detail"))
    panels = [
        running_top_k(by_month, last_step, months).select(
            "t", F.lit("month").alias("panel"), "rank", "key", "n", F.lit(None).cast("string").alias("detail")),
        running_top_k(by_country, last_step, countries).select(
            "t", F.lit("country").alias("panel"), "rank", "key", "n", F.lit(None).cast("string").alias("detail")),
        running_top_k(author_rows, last_step, authors, with_detail=True).select(
            "t", F.lit("author").alias("panel"), "rank", "key", "n", "detail"),
    ]
    rows = panels[0].unionByName(panels[1]).unionByName(panels[2])
    return (rows.join(steps.withColumnRenamed("step", "t"), "t")
            .select("fetched_at", "panel", F.col("rank").cast("int").alias("rank"), F.col("key").alias("label"),
                    "n", "detail"))
