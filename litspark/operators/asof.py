"""Records as they stood at given times: an as-of join without comparing times pairwise.

Questions and records are put in one row of events per article, and a running minimum carries the record that is
current at each moment up to the questions asked then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litspark.operators.articles import CONTENT_COLUMNS


def _standing() -> Column:
    """A record as a struct whose smallest value is the current one (see ``latest_versions``)."""
    fetched = F.col("fetched_at").cast("timestamp")
    return F.struct((-F.col("version")).alias("newest"), (-F.unix_micros(fetched)).alias("latest"), "request_id",
                    *CONTENT_COLUMNS, "version", "fetched_at")


def records_as_of(questions: DataFrame, records: DataFrame) -> DataFrame:
    """``questions`` ``(pmid, asked_at, ...)`` with ``seen``, the record of the article current then, or null.

    A record fetched at exactly the time asked for is seen.  ``latest_version`` is the highest version the article ever
    had.  All records of one delivery are cut to the best one before the shuffle, so an article has at most one event per
    delivery and question, however often it was delivered.
    """
    asked = [c for c in questions.columns if c != "pmid"]
    wanted = records.join(questions.select("pmid").distinct(), "pmid", "left_semi")
    best = wanted.groupBy("pmid", F.col("fetched_at").cast("timestamp").alias("_at")).agg(F.min(_standing()).alias("_record"))
    events = (best.withColumn("_question", F.lit(None).cast(questions.select(F.struct(*asked).alias("q")).schema["q"].dataType))
              .unionByName(questions.select("pmid", F.col("asked_at").cast("timestamp").alias("_at"),
                                            F.struct(*asked).alias("_question")), allowMissingColumns=True))
    article = Window.partitionBy("pmid")
    so_far = article.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumns({"seen": F.min("_record").over(so_far), "latest_version": F.max("_record.version").over(article)})
            .filter(F.col("_question").isNotNull())
            .select("pmid", *[F.col(f"_question.`{c}`").alias(c) for c in asked], "seen", "latest_version"))
