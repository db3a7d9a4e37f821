"""Migration rules of the old text store, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from litspark.operators import reports
from litspark.operators.ranking import rank_rows
from litspark.plans import legacy


def test_month_spellings_unify(spark):
    rows = [("t", "a", "X", "2021-03-01 00:00:00"), ("t", "a", "X", "2021-03"), ("u", None, None, "2021-None"),
            ("v", None, "Y", "None-None"), ("w", None, "Y", "2021-13"), ("w", None, "Y", None)]
    df = spark.createDataFrame(rows, "title string, abstract string, country string, pub_date string")
    got = {(r.title, r.month_label): (r.pub_month, r.copies) for r in legacy.migrated_pub_info(df).collect()}
    assert got == {("t", "2021-03"): (dt.date(2021, 3, 1), 2), ("u", "2021-None"): (None, 1),
                   ("v", "None-None"): (None, 1), ("w", "2021-13"): (None, 1), ("w", None): (None, 1)}


def test_affiliations_unquote(spark):
    # Made-up affiliation texts as the old store printed them.
    rows = [("'Lab A'",), ('"St Ann\'s Hospital"',), ("",), (None,), ("'x\"",), ("''",), ("'",)]
    df = spark.createDataFrame([("t", "A B", r[0]) for r in rows], "title string, author string, affiliation_info string")
    got = [r.affiliation for r in legacy.migrated_authors(df).collect()]
    assert got == ["Lab A", "St Ann's Hospital", None, None, "'x\"", None, "'"]


def test_ranking_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], "month_label string")
    assert reports.pubs_by_month(empty).count() == 0
    assert rank_rows(spark.range(0).withColumn("k", F.lit(1)), [F.asc("id")], group=["k"]).count() == 0
