"""Appends, month counts, audits of listed ids and backfills on made-up articles with results worked out by hand."""

import datetime as dt
from collections import Counter

from litspark.operators import articles as ops
from litspark.operators.delivery import search_fetch_audit
from litspark.operators.reports import month_value_counts
from litspark.plans import ingest
from litspark.schemas import CITATION
from tests.conftest import author, citation, pub


def article(pmid, title="alpha", day=dt.date(2021, 3, 1), month="Mar", country="X", version=1):
    return citation(pmid, title, ["text"], country, pub("2021", month), [author("A", "B", ["Lab"])], [],
                    version=version, search_date=day)


def write_citations(spark, folder, rows):
    spark.createDataFrame(rows, CITATION).write.parquet(f"{folder}/citations.parquet")


def test_windows_that_share_a_date_store_its_articles_twice(spark, tmp_path):
    days = {1: (2, 20), 2: (2, 21), 3: (2, 28), 4: (3, 7), 5: (3, 8)}
    rows = [article(pmid, day=dt.date(2021, *day)) for pmid, day in days.items()]
    rows.append(article(6, day=dt.date(2021, 2, 28), country=None))
    write_citations(spark, tmp_path, rows)
    stored = ingest.append_batch_plain(spark, str(tmp_path), store_root=f"{tmp_path}/store")
    assert Counter(r.pmid for r in stored.collect()) == {2: 1, 3: 2, 4: 1}


def test_months_are_counted_without_unknown_ones(spark):
    rows = [article(1), article(2), article(3, month="Dec"), article(4, month=None)]
    counted = month_value_counts(ops.build_pub_info(spark.createDataFrame(rows, CITATION))).collect()
    assert {str(r.pub_month)[:7]: r.n for r in counted} == {"2021-03": 2, "2021-12": 1}


def test_listed_ids_are_set_against_delivered_ones(spark):
    listed = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (1, 12), (2, 10)], "request_id long, pmid long")
    delivered = spark.createDataFrame([(1, 10), (1, 12), (1, 12), (1, 13), (3, 10)], "request_id long, pmid long")
    got = search_fetch_audit(listed, delivered).collect()
    assert {r.request_id: (r.n_ids, r.n_fetched, r.n_missing, r.n_unlisted) for r in got} == {
        1: (3, 3, 1, 1), 2: (1, 0, 1, 0), 3: (0, 1, 0, 1)}
