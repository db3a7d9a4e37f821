"""Batch ingest: audits of ids against records, and landed XML files up to the dashboard."""

from __future__ import annotations

import datetime as dt

from litspark.operators import articles as ops
from litspark.operators.windows import latest_in_window
from litspark.plans import ingest
from litspark.schemas import CITATION
from tests.conftest import author, citation, pub


def test_audit_sets_ids_found_against_records(spark, golden):
    store = ingest.open_store(spark)
    ids = spark.createDataFrame([(1,), (1,), (5,), (99,)], "pmid long")  # 99 has no record
    ingest.ingest_hits(store, ids, golden)
    assert [tuple(r) for r in store.read("audits").collect()] == [(3, 2, 1, 1)]
    assert {tuple(r) for r in store.read("rejects").collect()} == {(5, "abstract_sections"), (99, "no_record")}
    assert [r.pmid for r in store.read("pub_info").collect()] == [1]


def test_window_follows_the_latest_version(spark):
    """Made-up articles whose search date moves between versions."""
    def row(pmid, version, day):
        return citation(pmid, "t", ["a"], "X", pub("2021", "Mar"), [author("A", "B", [])], [], version=version,
                        search_date=dt.date(2021, 3, day))

    rows = spark.createDataFrame([row(1, 1, 5), row(1, 2, 20), row(2, 1, 20), row(2, 2, 5), row(3, 1, 5)], CITATION)
    got = latest_in_window(rows, "2021-03-07")
    assert {(r.pmid, r.version) for r in got.collect()} == {(2, 2), (3, 1)}


def test_joined_authors_carry_their_publication(spark, golden):
    accepted = ops.accepted(golden)
    got = ops.join_article_authors(ops.build_pub_info(accepted), ops.explode_authors(accepted)).collect()
    assert len(got) == 7
    assert {(r.pmid, r.country) for r in got if r.title == "Alpha"} == {(1, "England"), (4, "England")}
