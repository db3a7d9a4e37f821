"""Validation, normalisation and the standing reports on hand-written articles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from litspark.operators import articles as ops
from litspark.operators import reports
from litspark.schemas import CITATION
from tests.conftest import author, citation, pub


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_rejects_name_first_missing_field(golden):
    checked = ops.validate(golden)
    assert rows(checked.filter(~F.col("accepted")), "pmid", "reason") == [
        (5, "abstract_sections"), (6, "authors"), (7, "country")]


def test_pub_info(golden):
    pub_info = ops.build_pub_info(ops.accepted(golden))
    assert rows(pub_info, "pmid", "abstract", "month_label", "pub_month") == [
        (1, "First.", "2021-03", dt.date(2021, 3, 1)),
        (2, "Only.", "2021-03", dt.date(2021, 3, 1)),
        (3, "G.", "2021-None", None),
        (4, "D.", "None-None", None),
    ]


def test_authors(golden):
    authors = ops.explode_authors(ops.accepted(golden))
    assert rows(authors, "pmid", "author_pos", "author", "affiliation") == sorted([
        (1, 0, "Ana Lee", "Lab B"), (1, 1, None, None), (2, 0, "Ana Lee", "Lab C"), (2, 1, None, None),
        (3, 0, "Bo Kim", None), (4, 0, "Ana Lee", None), (4, 1, "Bo Kim", "Affiliation Office")], key=repr)


def test_keywords(golden):
    keywords = ops.explode_keywords(ops.accepted(golden))
    assert rows(keywords, "pmid", "keyword") == sorted([
        (1, "vaccine"), (1, "mrna"), (1, "vaccine"), (2, None), (3, "mrna"), (4, "safety")], key=repr)


def test_reports(golden):
    acc = ops.accepted(golden)
    pub_info, authors, keywords = ops.build_pub_info(acc), ops.explode_authors(acc), ops.explode_keywords(acc)
    assert rows(reports.country_share(pub_info), "country", "n", "share") == [
        ("England", 3, 0.75), ("Japan", 1, 0.25)]
    assert rows(reports.pubs_by_month(pub_info), "month_label", "n", "rank") == [
        ("2021-03", 2, 1), ("2021-None", 1, 2), ("None-None", 1, 3)]
    assert rows(reports.top_authors(authors), "rank", "author", "n", "affiliation") == [
        (1, "Ana Lee", 3, "Lab B"), (2, "Bo Kim", 2, "Affiliation Office")]
    assert rows(reports.top_keywords(keywords), "rank", "keyword", "n") == [
        (1, "mrna", 2), (2, "vaccine", 2), (3, "safety", 1), (4, None, 0)]
    assert rows(reports.total_publications(pub_info), "total") == [(4,)]


def test_dashboard_limits(golden):
    acc = ops.accepted(golden)
    panels = reports.dashboard_panels(ops.build_pub_info(acc), ops.explode_authors(acc), 2, 1, 1)
    assert rows(panels, "panel", "rank", "label", "n", "detail") == sorted([
        ("month", 1, "2021-03", 2, None), ("month", 2, "2021-None", 1, None),
        ("country", 1, "England", 3, None), ("author", 1, "Ana Lee", 3, "Lab B")], key=repr)


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], CITATION)
    acc = ops.accepted(empty)
    assert reports.total_publications(ops.build_pub_info(acc)).collect()[0]["total"] == 0
    assert reports.dashboard_panels(ops.build_pub_info(acc), ops.explode_authors(acc)).count() == 0
    assert ops.explode_keywords(acc).columns == ["pmid", "title", "keyword"]


def test_latest_version_wins(spark):
    early = dt.datetime(2021, 1, 1)
    late = dt.datetime(2021, 2, 1)
    data = [
        citation(9, "v1", ["a"], "X", pub("2021", "01"), [author("A", "B", [])], None, version=1, fetched_at=late),
        citation(9, "v2 early", ["a"], "X", pub("2021", "01"), [author("A", "B", [])], None, version=2,
                 fetched_at=early, request_id=5),
        citation(9, "v2 late", ["a"], "X", pub("2021", "01"), [author("A", "B", [])], None, version=2,
                 fetched_at=late, request_id=7),
        citation(9, "v2 late small request", ["a"], "X", pub("2021", "01"), [author("A", "B", [])], None,
                 version=2, fetched_at=late, request_id=6),
    ]
    current = ops.latest_versions(spark.createDataFrame(data, CITATION))
    assert rows(current, "pmid", "title") == [(9, "v2 late small request")]


def test_month_parsing_edge_cases(spark):
    # Made-up issue dates covering each parsing rule.
    cases = [("2021", "3", "2021-03"), ("2021", "03", "2021-03"), ("2021", "13", "2021-13"),
             ("2021", "mar", "2021-mar"), ("21", "Mar", "21-03"), (None, "Mar", "None-03"),
             ("2021", "Spring", "2021-Spring"), ("2021", "0", "2021-0")]
    data = [citation(i, "t", ["a"], "X", pub(y, m), [author("A", "B", [])], None)
            for i, (y, m, _) in enumerate(cases)]
    out = ops.build_pub_info(spark.createDataFrame(data, CITATION))
    got = {r["pmid"]: r["month_label"] for r in out.collect()}
    assert got == {i: label for i, (_, _, label) in enumerate(cases)}


def test_keyword_case_mapping_is_full(spark):
    # Made-up keywords with a dotted capital I, a final sigma and surrounding space.
    data = [citation(1, "t", ["a"], "X", pub("2021", "01"), [author("A", "B", [])],
                     [["İmmunity", "ΣΗΨΙΣ", " Vaccine", "", None], []])]
    kw = ops.explode_keywords(spark.createDataFrame(data, CITATION))
    assert sorted("~" if r["keyword"] is None else r["keyword"] for r in kw.collect()) == sorted(
        ["i̇mmunity", "σηψις", " vaccine", "", "~", "~"])
