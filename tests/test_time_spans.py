"""Records as of a time, merged monthly summaries, subtotals and bursts, each against plain Python."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from litspark.operators.articles import latest_versions
from litspark.operators.asof import records_as_of
from litspark.operators.bursts import burst_months, item_bursts
from litspark.operators.reports import count_cube
from litspark.operators.sketches import distinct_over_spans, distinct_sketches
from litspark.plans import approx
from litspark.schemas import CITATION
from tests.conftest import author, citation, pub


def _order(value):
    """Null first, text by code point, lists and structs element by element."""
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    return (1, tuple(map(_order, value))) if isinstance(value, (list, tuple)) else (1, value)


def _rank(row):
    # Columns of a record: pmid, version, request, delivery, search date, journal, country, title, and the nested ones.
    content = (row[7], row[5], row[6], row[4], row[8], row[9], row[10], row[11])
    return -row[1], -row[3].timestamp(), row[2], *map(_order, content)


def _records():
    """Deliveries that tie in all but one field."""
    day = dt.datetime(2021, 3, 7, 7)
    sections = [None, [], ["a", "b"], ["b"], [None, "z"], ["a"]]
    people = [[author("A", "B", None)], [author("A", "B", ["x"]), author(None, None, [])], [author(None, "Z", ["a", "b"])]]
    words = [None, [[]], [["b"]], [["a", "c"], ["z"]], [[None]]]
    dates = [pub("2020", "Jan"), pub(None, "Feb"), pub("2019", "Mar", "x")]
    rows = []
    for pmid in range(60):
        rng = random.Random(pmid)
        for _ in range(6):
            rows.append(citation(pmid, rng.choice(["T", "T", None]), rng.choice(sections), "X", rng.choice(dates),
                                 rng.choice(people), rng.choice(words), version=1 + (rng.random() < 0.2),
                                 fetched_at=day + dt.timedelta(days=7 * rng.randint(0, 1 + pmid % 3))))
    return rows


def test_ties_between_versions_go_by_content(spark):
    rows = _records()
    expected = {p: min((r for r in rows if r[0] == p), key=_rank) for p in range(60)}
    got = latest_versions(spark.createDataFrame(rows, CITATION).repartition(3), by_content=True).collect()
    plain = lambda r: (r.title, r.abstract_sections, r.pub_date.asDict(), [a.asDict() for a in r.authors], r.keyword_lists)
    assert {r.pmid: plain(r) for r in got} == {p: (r[7], r[8], r[9], r[10], r[11]) for p, r in expected.items()}


def test_records_as_of_a_time(spark):
    rows = _records()
    times = [dt.datetime(2021, 3, 7, 6), dt.datetime(2021, 3, 7, 7), dt.datetime(2021, 3, 14, 7), dt.datetime(2021, 6, 1)]
    asked = [(p, t, k) for p in range(62) for k, t in enumerate(times)]
    found = records_as_of(spark.createDataFrame(asked, "pmid long, asked_at timestamp, request_id int"),
                          spark.createDataFrame(rows, CITATION)).collect()
    assert len(found) == len(asked)
    for r in found:
        known = [x for x in rows if x[0] == r.pmid]
        seen = min((x for x in known if x[3] <= r.asked_at), key=_rank, default=None)
        assert r.latest_version == max((x[1] for x in known), default=None)
        assert (r.seen and (r.seen.version, r.seen.fetched_at, r.seen.title, r.seen.abstract_sections)) == (
            seen and (seen[1], seen[3], seen[7], seen[8]))


def test_merged_summaries_count_each_value_once(spark):
    rng = random.Random(1)
    rows = [(month, f"n{rng.randint(0, 30_000)}") for month in range(12) for _ in range(4000)] + [(3, None), (None, "x")]
    sketches = distinct_sketches(spark.createDataFrame(rows, "month int, name string"), "month", "name")
    got = distinct_over_spans(sketches, "month", "first", "last", "n").collect()
    assert len(got) == 78
    for r in got:
        exact = len({name for month, name in rows if name and month is not None and r["first"] <= month <= r["last"]})
        assert abs(r.n - exact) <= 0.05 * exact


def test_author_summaries_are_stored_and_read_again(spark, small_dir, tmp_path):
    approx.store_author_sketches(spark, small_dir, f"{tmp_path}/authors")
    stored = approx.distinct_authors_any_span(spark, small_dir, f"{tmp_path}/authors").collect()
    single = {r.pub_month: r.approx_authors for r in approx.approx_distinct_authors_by_month(spark, small_dir).collect()}
    for r in stored:
        if r.from_month == r.to_month:
            assert abs(r.approx_authors - single[r.from_month]) <= 0.05 * single[r.from_month] + 1
    assert len(stored) == len(single) * (len(single) + 1) // 2


def test_every_level_of_the_cube_is_a_group_by(spark):
    rows = [(c, j, y) for c in ("A", "B", None) for j in ("x", None) for y in (2020, None) for _ in range(len(c or "") + 2)]
    frame = spark.createDataFrame(rows, "c string, j string, y int")
    flags = {"c": "all_c", "j": "all_j", "y": "all_y"}
    expected = defaultdict(int)
    for row in rows:
        for left in itertools.product([False, True], repeat=3):
            expected[(*(None if out else v for v, out in zip(row, left)), *left)] += 1
    assert {tuple(r)[:6]: r.n for r in count_cube(frame, flags).collect()} == expected
    assert [tuple(r) for r in count_cube(frame.limit(0), flags).collect()] == [(None, None, None, True, True, True, 0)]


def test_bursts_equal_the_best_of_all_courses(spark):
    rng = np.random.default_rng(3)
    months, start = 9, math.log(9)
    gains = np.concatenate([rng.normal(0, 2, (150, months)), np.round(rng.normal(0, 1, (50, months))), np.zeros((1, months))])
    courses = np.array(list(itertools.product([0, 1], repeat=months)))
    starts = (np.diff(np.pad(courses, ((0, 0), (1, 0)))) == 1).sum(axis=1)
    totals = gains @ courses.T - start * starts
    got = burst_months(gains, start)
    for row, total in zip(got, totals):
        near = np.flatnonzero(total > total.max() - 1e-9)
        fewest = courses[near].sum(axis=1).min()
        mine = np.flatnonzero((courses == row).all(axis=1))[0]
        assert mine in near and row.sum() == fewest


def test_a_keyword_bursts_where_it_is_frequent(spark):
    month = lambda k: dt.date(2020 + k // 12, k % 12 + 1, 1)
    articles = [(100 * k + i, month(k)) for k in range(20) for i in range(50)]
    words = [(p, m, "rare") for p, m in articles if p % 100 < (20 if p // 100 in (7, 8) else 2)]
    words += [(p, m, "common") for p, m in articles] + words[:5]
    got = item_bursts(spark.createDataFrame(articles, "pmid long, month date"),
                      spark.createDataFrame(words, "pmid long, month date, item string")).collect()
    assert [tuple(r)[:4] for r in got] == [("rare", month(7), month(8), 40)]
    p = (18 * 2 + 40) / 1000
    assert got[0].weight == pytest.approx(40 * math.log(2) + 60 * (math.log(1 - 2 * p) - math.log(1 - p)))
