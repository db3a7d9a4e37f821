"""The physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from litspark.plans import audits, core, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_current_versions_cut_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(core.latest_article_versions(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_top_k_reports_are_bounded_sorts(spark, small_dir):
    for df in (core.top_authors(spark, small_dir), core.top_keywords(spark, small_dir)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_core_tables_stay_in_the_jvm(spark, small_dir):
    for job in (core.build_pub_info, core.explode_authors, core.explode_keywords, core.pubs_by_country,
                core.dashboard_panels):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = _formatted(audits.fetch_requested_ids(spark, small_dir, request_id=1300))
    assert "PushedFilters: [IsNotNull(request_id), EqualTo(request_id,1300)" in text
    late = _formatted(audits.late_arrival_report(spark, small_dir))
    assert "ReadSchema: struct<fetched_at:timestamp,search_date:date>" in late


@pytest.mark.parametrize("job", [search.search_keyword, search.phrase_search])
def test_searches_shuffle_no_texts(spark, small_dir, job):
    exchanges = [block for block in _formatted(job(spark, small_dir)).split("\n\n")
                 if block.lstrip().startswith("(") and "Exchange" in block.splitlines()[0]]
    assert exchanges and not any("abstract_sections" in x or "keyword_lists" in x for x in exchanges)


def test_country_report_shuffles_no_nested_lists(spark, small_dir):
    from litspark.operators import reports
    from litspark.plans.corpus import Corpus

    text = _formatted(reports.country_counts(Corpus(spark, small_dir).pub_info))
    exchanges = [block for block in text.split("\n\n") if block.lstrip().startswith("(") and "Exchange" in
                 block.splitlines()[0]]
    assert exchanges
    for block in exchanges:
        assert "authors" not in block and "abstract_sections" not in block and "keyword_lists" not in block
