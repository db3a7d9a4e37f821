"""The command-line runner finds every job and types its parameters."""

from __future__ import annotations

import pytest

from litspark.__main__ import _typed, jobs, main


def test_parameters_take_the_default_type():
    fn = jobs()["rank_by_relevance"]
    assert _typed(fn, ["term=mrna booster", "k=5"]) == {"term": "mrna booster", "k": 5}
    with pytest.raises(SystemExit):
        _typed(fn, ["nope=1"])


def test_runs_a_job(spark, small_dir, capsys):
    assert main(["run", "top_keywords", small_dir, "--param", "k=2"]) == 0
    assert "rank" in capsys.readouterr().out
