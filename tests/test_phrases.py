"""Phrase search against a scan of every stretch of tokens, on made-up fields."""

import itertools
import random
from collections import Counter

import pytest

from litspark.operators.search import closest_run, has_phrase
from litspark.plans import search


def _extra(field, q):
    need = Counter(q)
    lengths = [b - a for a, b in itertools.combinations(range(len(field) + 1), 2) if not need - Counter(field[a:b])]
    return min(lengths) - len(q) if lengths else None


@pytest.mark.parametrize("q", [["a"], ["a", "b"], ["b", "a", "b"], ["a", "b", "c"]])
def test_stretches_equal_a_scan(spark, q):
    rng = random.Random(6)
    fields = [[], ["a"], ["b", "a"]] + [rng.choices("abcxyz", k=rng.randint(1, 14)) for _ in range(120)]
    frame = spark.createDataFrame(list(enumerate(fields)), "id int, field array<string>")
    got = frame.select("id", closest_run(frame.field, q).alias("extra"), has_phrase(frame.field, q).alias("phrase")).collect()
    assert {r.id: (r.extra, r.phrase) for r in got} == {
        k: (_extra(f, q), any(f[i:i + len(q)] == q for i in range(len(f)))) for k, f in enumerate(fields)}


def test_phrases_are_among_the_hits(spark, small_dir):
    near = search.phrase_search(spark, small_dir, n=10**6).collect()
    hits = {r.pmid for r in search.search_keyword(spark, small_dir).collect()}
    assert near and {r.pmid for r in near} <= hits and all(r.extra == 0 for r in near if r.phrase)
    with pytest.raises(ValueError):
        search.phrase_search(spark, small_dir, "--")
