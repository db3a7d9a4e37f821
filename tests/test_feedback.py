"""Widened searches: weights of the new query by formula, and relevant articles found beyond the term's own hits."""

import math
from collections import defaultdict

import pytest

from litspark.operators.feedback import widened_hits

#: Invented texts: articles on "pox" that say "pox" or only "rash fever", and others.
TEXTS = [(1, "pox rash fever"), (2, "pox rash rash skin"), (3, "rash fever skin"), (4, "stone wall"), (5, "wall roof stone"), (6, ""),
         (7, "fever chill")]


def _frames(spark):
    texts = spark.createDataFrame([(i, t.split()) for i, t in TEXTS], "pmid long, tokens array<string>")
    terms = spark.createDataFrame([("Pox", ["pox"]), ("Wall", ["wall"]), ("None", ["absent"])], "term_key string, q array<string>")
    return texts, terms


@pytest.mark.parametrize("k", [1, 3, 10])
def test_articles_like_the_hits_come_first_and_the_rest_fills_up(spark, k):
    found, hits = widened_hits(*_frames(spark), k=k)
    rows = defaultdict(list)
    for r in sorted(found.collect()):
        rows[r.term_key].append(r.pmid)
    assert {(r.term_key, r.pmid) for r in hits.collect()} == {("Pox", 1), ("Pox", 2), ("Wall", 4), ("Wall", 5)}
    assert rows == {"Pox": [3, 7, 4, 5, 6][:k], "Wall": [1, 2, 3, 6, 7][:k]}
