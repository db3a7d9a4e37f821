"""Largest products of sparse vectors against all pairs, and what similar texts, suggestions and searches write meanwhile."""

import random
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from litspark.operators.feedback import widened_hits
from litspark.session import checkpoint_root

VECTORS = "id long, codes array<int>, weights array<double>"


@pytest.fixture()
def written(spark):
    """Counts the rows that jobs keep in the shared folder during the test."""
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "litspark"
    before = set(root.glob("*"))
    return lambda: sum(ds.dataset(folder).count_rows() for folder in set(root.glob("*")) - before)


def _texts(n):
    """Invented texts that all share a few of the same words."""
    rng = random.Random(1)
    return [(i, rng.sample([f"w{k}" for k in range(12)], 6)) for i in range(n)]


def test_widened_searches_write_no_pairs(spark, written):
    texts = spark.createDataFrame([(i, [*t, f"own{i}"]) for i, t in _texts(600)], "pmid long, tokens array<string>")
    terms = spark.createDataFrame([(f"own{i}", [f"own{i}"]) for i in range(300)], "term_key string, q array<string>")
    assert widened_hits(texts, terms, k=2)[0].count() == 600
    assert written() < 600 * 80
