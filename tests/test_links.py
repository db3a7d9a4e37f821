"""Short similar sets, pairs of names and chains of co-authors."""

import random

import pytest

from litspark.operators.cooccurrence import pair_counts


def test_pairs_are_named_in_order(spark):
    rows = [(p, n) for p in (1, 2) for n in ("Zoë", "adam", "Bea", "Éva")] + [(3, "Bea"), (3, None), (3, "Zoë")]
    got = {tuple(r) for r in pair_counts(spark.createDataFrame(rows, "pmid long, who string"), "who", 2).collect()}
    names = sorted({n for _, n in rows if n})
    assert got == {(a, b, 3 if (a, b) == ("Bea", "Zoë") else 2) for a in names for b in names if a < b}
