"""Periodic runs against a search of every start and period, on made-up words."""

import random

import numpy as np
import pytest

from litspark.llm.periodic_runs import collapse_runs, find_runs, repair


def _brute(words, copies=4, shortest=6):
    runs = {}
    for q in range(1, len(words) // copies + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(shortest, copies * q):
                    runs.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in runs.items())


def _texts():
    rng = random.Random(5)
    out = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 500, ["a", "b"] * 40, ["x"] + ["a", "a", "b"] * 30 + ["a"]]
    for _ in range(150):
        words = rng.choices("abc", k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 4)):
            at, period = rng.randint(0, len(words)), rng.choices("abcd", k=rng.randint(1, 9))
            n = rng.randint(3 * len(period), 8 * len(period))
            words[at:at] = (period * 9)[:n]
        out.append(words)
    nested = (["a", "b"] * 5 + ["c"]) * 6
    return out + [nested, nested * 5, out[-1], out[-1] * 7]


def test_runs_equal_a_search_of_all_periods():
    texts = _texts()
    bounds = np.cumsum([0, *map(len, texts)])
    values = np.random.default_rng(0).integers(0, 2**64, 256, dtype=np.uint64)
    hashes = values[[ord(w) for words in texts for w in words]]
    runs = find_runs(hashes, bounds)
    doc = np.searchsorted(bounds, runs.start, "right") - 1
    got = [[] for _ in texts]
    for k, s, e, q in zip(doc, *runs):
        got[k].append((s - bounds[k], e - s, q))
    assert got == [_brute(words) for words in texts]


def test_repetition_leaves_short_rows():
    words = np.array([1, 2, 3] * 4096 + [4] * 4096)
    grammar = repair(words, np.array([0, len(words)]), 6)
    assert len(grammar.row_starts) < 40 and len(grammar.symbols.low) < 60


def test_collapsed_texts(spark):
    rows = [(k, " \n".join(words)) for k, words in enumerate(_texts())] + [(None, None), (3, ""), (3, "é é é é é é  z")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, runs string, id int").repartition(3)
    expected = []
    for i, text in rows:
        words = (text or "").encode().split()
        runs = _brute(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected.append((i, len(words), runs, kept))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, copies=2)
