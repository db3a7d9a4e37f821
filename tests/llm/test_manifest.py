"""The manifest against a plain hash tree over small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from litspark.llm.manifest import build_manifest, fold_path, leaf_digest, path_digest

COLUMNS = ["doc_id", "source", "text"]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root over some digests, and each one's siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            paths[k] += run[:place % 16] + run[place % 16 + 1:]
            at[k] = place // 16
        nodes = [_hash(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees, out = {}, []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[name] = ordered, *_tree([_leaf(r) for r in ordered])
    root, above = _tree([trees[name][1] for name in names])
    for name, beyond in zip(names, above):
        for row, path in zip(trees[name][0], trees[name][2]):
            out.append((row[0], _leaf(row), trees[name][1], root, _hash(*path, *beyond)))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, "é": 1}, {"a": 257, None: 3, "": 2, "b": 4100},
                                   {f"s{k}": 2 for k in range(300)}])
def test_manifest_equals_a_plain_hash_tree(spark, sizes):
    rows = [(k * 3 % 10_007, source, f"Text {k} é" if k % 7 else None)
            for k, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "a", "no id"), (None, "a", None), (5, "a", "again"), (5, "a", "again"), (9, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns(
        {"tree": F.lit("x"), "item": F.lit(1), "path": F.lit(2)}).repartition(5)
    got = build_manifest(docs, COLUMNS)
    assert sorted((tuple(r) for r in got.select("doc_id", "leaf", "subroot", "root", path_digest()).collect()),
                  key=str) == _expected(rows)
    assert got.filter(fold_path("leaf") != F.col("root")).isEmpty()


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "s", f"Text {k}") for k in range(40)], "doc_id long, source string, text string")
    changed = leaf_digest(["doc_id", "source", F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))])
    got = build_manifest(docs.withColumn("changed", changed), COLUMNS, keep=["changed"])
    assert [r.doc_id for r in got.filter(fold_path("changed") != F.col("root")).collect()] == [7]


def test_an_empty_table_has_an_empty_manifest(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert build_manifest(docs, COLUMNS).count() == 0
