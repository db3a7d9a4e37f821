"""Ranking, search, similarity joins, graphs, sketches and running leaderboards
against brute-force references on small made-up inputs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from litspark.operators import search
from litspark.operators.cooccurrence import pair_counts
from litspark.operators.graph import coauthor_pagerank, connected_components
from litspark.operators.ranking import rank_rows
from litspark.operators.series import running_top_k
from litspark.operators.sketches import approx_distinct_by, heavy_hitters
from litspark.operators.stats import exact_median


def test_rank_rows_matches_row_number(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 101).alias("v"), "id")
    df = df.union(spark.range(0, 4000).select(F.lit(1).cast("long").alias("g"),
                                              (F.col("id") % 13).alias("v"), (F.col("id") + 10_000).alias("id")))
    got = rank_rows(df, [F.desc("v"), F.asc("id")], group=["g"]).select("g", "id", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), "id")))
    assert got.exceptAll(want.select("g", "id", "rank")).count() == 0
    assert got.count() == 7000


def test_rank_rows_keeps_rows_without_a_group(spark):
    df = spark.createDataFrame([(None, 5), (None, 3), ("a", 1)], "g string, v int")
    assert {tuple(r) for r in rank_rows(df, ["v"], group=["g"]).collect()} == {(None, 3, 1), (None, 5, 2), ("a", 1, 1)}


def test_exact_median(spark):
    rows = [("a", v) for v in [5, 1, 3]] + [("b", v) for v in [4, 1, 2, 10]] + [("c", 7)]
    df = spark.createDataFrame(rows, "k string, v int")
    assert {r.k: r.median for r in exact_median(df, ["k"], "v").collect()} == {"a": 3.0, "b": 3.0, "c": 7.0}


# Made-up article texts for search tests.
DOCS = [(1, "Kelvid-19 vaccine trial", None), (2, "vaccine vaccine booster", ["KELVID 19"]),
        (3, "unrelated text", None), (4, "İstanbul kelvid 19 <i>vaccine</i>", None), (5, "", None)]


def _docs(spark):
    rows = [(p, t, None, [kw] if kw else None) for p, t, kw in [(d[0], d[1], d[2]) for d in DOCS]]
    df = spark.createDataFrame(rows, "pmid long, title string, abstract_sections array<string>, "
                                     "keyword_lists array<array<string>>")
    return search.article_tokens(df, keep=())


def test_term_tokens_and_match(spark):
    assert search.term_tokens(spark, "Kelvid-19  VACCINE") == ["kelvid", "19", "vaccine"]
    with pytest.raises(ValueError):
        search.term_tokens(spark, " -- ")
    hits = search.match_all_tokens(_docs(spark), ["kelvid", "19", "vaccine"])
    assert sorted(r.pmid for r in hits.collect()) == [1, 2, 4]
    toks = {r.pmid: r.tokens for r in _docs(spark).collect()}
    assert toks[4][:3] == ["i", "stanbul", "kelvid"] and "i" in toks[4]


def test_bm25_matches_formula(spark):
    docs = _docs(spark)
    toks = {r.pmid: r.tokens for r in docs.collect()}
    q = ["kelvid", "19", "vaccine"]
    n = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n
    want = {}
    for p, t in toks.items():
        if all(x in t for x in q):
            s = 0.0
            for x in q:
                df = sum(1 for tt in toks.values() if x in tt)
                tf = t.count(x)
                s += math.log(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
            want[p] = round(s, 6)
    terms = search.terms_frame(spark, "kelvid 19 vaccine")
    got = {r.pmid: r.score for r in search.term_matches(docs, terms, keep=()).collect()}
    assert got == pytest.approx(want, abs=1e-9)


def _jaccard_pairs(sets, t):
    out = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= t:
                out[(a, b)] = j
    return out


def test_components_and_pagerank(spark):
    groups = {1: ["a", "b", "c"], 2: ["b", "c"], 3: ["d", "e"], 4: ["f"], 5: ["c", "g"], 6: ["b", "c", "d"]}
    inc = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "group long, id string")
    edges = inc.groupBy("group").agg(F.min("id").alias("dst")).join(inc, "group").select(F.col("id").alias("src"),
                                                                                         "dst")
    comps = {r.id: r.component for r in connected_components(inc.select("id"), edges).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "g": "a", "f": "f"}
    nbrs = defaultdict(set)
    for xs in groups.values():
        for x in xs:
            nbrs[x] |= set(xs) - {x}
    names = sorted({x for xs in groups.values() for x in xs})
    s = {x: 1 / len(names) for x in names}
    for _ in range(500):
        dangling = sum(s[x] for x in names if not nbrs[x])
        s = {v: 0.15 / len(names) + 0.85 * (sum(s[u] / len(nbrs[u]) for u in nbrs[v]) + dangling / len(names))
             for v in names}
    rep = pair_counts(inc.withColumnRenamed("group", "pmid").withColumnRenamed("id", "author"), "author", 2,
                      ("a", "b"))
    both = rep.select("a", "b", F.col("n_articles").alias("m")).unionByName(
        rep.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_articles").alias("m")))
    got = {r.id: r.score for r in coauthor_pagerank(inc, both).collect()}
    assert got == pytest.approx(s, abs=1e-9)


def test_pagerank_needs_few_steps(spark):
    rng = random.Random(5)
    groups = {g: set(rng.sample(range(60), rng.choice([1, 2, 3, 5]))) | {1000 + g * 10 + j for j in range(rng.choice([0, 0, 1, 3]))}
              for g in range(70)}
    groups |= {100: {5000}, 101: {5001}, 102: {5001}, 103: {5002, 5003}}
    nbrs = defaultdict(set)
    shared = Counter()
    for xs in groups.values():
        for x in xs:
            nbrs[x] |= xs - {x}
            shared.update((x, y) for y in xs - {x})
    y = dict.fromkeys(nbrs, 1.0)
    for _ in range(250):
        y = {v: 1 + 0.85 * sum(y[u] / len(nbrs[u]) for u in nbrs[v]) for v in nbrs}
    inc = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "group long, id long")
    both = spark.createDataFrame([(a, b, m) for (a, b), m in shared.items() if m > 1], "a long, b long, m long")
    got = {r.id: r.score for r in coauthor_pagerank(inc, both, max_iter=25).collect()}
    assert got == pytest.approx({x: v / sum(y.values()) for x, v in y.items()}, abs=1e-10)


def test_pair_counts(spark):
    groups = {1: ["a", "b", "c"], 2: ["a", "b"], 3: ["a", "b", "c", "a"], 4: ["c", "d"]}
    rows = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "pmid long, k string")
    got = {(r.item_a, r.item_b): r.n_articles for r in pair_counts(rows, "k", 2, slices=4).collect()}
    assert got == {("a", "b"): 3, ("a", "c"): 2, ("b", "c"): 2}


def test_sketches(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 3), f"x{int(rng.paretovariate(1.2))}") for _ in range(20000)]
    df = spark.createDataFrame(rows, "g int, item string")
    exact = Counter(item for _, item in rows)
    top = heavy_hitters(df, "item", 5, capacity=1000).collect()
    kth = sorted(exact.values(), reverse=True)[4]
    for r in top:
        assert abs(r.approx_n - exact[r.item]) <= 0.05 * exact[r.item]
        assert exact[r.item] >= 0.9 * kth
    assert {item for item, n in exact.items() if n >= 1.1 * kth} <= {r.item for r in top}
    distinct = {r.g: r.n for r in approx_distinct_by(df, "g", "item", "n").collect()}
    for g, n in distinct.items():
        true = len({i for gg, i in rows if gg == g})
        assert abs(n - true) <= 0.05 * true


def test_running_top_k(spark):
    rng = random.Random(9)
    inc = [(f"k{rng.randint(0, 12)}", rng.randint(1, 30), 1) for _ in range(400)]
    df = spark.createDataFrame(inc, "key string, step int, n_inc int")
    got = {(r.t, r.rank): (r.key, r.n) for r in running_top_k(df, 30, 3).collect()}
    want = {}
    for t in range(1, 31):
        c = Counter()
        for k, s, n in inc:
            if s <= t:
                c[k] += n
        for i, (k, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:3]):
            want[(t, i + 1)] = (k, n)
    assert got == want


def test_search_any_text_column(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert search.search_text(spark, docs, "thble erin", "doc_id", "text").count() == 117
    top = search.rank_text(spark, docs, "thble erin", "doc_id", "text", k=3).orderBy("rank").collect()
    assert [(r.doc_id, r.score) for r in top] == [(378, 4.357077), (422, 4.305681), (25, 4.302243)]
