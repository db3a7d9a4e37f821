"""Searches widened by their best hits: relevance feedback.

The words that weigh most in a term's best hits make up a new, weighted query, which also finds articles on the subject
that lack the term's own words (Rocchio, Relevance Feedback in Information Retrieval, 1971, with positive feedback only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.operators.nearest import coded_vectors, unit_vectors
from litspark.operators.products import best_products, token_codes
from litspark.operators.ranking import rank_rows, top_n_per_group
from litspark.operators.search import term_matches
from litspark.session import materialize


def feedback_queries(vectors: DataFrame, hits: DataFrame, best: int, words: int) -> DataFrame:
    """``(term_key, token, query_weight)``: the mean weights of the ``best`` hits of each term, the ``words`` largest of them."""
    chosen = top_n_per_group(hits, ["term_key"], [F.desc("score"), F.asc("pmid")], best).select("term_key", "pmid")
    sizes = chosen.groupBy("term_key").agg(F.count(F.lit(1)).alias("n_best"))
    sums = (chosen.join(vectors.withColumnRenamed("id", "pmid"), "pmid").groupBy("term_key", "token")
            .agg(F.sum("weight").alias("total")).join(sizes, "term_key")
            .select("term_key", "token", (F.col("total") / F.col("n_best")).alias("query_weight")))
    return top_n_per_group(sums, ["term_key"], [F.desc("query_weight"), F.asc("token")], words).drop("rank")


def widened_hits(texts: DataFrame, terms: DataFrame, k: int = 10, best: int = 10,
                 words: int = 40) -> tuple[DataFrame, DataFrame]:
    """The ``k`` articles most like the best hits of each term among those that it misses, and its hits.

    ``texts`` is ``(pmid, tokens)`` and ``terms`` ``(term_key, q)``.  The first result is ``(term_key, rank, pmid)``, ties by smaller
    pmid; a term that misses at most ``k`` articles gets them all, and one without hits none.  The second is
    ``(term_key, pmid, score)``.
    """
    hits = materialize(term_matches(texts, terms, keep=()), "term-hits")
    vectors = materialize(unit_vectors(texts.select(F.col("pmid").alias("id"), "tokens", F.lit(1).alias("copies"))), "unit-vectors")
    queries = materialize(feedback_queries(vectors, hits, best, words), "widened-queries")
    numbers = materialize(queries.select("term_key").distinct().withColumn("id", F.monotonically_increasing_id()), "term-numbers")
    own = terms.join(numbers, "term_key").select("id", F.explode("q").alias("word")).select("id", F.xxhash64("word").alias("token"))
    codes = token_codes(queries.select("token").unionByName(own.select("token")).distinct()
                        .join(vectors.select("token").distinct(), "token", "left_semi"))
    # A text with all words of the term is a hit.  A term all of whose words stand in every text has no other articles.
    without = own.join(codes, "token").groupBy("id").agg(F.collect_set("code").alias("without"))
    asking = coded_vectors(queries.join(numbers, "term_key").select("id", "token", F.col("query_weight").alias("weight")), codes)
    near = best_products(materialize(asking.join(without, "id"), "coded-queries"), materialize(coded_vectors(vectors, codes), "vector-lists"), k)
    found = materialize(near.join(numbers, "id").select("term_key", F.col("other").alias("pmid"), F.col("score").alias("likeness")), "widened")
    # A term with fewer articles like its hits takes the first others: at most its hits and k more stand before them.
    short = (hits.groupBy("term_key").agg(F.count(F.lit(1)).alias("n_hits"))
             .join(found.groupBy("term_key").agg(F.count(F.lit(1)).alias("n")), "term_key", "left").filter(f"coalesce(n, 0) < {k}"))
    if not short.isEmpty():
        numbered = rank_rows(texts.select("pmid"), [F.asc("pmid")], rank_col="place")
        others = (short.select("term_key", F.explode(F.sequence(F.lit(1), (F.col("n_hits") + k).cast("int"))).alias("place"))
                  .join(numbered, "place").join(hits, ["term_key", "pmid"], "left_anti")
                  .join(found, ["term_key", "pmid"], "left_anti").select("term_key", "pmid", F.lit(0.0).alias("likeness")))
        found = found.unionByName(others)
    ranked = top_n_per_group(found, ["term_key"], [F.desc("likeness"), F.asc("pmid")], k)
    return ranked.select("term_key", "rank", "pmid"), hits
