"""Keyword search and BM25 ranking over article text, for one term or many saved searches.

Matching and scoring are set-based joins on tokens rather than per-term loops:

* article tokens are exploded once and immediately semi-joined to the (small)
  set of query tokens, so only occurrences of query tokens are shuffled;
* a term matches an article when every one of its distinct tokens is found
  (a count of matched tokens equal to the term's token count);
* corpus statistics (article count, mean length, document frequencies) come
  from all articles before matching, as BM25 defines them.

Hot tokens (``vaccine``) make large join keys; adaptive execution splits those
partitions, and every aggregation is partial, so no token's postings go
through one task whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import article_text, tokens

K1 = 1.2
B = 0.75


def article_tokens(articles: DataFrame, keep: tuple[str, ...] = ("search_date",)) -> DataFrame:
    """``(pmid, *keep, tokens)``: search tokens of title, abstract sections and keywords."""
    return articles.select("pmid", *keep, tokens(article_text()).alias("tokens"))


def query_token_counts(rows: DataFrame, wanted: list[str] | None) -> DataFrame:
    """``rows`` with ``length``, the number of their search tokens, and ``tokens``, those of them that are ``wanted``.

    Where records still compete to be an article's current one, this keeps their texts out of that choice: a
    few tokens and a number go through its shuffle.  Without ``wanted`` all tokens are kept.
    """
    rows = rows.withColumn("tokens", tokens(article_text()))
    kept = F.filter("tokens", lambda t: t.isin(wanted)) if wanted is not None else F.col("tokens")
    return rows.select(*[c for c in rows.columns if c != "tokens"], F.size("tokens").alias("length"), kept.alias("tokens"))


def closest_run(field: Column, q: list[str]) -> Column:
    """How many tokens the shortest stretch of ``field`` that holds all of ``q`` has beyond it; NULL without one.

    A token that ``q`` repeats must be there as often.  The shortest stretch starts with a token of ``q``, and from a start
    it reaches as far as the last token it needs.
    """
    places = lambda match: F.filter(F.sequence(F.lit(0), F.size(field)), lambda i: match(F.get(field, i)))

    def length(start: Column) -> Column:
        ends = [F.get(F.filter(places(lambda x, t=t: x == t), lambda i: i >= start), q.count(t) - 1) for t in dict.fromkeys(q)]
        found = F.lit(True)
        for end in ends:
            found &= end.isNotNull()
        return F.when(found, F.array_max(F.array(*ends)) - start + 1 - len(q))

    return F.array_min(F.transform(places(lambda x: x.isin(q)), length))


def has_phrase(field: Column, q: list[str]) -> Column:
    """Whether ``field`` has the tokens of ``q`` side by side, in this order."""
    wanted = F.array(*map(F.lit, q))
    return F.exists(F.sequence(F.lit(1), F.greatest(F.size(field), F.lit(1))), lambda i: F.slice(field, i, len(q)) == wanted)


def text_fields() -> Column:
    """The tokens of the title, of each abstract section and of each keyword, as separate lists."""
    inner = F.transform(F.coalesce("keyword_lists", F.array()), lambda words: F.coalesce(words, F.array()))
    texts = F.concat(F.array("title"), F.coalesce("abstract_sections", F.array()), F.flatten(inner))
    return F.transform(texts, lambda text: tokens(F.coalesce(text, F.lit(""))))


def term_tokens(spark: SparkSession, term: str) -> list[str]:
    """Distinct tokens of a search term, in first-seen order; an error when there are none.

    The term is tokenised by the same Spark expression as the articles, so both
    sides agree on case mapping and separators.
    """
    return list(dict.fromkeys(phrase_tokens(spark, term)))


def phrase_tokens(spark: SparkSession, term: str) -> list[str]:
    """All tokens of a search term in order, repeats included; an error when there are none."""
    found = spark.createDataFrame([(term,)], "term string").select(tokens("term").alias("t")).first()["t"]
    if not found:
        raise ValueError(f"search term {term!r} has no tokens")
    return found


def term_key(q: Column) -> Column:
    """Canonical name of a token set: distinct tokens in code-point order, space-joined."""
    return F.array_join(F.array_sort(F.array_distinct(q)), " ")


def terms_frame(spark: SparkSession, term: str) -> DataFrame:
    """One-row ``(term_key, q)`` frame for a single term."""
    q = term_tokens(spark, term)
    return spark.createDataFrame([(q,)], "q array<string>").select(term_key(F.col("q")).alias("term_key"), "q")


def match_all_tokens(docs: DataFrame, q: list[str]) -> DataFrame:
    """Rows of ``docs`` (with a ``tokens`` column) that contain every token in ``q``."""
    cond = F.lit(True)
    for t in q:
        cond = cond & F.array_contains("tokens", F.lit(t))
    return docs.filter(cond)


def _term_token_rows(terms: DataFrame) -> DataFrame:
    return (terms.select("term_key", F.array_distinct("q").alias("q"))
            .select("term_key", F.size("q").alias("n_q"), F.explode("q").alias("token"))
            .distinct())


def term_matches(docs: DataFrame, terms: DataFrame, with_scores: bool = True,
                 keep: tuple[str, ...] = ("search_date",)) -> DataFrame:
    """``(term_key, pmid, *keep[, score])`` for every article matching every token of a term.

    ``docs`` carries ``pmid``, ``tokens`` and the ``keep`` columns, and ``length`` if ``tokens`` were cut
    to those of the terms (see :func:`query_token_counts`); ``terms`` carries ``term_key`` and ``q`` (a token
    array).  ``score`` is BM25 over all of ``docs``, rounded to 6 places.
    """
    length = F.col("length") if "length" in docs.columns else F.size("tokens")
    term_tok = _term_token_rows(terms)
    wanted = term_tok.select("token").distinct()
    occ = (docs.select("pmid", *keep, length.alias("dl"), F.explode("tokens").alias("token"))
           .join(wanted, "token", "left_semi"))
    tf = occ.groupBy("pmid", *keep, "dl", "token").agg(F.count(F.lit(1)).alias("tf"))
    hit = tf.join(term_tok, "token")
    if with_scores:
        stats = docs.agg(F.struct(F.count(F.lit(1)).alias("n"),
                                  F.avg(length).alias("avgdl"))).scalar()
        n_docs, avgdl = stats["n"], stats["avgdl"]
        df_t = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
        idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
        part = idf * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("dl") / avgdl))
        hit = hit.join(df_t, "token").withColumn("_part", part)
    aggs = [F.count(F.lit(1)).alias("_found")]
    if with_scores:
        aggs.append(F.round(F.sum("_part"), 6).alias("score"))
    out = (hit.groupBy("term_key", "n_q", "pmid", *keep).agg(*aggs)
           .filter(F.col("_found") == F.col("n_q")).drop("_found", "n_q"))
    return out


def bm25_idf(n_docs: float, df: float) -> float:
    """BM25 inverse document frequency (the ``+1`` form that is never negative)."""
    return math.log(1 + (n_docs - df + 0.5) / (df + 0.5))


def text_tokens(corpus: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(pmid, tokens)`` for any table: ``id_col`` becomes the id, ``text_col`` the text."""
    return corpus.select(F.col(id_col).alias("pmid"), tokens(text_col).alias("tokens"))


def search_text(spark: SparkSession, corpus: DataFrame, term: str, id_col: str, text_col: str) -> DataFrame:
    """Ids of the rows of ``corpus`` whose ``text_col`` holds every token of ``term``."""
    docs = text_tokens(corpus, id_col, text_col)
    return match_all_tokens(docs, term_tokens(spark, term)).select(F.col("pmid").alias(id_col))


def rank_text(spark: SparkSession, corpus: DataFrame, term: str, id_col: str, text_col: str,
              k: int = 100000) -> DataFrame:
    """``(id, score, rank)``: BM25-ranked rows of any table matching ``term``, first ``k`` ranks."""
    from litspark.operators.ranking import rank_rows

    docs = text_tokens(corpus, id_col, text_col)
    hits = term_matches(docs, terms_frame(spark, term), keep=())
    ranked = rank_rows(hits, [F.desc("score"), F.asc("pmid")])
    return ranked.filter(F.col("rank") <= k).select(F.col("pmid").alias(id_col), "score", "rank")
