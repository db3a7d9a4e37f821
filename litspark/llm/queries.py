"""The corpus operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.llm import (exact_dedup, fingerprints, html_text, line_dedup, mixing, near_dedup, pieces, substring_dedup,
                          suffix_dedup, toxicity)
from litspark.llm.tables import read_table


def exact_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with the newest copy of its text, which is the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, table_dir, "documents"), keep="largest")


def repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document already has."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, table_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_dedup.near_duplicates(read_table(spark, table_dir, "documents"), percent=85)


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier document has."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, table_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels; the rest is held out."""
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    labels = read_table(spark, table_dir, "labels").select("doc_id", "toxic")
    return toxicity.score(docs, toxicity.fit(docs.filter(~F.col("held_out")).join(labels, "doc_id"))).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


#: Weights of the mix, from the root down: large crawl against chosen sources, languages, sources alike.
#: Documents of an unknown or any other language share a fiftieth of what the named languages get.
MIX = [("if(source = 'src0', 'crawl', 'chosen')", {"crawl": 0.3, "chosen": 0.7}),
       ("lang", {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15, "*": 0.02}),
       ("source", {})]


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each document appears in a mix as large as the corpus."""
    return mixing.plan_mix(read_table(spark, table_dir, "documents"), MIX)


def piece_ids(spark: SparkSession, table_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with the hash of the text that they decode to.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(read_table(spark, table_dir, "documents"), model_file)
    return pieces.decode(encoded, model_file).select(
        "doc_id", F.size("tokens").alias("n_tokens"), "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


def text_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_with_edits(read_table(spark, table_dir, "documents"))


def repeated_bytes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur more than once in the corpus."""
    kept = suffix_dedup.drop_repeated_strings(read_table(spark, table_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_main_text(read_table(spark, table_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
