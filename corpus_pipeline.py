"""From raw documents to a tokenised training mix, stage by stage.

Each stage takes the documents that the one before kept and is written as Parquet, so a lost executor
or a later fix repeats one stage only.  Run it on a folder of tables with :func:`run`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.llm import exact_dedup, mixing, near_dedup, pieces, queries, toxicity
from litspark.llm.tables import known_id, read_table, stored


def keep_civil(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7, learned from the labelled ones."""
    labels = read_table(spark, table_dir, "labels").select("doc_id", F.col("toxic").alias("_toxic"))
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"), label_col="_toxic")
    scored = toxicity.score(docs, model, score_col="_toxicity")
    return scored.filter("_toxicity < 0.7").select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_distinct(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity of 0.8 or more)."""
    dropped = near_dedup.near_duplicates(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, known_id("doc_id") == F.col("_dropped"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents in target proportions; one that is read in several epochs is as many rows."""
    return mixing.draw_mix(docs, mixing.plan_mix(docs, queries.MIX))


def to_pieces(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs, model_file, keep=("doc_id", "lang", "source")).withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("toxicity", keep_civil),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("mix", mix_sources),
    ("tokens", to_pieces),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), f"pipeline-{name}")
    return docs
