"""Exact duplicates by merging sorted digest runs up a tree.

Every document belongs to a leaf run.  A run holds each digest once, with the smallest
(or largest) document id seen and the number of documents.  In each round, groups of
``fan_in`` runs exchange their digests and merge; after about ``log(runs)`` rounds a single
run, spread over all partitions by digest, knows every group.  A very common text takes one
row of a run at every level, so no task ever gathers its copies.  The decisions go back the
same way: first to the leaf runs, then to the documents of each leaf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litspark.llm.tables import stored, whole_text

_KEY = ["digest", "verifier"]


def _merge(runs: DataFrame, keep: str) -> DataFrame:
    """Merge the entries of equal run numbers: one row per run and digest, in digest order.

    The id travels in a struct, which Spark aggregates only over sorted rows, never in a hash table.
    """
    pick = F.min if keep == "smallest" else F.max
    entry = F.when(F.col("keep_id").isNotNull(), F.struct("keep_id"))
    return (runs.groupBy("run", *_KEY).agg(pick(entry).alias("entry"), F.sum("n").alias("n"))
            .select("run", *_KEY, "entry.keep_id", "n"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     leaf_runs: int = 256, fan_in: int = 16) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Documents with identical text form a group; the one with the smallest (``keep="largest"``:
    largest) id stays.  Null text counts as empty.  Texts count as equal when their SHA-256
    agrees and so do a second 64-bit hash and the length.  Rows that repeat an id with the
    same text are counted and all marked as kept; a null id stays only when its group has no
    other id.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    text = whole_text(text_col)
    leaves = stored(docs.select(
        F.col(id_col).alias("doc_id"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(leaf_runs)).cast("int").alias("run"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64(text, F.octet_length(text)).alias("verifier")), "digest-runs")
    leaf = _merge(leaves.withColumn("keep_id", F.col("doc_id")).withColumn("n", F.lit(1).cast("long")), keep)
    merged, runs = leaf, leaf_runs
    while runs > 1:
        merged = _merge(merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")), keep)
        runs = -(-runs // fan_in)
    decided = leaf.select("run", *_KEY).join(merged.select(*_KEY, "keep_id", "n"), _KEY)
    return (leaves.join(decided, ["run", *_KEY])
            .select(F.col("doc_id").alias(id_col), "keep_id", F.col("n").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """One row of each text, with all its columns: that of the id which stays.

    Rows are told apart by id and text, so rows that share an id, or have none, do not fall with each other.  Of
    rows that repeat both, the one whose other columns have the smallest hash stays.  The decisions
    and the rows meet by id and text, so each text moves once.
    """
    row_id = F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit(""))
    marked = stored(exact_duplicates(docs, id_col, text_col, keep).groupBy(
        row_id.alias("_row_id"), F.col("text_sha256").alias("_sha256")).agg(
        F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
        .filter("not _kept or _rows > 1").select("_row_id", "_sha256", "_kept"), "exact-copies")
    others = [F.to_json(F.struct(f"`{c}`")) for c in docs.columns if c not in (id_col, text_col)]
    rows = docs.withColumns({"_row_id": row_id, "_sha256": F.sha2(whole_text(text_col), 256),
                             "_order": F.xxhash64(F.lit(0), *others)})
    key = ["_row_id", "_sha256"]
    return (rows.join(marked, key, "left").filter("_kept is null or _kept")
            .withColumn("_place", F.row_number().over(Window.partitionBy(*key).orderBy("_order")))
            .filter("_place = 1").select(*[F.col(f"`{c}`") for c in docs.columns]))
