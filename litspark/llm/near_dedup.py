"""Near duplicates with b-bit MinHash: bands find candidates, bit counts rank them, full sets decide.

1. Every document gets minima of ``bands * rows`` hash functions over its word shingles.  Each
   band of minima makes one bucket key; only the lowest bit of each minimum is kept besides.
2. Documents with the same shingle set share one representative from here on, so large groups
   of copies cost one row.
3. Representatives that share a bucket are linked to the bucket's first one; the connected
   groups hold every pair that can be similar.
4. Groups are cut into blocks, each one task's work: packed bits give a collision-corrected
   estimate of similarity, promising pairs that are not yet connected are confirmed on the full
   sets, and only links that connect something leave the task.
5. The first document of a group visits all of its blocks.  What is connected to it needs no
   further comparison with its like, so only the documents that are left visit the other blocks:
   a large group of near copies moves its full sets twice, not once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.tables import known_id, stored
from litspark.llm.textbytes import (Texts, find_words, mix, signed, text_chunks, window_hashes, window_starts,
                                    word_hashes)
from litspark.operators.graph import connected_components

#: Standard deviations by which an estimate may fall short before a pair is given up.
MARGIN = 5


def shingle_hashes(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of some documents, and each document's range of them.

    A document with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    words = find_words(texts)
    hashes = word_hashes(texts, words, lower=True)
    counts = np.diff(words.bounds)
    windows = window_hashes(hashes, size)
    inside = window_starts(words.bounds, size, len(windows))
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.where(counts == 0, 0, np.maximum(counts - size + 1, 1)), out=bounds[1:])
    out = np.zeros(bounds[-1], np.uint64)
    short = (counts > 0) & (counts < size)
    from_windows = np.ones(len(out), bool)
    from_windows[bounds[:-1][short]] = False
    out[from_windows] = windows[inside]
    for k in np.flatnonzero(short):
        out[bounds[k]] = window_hashes(hashes[words.bounds[k]:words.bounds[k + 1]], int(counts[k]))[0]
    return out, bounds


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, bucket keys and packed low bits of every document."""
    factors = np.random.default_rng(7).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            hashes, bounds = shingle_hashes(texts, size)
            full = np.flatnonzero(np.diff(bounds))
            minima = np.zeros((len(texts), bands * rows), np.uint64)
            for k, factor in enumerate(factors):
                if len(full):
                    minima[full, k] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), bounds[full])
            keys = np.zeros((len(texts), bands), np.uint64)
            for k in range(rows):
                keys = mix(keys + minima[:, k::rows])
            keys = mix(keys + np.arange(bands, dtype=np.uint64))
            bits = np.packbits((minima & np.uint64(1)).astype(bool), axis=1)
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                 pa.array(list(signed(keys)), pa.list_(pa.int64())), pa.array([x.tobytes() for x in bits], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "buckets", "bits"])


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each document's sorted distinct shingle hashes, besides its first columns."""
    for batch in batches:
        for texts in text_chunks(batch.column(batch.num_columns - 1)):
            hashes, bounds = shingle_hashes(texts, size)
            sets = [signed(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
            first = [c.slice(texts.first, len(texts)) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*first, pa.array(sets, pa.list_(pa.int64()))],
                                             [*batch.schema.names[:-1], "shingles"])


def _links_in_tile(tile: pd.DataFrame, percent: int, n_bits: int, visited: bool = False) -> pd.DataFrame:
    """Links ``(label, smaller label)`` that connect the documents of one block, confirmed on full sets.

    Documents that share a ``label`` are connected already.  With ``visited``, only pairs of a
    ``visitor`` and a document of the block are compared.
    """
    tile = tile.reset_index(drop=True)
    labels, visitor, sizes = (tile[c].to_numpy() for c in ("label", "visitor", "n_shingles"))
    bits = np.frombuffer(b"".join(tile["bits"]), np.uint8).reshape(len(tile), -1)
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)
    sets, limit = list(tile["shingles"]), percent / 100
    agree = (1 + limit) / 2  # low bits also agree by chance, half of the time
    most_different = n_bits * (1 - agree) + MARGIN * np.sqrt(n_bits * agree * (1 - agree))
    left, right, apart = [], [], []
    for i in range(len(tile) - 1):
        differ = np.bitwise_count(bits[i] ^ bits[i + 1:]).sum(axis=1)
        low, high = np.minimum(sizes[i], sizes[i + 1:]), np.maximum(sizes[i], sizes[i + 1:])
        found = (differ <= most_different) & (100 * low >= percent * high) & (labels[i + 1:] != labels[i])
        if visited:
            found &= visitor[i + 1:] != visitor[i]
        found = np.flatnonzero(found)
        left.append(np.full(len(found), i))
        right.append(found + i + 1)
        apart.append(differ[found])
    names, at_name = np.unique(labels, return_inverse=True)
    root = list(range(len(names)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    if left:
        left, right = np.concatenate(left), np.concatenate(right)
        for at in np.argsort(np.concatenate(apart), kind="stable"):
            i, j = int(left[at]), int(right[at])
            a, b = sorted((find(at_name[i]), find(at_name[j])))
            if a == b:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                root[b] = a  # names are in order, so the smallest label stays on top
    links = [(names[x], names[find(x)]) for x in range(len(names)) if root[x] != x]
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def _groups(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of star edges ``(src, dst)`` that join documents to bucket leaders.

    A document of a large group has as many leaders as bands.  Each one first moves to its
    smallest leader, which leaves a few distinct edges of a large group for the search.
    """
    ends = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    moved = stored(ends.groupBy(F.col("src").alias("id")).agg(F.min(F.least("src", "dst")).alias("to")), "moved")
    src, dst = (moved.select(F.col("id").alias(c), F.col("to").alias(f"{c}_to")) for c in ("src", "dst"))
    fewer = stored(edges.join(src, "src").select("src_to", "dst").distinct().join(dst, "dst")
                   .select(F.col("src_to").alias("src"), F.col("dst_to").alias("dst")).distinct(), "moved-links")
    merged = connected_components(moved.select(F.col("to").alias("id")).distinct(), fewer)
    return moved.join(merged.withColumnRenamed("id", "to"), "to").select("id", "component")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, bands: int = 40, rows: int = 8, block: int = 512) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every document.

    Documents are linked when their sets of ``shingle``-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least ``percent`` / 100, and grouped by chains of links;
    ``component_id`` is the group's smallest id, whose document is kept.  With the default 40
    bands of 8 rows a pair at 0.85 shares no bucket once in 300,000 times, and one at 0.8 once in
    1,500.  Documents without words have no shingles and stand alone; null text counts as empty
    and a null id as the smallest long.  Rows may repeat.
    """
    source = docs.select(known_id(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed_docs = stored(source.mapInArrow(
        partial(_signatures, size=shingle, bands=bands, rows=rows),
        "doc_id long, n_shingles long, set_key binary, buckets array<long>, bits binary"), "signatures")
    reps = stored(signed_docs.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
        F.first("buckets").alias("buckets"), F.first("bits").alias("bits")), "distinct-sets")

    places = reps.select("rep", F.explode("buckets").alias("bucket"))
    leaders = places.groupBy("bucket").agg(F.min("rep").alias("leader"), F.max("rep").alias("last"))
    near = (places.join(leaders.filter("leader < last"), "bucket").filter("rep > leader")
            .select(F.col("rep").alias("src"), F.col("leader").alias("dst")).distinct())
    near = stored(near, "candidates")
    groups = _groups(near)
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("n_blocks"))
    members = stored(groups.join(sizes, "component").join(reps.drop("buckets"), groups["id"] == reps["rep"])
                     .select("rep", "component", "n_blocks", "n_shingles", "bits",
                             F.pmod(F.xxhash64("rep"), F.col("n_blocks")).cast("int").alias("block")), "members")

    def links_of(sent: DataFrame, places: Column, visited: bool) -> DataFrame:
        """Links found in the ``places`` (block, part, visitor) that each row of ``sent`` goes to."""
        full = sent.withColumn("places", places).join(source, F.col("rep") == F.col("doc_id")).select(
            "component", "label", "n_shingles", "bits", "places", "text").mapInArrow(
            partial(_full_sets, size=shingle),
            "component long, label long, n_shingles long, bits binary, "
            "places array<struct<block: int, part: int, visitor: boolean>>, shingles array<long>")
        return full.select("*", F.inline("places")).drop("places").groupBy("component", "block", "part").applyInPandas(
            lambda tile: _links_in_tile(tile, percent, bands * rows, visited), "src long, dst long")

    def place(block: Column, part: Column, visitor: bool) -> Column:
        return F.struct(block.cast("int").alias("block"), part.cast("int").alias("part"),
                        F.lit(visitor).alias("visitor"))

    def numbers(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    none = F.lit(0)
    is_first = F.col("rep") == F.col("component")
    links = stored(links_of(members.withColumn("label", F.col("rep")),
                            F.when(is_first, F.transform(numbers("n_blocks"), lambda b: place(b, none, False)))
                            .otherwise(F.array(place(F.col("block"), none, False))), visited=False), "links")

    # Documents of larger groups that are not connected to the group's first one yet.
    labels = links.groupBy(F.col("src").alias("rep")).agg(F.min("dst").alias("label"))
    large = (members.filter("n_blocks > 1").join(labels, "rep", "left")
             .withColumn("label", F.coalesce("label", "rep")).withColumn("apart", F.col("label") != F.col("component")))
    parts = large.filter("apart").groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("n_parts"))
    open_groups = stored(large.join(parts, "component"), "open-groups")
    if not open_groups.isEmpty():
        part = F.pmod(F.xxhash64("rep", F.lit(1)), F.col("n_parts"))
        visits = F.transform(F.array_remove(numbers("n_blocks"), F.col("block")), lambda b: place(b, part, True))
        at_home = F.transform(numbers("n_parts"), lambda p: place(F.col("block"), p, False))
        everywhere = F.when(F.col("apart"), F.concat(at_home, visits)).otherwise(at_home)
        links = links.unionByName(stored(links_of(open_groups, everywhere, visited=True), "late-links"))
    merged = _groups(links)
    final = reps.select("set_key", "rep").join(merged, reps["rep"] == merged["id"], "left").select(
        "set_key", F.coalesce("component", "rep").alias("component_id"))
    out = signed_docs.select("doc_id", "n_shingles", "set_key").join(final, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id")).withColumnRenamed("doc_id", id_col)
