"""Byte strings that repeat anywhere in a corpus, from anchors that their content chooses.

Sorting every suffix of a corpus takes at least eight bytes of disk for each byte of text.  Here no suffix
is sorted: short pieces of the text are grouped by hash, and what repeats around them is compared:

1. In each string of ``length`` bytes the piece of ``length // 4`` bytes with the smallest hash is its
   anchor.  Equal strings have the same anchor at the same place, so a repeat shows as a repeated
   anchor.  Consecutive strings with one anchor form a run, about a hundredth as many as bytes.
2. Runs are grouped by the 64-bit hash of their anchor.  Where all runs of an anchor have the same
   surroundings, every string in them repeats.
3. For the others, each distinct surrounding is fetched once, and its strings are compared with
   those of the same anchor.  Anchors with very many surroundings are compared in blocks, and across
   blocks by the hashes of their strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.tables import known_id, stored
from litspark.llm.textbytes import Texts, mix, signed, span_hashes, spread, text_chunks

#: Bits that hold a position while anchors are chosen; texts may have up to a billion bytes.
_PLACE_BITS = 30
#: Surroundings compared by one task.
BLOCK = 20_000


def _anchors(prefix: np.ndarray, n: int, length: int, piece: int) -> np.ndarray:
    """For every string of ``length`` bytes by start: where its anchor starts."""
    starts = np.arange(max(0, n - piece + 1))
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least, width, span = (span_hashes(prefix, starts, starts + piece) & ~place) | starts.astype(np.uint64), 1, \
        length - piece + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    return (least & place).astype(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of strings with one anchor: hashes of anchor and surroundings, document, start and count."""
    piece = length // 4
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            n = len(texts.data)
            if n < length:
                continue
            prefix = texts.prefix_hashes()
            anchor = _anchors(prefix, n, length, piece)
            inside = np.zeros(len(anchor), bool)
            sizes = np.diff(texts.offsets)
            inside[spread(texts.offsets[:-1], np.maximum(sizes - length + 1, 0))] = True
            at = np.flatnonzero(inside)
            if not len(at):
                continue
            anchor = anchor[at]
            first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)))
            count = np.diff(np.append(first, len(at)))
            low, anchor = at[first], anchor[first]
            around = span_hashes(prefix, low, low + count + length - 1)
            doc = np.searchsorted(texts.offsets, low, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(span_hashes(prefix, anchor, anchor + piece))),
                 pa.array(signed(mix(around + (anchor - low).astype(np.uint64)))),
                 batch.column(0).slice(texts.first, len(texts)).take(pa.array(doc)),
                 pa.array((low - texts.offsets[doc]).astype(np.int32)), pa.array(count.astype(np.int32))],
                ["anchor", "around", "doc_id", "start", "n"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of listed places ``(anchor, around, start, n, block, part, split)`` of each text."""
    for batch in batches:
        for text, places in zip(batch.column(0), batch.column(1)):
            data, rows = (text.as_py() or "").encode(), places.as_py()
            yield pa.RecordBatch.from_pylist(
                [{k: row[k] for k in ("anchor", "around", "part", "block", "split")}
                 | {"bytes": data[row["start"]:row["start"] + row["n"] + length - 1]} for row in rows],
                pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("part", pa.int32()),
                           ("block", pa.int32()), ("split", pa.bool_()), ("bytes", pa.binary())]))


def _compare(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Which strings of each surrounding occur in another one, and the hashes of split anchors' strings."""
    parts = list(rows["bytes"])
    sizes = np.array([len(x) for x in parts])
    texts = Texts(0, np.frombuffer(b"".join(parts), np.uint8), np.append(0, np.cumsum(sizes)))
    starts = spread(texts.offsets[:-1], sizes - length + 1)
    hashes = span_hashes(texts.prefix_hashes(), starts, starts + length)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    edges = np.cumsum(sizes - length + 1)[:-1]
    return pd.DataFrame({
        "anchor": rows["anchor"].to_numpy(), "around": rows["around"].to_numpy(),
        "repeats": [np.flatnonzero(x).astype(np.int32) for x in np.split(times[which] > 1, edges)],
        "strings": [x if split else None for x, split in zip(np.split(signed(hashes), edges), rows["split"])]})


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``(doc_id, runs)``: where strings of ``length`` bytes start that also start anywhere else.

    A run is ``(start, n, repeats)``: of the ``n`` strings from byte ``start`` on, those at the offsets
    ``repeats``, or all of them if that is null.
    """
    source = docs.select(known_id(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    runs = source.mapInArrow(partial(_runs, length=length), "anchor long, around long, doc_id long, start int, n int")
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"), F.min("around").alias("a"),
                                         F.max("around").alias("b")).filter("runs > 1")
    runs = stored(runs.join(anchors.select("anchor", (F.col("a") < F.col("b")).alias("varied")), "anchor"), "runs")
    around = stored(runs.filter("varied").groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "start", "n")).alias("at")), "surroundings")
    total = around.count()
    blocks = around.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    places = (around.join(blocks, "anchor").select(
        "at.doc_id", F.struct("anchor", "around", "at.start", "at.n",
                              F.pmod("anchor", F.lit(2 * total // BLOCK + 1)).cast("int").alias("part"),
                              F.pmod("around", F.col("blocks")).cast("int").alias("block"),
                              (F.col("blocks") > 1).alias("split")).alias("place"))
              .groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    compared = stored(
        source.join(places, "doc_id").select("text", "places")
        .mapInArrow(partial(_cut, length=length),
                    "anchor long, around long, part int, block int, split boolean, bytes binary")
        .groupBy("part", "block").applyInPandas(
            partial(_compare, length=length), "anchor long, around long, repeats array<int>, strings array<long>"),
        "compared")
    strings = compared.filter("strings is not null").select("anchor", "around", F.posexplode("strings").alias("i", "s"))
    common = strings.groupBy("s").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    across = strings.join(common, "s").groupBy("anchor", "around").agg(F.collect_set(F.col("i")).alias("more"))
    single = (compared.drop("strings").join(across, ["anchor", "around"], "left")
              .join(around.filter("times = 1").select("anchor", "around"), ["anchor", "around"])
              .select("anchor", "around", F.array_union("repeats", F.coalesce("more", F.array().cast("array<int>")))
                      .alias("repeats")))
    found = (runs.filter("varied").join(single, ["anchor", "around"], "left").select("doc_id", "start", "n", "repeats")
             .filter("repeats is null or size(repeats) > 0")
             .unionByName(runs.filter("not varied").select("doc_id", "start", "n", F.lit(None).cast("array<int>")
                                                           .alias("repeats"))))
    return stored(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "repeats")).alias("runs")),
                  "repeated-strings")


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            for run in runs.as_py() or ():
                at = run["start"] + (np.arange(run["n"]) if run["repeats"] is None else np.array(run["repeats"]))
                edges[at] += 1  # positions of one run differ
                edges[at + length] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            rows.append({"id": doc_id, "kept": data[~gone].tobytes(), "n_bytes": len(data), "n_removed": int(gone.sum()),
                         "n_spans": int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
            ("n_spans", pa.int64())]))


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 200) -> DataFrame:
    """``(id, kept, n_bytes, n_removed, n_spans)``: the UTF-8 bytes of every document that stay.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere else, in the same
    document too.  ``kept`` is binary, since a cut may fall inside a character.  Null text has no bytes; a
    null id counts as the smallest long; rows with the same id must be the same document.
    """
    runs = repeated_strings(docs, id_col, text_col, length).withColumnRenamed("doc_id", "_key")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), known_id(id_col).alias("_doc"))
    return (rows.join(runs, F.col("_doc") == F.col("_key"), "left").select("_id", "_text", "runs")
            .mapInArrow(partial(_remove, length=length),
                        "id long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("id", id_col))
