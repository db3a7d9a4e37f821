"""Lines that repeat across documents, dropped from all but the first document.

Lines travel as hashes with their document and position.  They are range-partitioned and
sorted by (hash, document, position), so the first occurrence of a line leads its run and a
task streams over the runs without holding them.  A very common line spreads over several
partitions; only the lines at a partition's edge, one run each, need a second look.
Documents get back a compressed bitmap of the lines they keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.tables import known_id, stored

_SPACE = b" \t\n\x0b\x0c\r"
_LINE = "hi long, lo long, doc_id long, pos int"


def _line_hashes(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """The hash, document and position of every line whose key has ``min_chars`` code points."""
    for batch in batches:
        ids, keys, positions = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for pos, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                key = line.strip(_SPACE).lower()  # of bytes, so only A-Z change
                if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                    ids.append(doc_id)
                    keys.append(xxhash.xxh3_128_digest(key))
                    positions.append(pos)
        halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(halves[:, k])) for k in (0, 1)]
            + [pa.array(ids, pa.int64()), pa.array(positions, pa.int32())], ["hi", "lo", "doc_id", "pos"])


def _stream_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream over sorted runs and return the lines that an earlier document holds.

    ``open`` marks lines that lead the partition's first run, which may have begun in the
    partition before, and one marker (position -1) for the leader of its last run.
    """
    def rows(hi, lo, doc, pos, is_open):
        return pa.RecordBatch.from_arrays(
            [pa.array(hi), pa.array(lo), pa.array(doc), pa.array(pos, pa.int32()),
             pa.array(np.full(len(hi), is_open))], ["hi", "lo", "doc_id", "pos", "open"])

    first_key, last = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        hi, lo, doc, pos = (batch.column(k).to_numpy() for k in range(4))
        begins = np.ones(len(hi), bool)
        begins[1:] = (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])
        leader = np.maximum.accumulate(np.where(begins, np.arange(len(hi)), 0))
        owner = doc[leader]
        if last and last[:2] == (hi[0], lo[0]):
            owner[leader == 0] = last[2]
        first_key = first_key or (hi[0], lo[0])
        last = (hi[-1], lo[-1], owner[-1])
        later = doc > owner
        yield rows(hi[later], lo[later], doc[later], pos[later], False)
        leads = ~later & (hi == first_key[0]) & (lo == first_key[1])
        yield rows(hi[leads], lo[leads], doc[leads], pos[leads], True)
    if last:
        yield rows(*(np.array([x], np.int64) for x in last), np.array([-1]), True)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One compressed bitmap per document: bit 1 keeps a line; lines past its end stay."""
    for batch in batches:
        maps = []
        for dropped in batch.column(1):
            dropped = dropped.values.to_numpy()
            keep = np.ones(int(dropped.max()) + 1, bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(np.append(keep, np.ones(-len(keep) % 8, bool))).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())], ["doc_id", "keep_lines"])


def line_keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10) -> DataFrame:
    """``(doc_id, keep_lines)`` for the documents that lose lines.

    A line's key is the line without white space at its ends and with A-Z lower-cased.  Keys
    of at least ``min_chars`` code points keep their lines in the document with the smallest
    id only; shorter ones always stay.  Null text counts as one empty line, and a null id as
    the smallest id.  Rows with the same id count as the same document.
    """
    order = ["hi", "lo", "doc_id", "pos"]
    lines = docs.select(known_id(id_col).alias("doc_id"), F.col(text_col)).mapInArrow(
        partial(_line_hashes, min_chars=min_chars), _LINE)
    found = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_stream_runs, _LINE + ", open boolean"), "repeated-lines")
    edges = found.filter("open")
    owners = edges.groupBy("hi", "lo").agg(F.min("doc_id").alias("owner"))
    late = edges.join(owners, ["hi", "lo"]).filter("pos >= 0 and doc_id > owner")
    return (found.filter("not open").select("doc_id", "pos").unionByName(late.select("doc_id", "pos"))
            .groupBy("doc_id").agg(F.collect_set("pos").alias("dropped"))
            .mapInArrow(_bitmaps, "doc_id long, keep_lines binary"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, packed in zip(batch.column(1), batch.column(2)):
            lines, kept = (text.as_py() or "").split("\n"), None
            if packed.is_valid:
                keep = np.unpackbits(np.frombuffer(zlib.decompress(packed.as_py()), np.uint8))
                kept = [line for k, line in enumerate(lines) if k >= len(keep) or keep[k]]
            n_lines.append(len(lines))
            n_dropped.append(0 if kept is None else len(lines) - len(kept))
            texts.append("\n".join(lines if kept is None else kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], ["id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """``(id, text, n_lines, n_dropped)``: every document with its remaining lines.

    A document that loses all its lines keeps an empty text.
    """
    maps = line_keep_bitmaps(docs, id_col, text_col, min_chars).withColumnRenamed("doc_id", "_key")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), known_id(id_col).alias("_doc"))
    return (rows.join(maps, F.col("_doc") == F.col("_key"), "left").select("_id", "_text", "keep_lines")
            .mapInArrow(_apply, "id long, text string, n_lines long, n_dropped long")
            .withColumnRenamed("id", id_col))
