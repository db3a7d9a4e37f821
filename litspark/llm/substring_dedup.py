"""Passages that repeat across documents, found by windows of doubling length.

A long window can repeat only where the shorter windows inside it do.  So the search starts
with short windows, keeps the places where they occur in several documents, doubles the
length there alone, and goes on until the wanted length is reached or nothing is left.  Short
windows are sampled by their content: of all short windows inside a long one, the one with
the smallest hash stands for it, in every document alike, so no repeat is lost and only a
fraction of the positions travels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.tables import known_id, stored
from litspark.llm.textbytes import find_words, signed, text_chunks, window_hashes, window_starts, word_hashes


def _stand_ins(hashes: np.ndarray, starts: np.ndarray, length: int, target: int) -> np.ndarray:
    """For long windows by start: where the short window that stands for each one starts."""
    short = window_hashes(hashes, length)
    return starts + sliding_window_view(short, target - length + 1).argmin(axis=1)[starts]


def _windows(batches: Iterator[pa.RecordBatch], length: int, target: int, shorter: int) -> Iterator[pa.RecordBatch]:
    """``(key, doc_id, pos)`` of the windows to compare at one level.

    From the second level on, a third column lists where windows of the ``shorter`` length
    repeat; only long windows that those stand for go on.
    """
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            words = find_words(texts)
            hashes = word_hashes(texts, words)
            starts = np.flatnonzero(window_starts(words.bounds, target, max(0, len(hashes) - target + 1)))
            if shorter and len(starts):
                repeated = np.zeros(len(hashes), bool)
                lists = batch.column(2).slice(texts.first, len(texts))
                at = np.repeat(words.bounds[:-1], lists.value_lengths().to_numpy())
                repeated[at + lists.flatten().to_numpy()] = True
                starts = starts[repeated[_stand_ins(hashes, starts, shorter, target)]]
            if length < target and len(starts):
                starts = np.unique(_stand_ins(hashes, starts, length, target))
            keys = window_hashes(hashes, length)[starts] if len(starts) else np.zeros(0, np.uint64)
            doc = np.searchsorted(words.bounds, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(keys)), batch.column(0).slice(texts.first, len(texts)).take(pa.array(doc)),
                 pa.array((starts - words.bounds[doc]).astype(np.int32))], ["key", "doc_id", "pos"])


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                     first: int = 7) -> DataFrame:
    """``(doc_id, starts)``: where windows start that a document with a smaller id also has.

    A window is ``window`` consecutive words of one document, unchanged.  ``first`` is the
    length of the first level.
    """
    source = docs.select(known_id(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    within, shorter, length = source, 0, min(first, window)
    while True:
        rows = within.mapInArrow(partial(_windows, length=length, target=window, shorter=shorter),
                                 "key long, doc_id long, pos int")
        spread = (rows.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                  .filter("owner < last").select("key", "owner"))
        found = rows.join(spread, "key")
        if length == window:
            found = found.filter("doc_id > owner")
        starts = stored(found.groupBy("doc_id").agg(F.collect_set("pos").alias("starts")), f"repeats-{length}")
        if length == window or starts.isEmpty():
            return starts
        within = source.join(starts, "doc_id")
        shorter, length = length, min(2 * length, window)


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for text, starts in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
            n_words.append(len(words))
            if starts.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                starts = starts.values.to_numpy()
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                words = list(compress(words, np.cumsum(edges[:-1]) == 0))
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64())], ["id", "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 13, first: int = 7) -> DataFrame:
    """``(id, text, n_words, n_removed)``: the words of every document that stay, joined by spaces.

    Every word goes that lies in a window of ``window`` words which a document with a smaller
    id also has.  Null text has no words; a null id counts as the smallest id; rows with the same
    id count as the same document and must have the same text.
    """
    starts = repeated_windows(docs, id_col, text_col, window, first).withColumnRenamed("doc_id", "_key")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), known_id(id_col).alias("_doc"))
    return (rows.join(starts, F.col("_doc") == F.col("_key"), "left").select("_id", "_text", "starts")
            .mapInArrow(partial(_remove, window=window), "id long, text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_col))
