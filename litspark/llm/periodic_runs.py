"""Runs of repeated word sequences, found on the grammar that Re-Pair gives for the words.

1. Pairs of neighbouring symbols that occur more than once become new symbols, round after round, until a document
   is a short row of symbols.  A batch of documents shares one grammar, so what they have in common is one symbol.
2. A run of words either lies inside one symbol, where it crosses the border between the two halves of that symbol or of a
   smaller one, or it crosses a border of the row that is left, which is halved in the same way.  So runs are
   searched at borders only, once for each symbol.
3. Runs of a symbol are carried to all places where it stands for text, and pieces of the same run are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.textbytes import find_words, running_hashes, span_hashes, spread, text_chunks, word_hashes


class Runs(NamedTuple):
    """Stretches ``[start, end)`` of words that repeat every ``period`` words."""
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, at: np.ndarray) -> Runs:
        return Runs(*(column[at] for column in self))


class Borders(NamedTuple):
    """Stretches ``[low, high)`` of words with a border before word ``middle``."""
    low: np.ndarray
    middle: np.ndarray
    high: np.ndarray

    def take(self, at: np.ndarray) -> Borders:
        return Borders(*(column[at] for column in self))


class Grammar(NamedTuple):
    """Symbols by their first place in the text, all places of each one, and the rows that are left."""
    symbols: Borders
    place_symbol: np.ndarray
    place_start: np.ndarray
    row_starts: np.ndarray
    row_bounds: np.ndarray


def repair(words: np.ndarray, bounds: np.ndarray, shortest: int) -> Grammar:
    """Re-Pair over the words of some documents, many pairs at a time.

    In each round every pair that occurs at least twice is replaced where it is more frequent than the pairs
    that overlap it.  Symbols of fewer than ``shortest`` words cannot hold a run and are not listed.
    """
    row, starts = words.astype(np.int64), np.arange(len(words))
    doc = np.searchsorted(bounds, starts, "right")
    listed, places, n_symbols, n_listed = [], [], int(row.max(initial=0)) + 1, 0
    while len(row) > 1:
        pairs = np.where(doc[:-1] == doc[1:], row[:-1] * n_symbols + row[1:], -1)
        found, code, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        counts[found < 0] = 0
        weight = counts[code] * len(found) + code  # pairs in order of frequency, without ties
        # A row of the same pair, as in a a a a, takes every second one.
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        length = np.diff(np.append(first, len(code)))
        around = np.concatenate([[-1], weight[first], [-1]])
        wins = (counts[code[first]] > 1) & (around[:-2] < weight[first]) & (around[2:] < weight[first])
        at = first[wins], (length[wins] + 1) // 2
        at = np.repeat(at[0], at[1]) + 2 * spread(np.zeros(len(at[1]), np.int64), at[1])
        if not len(at):
            break
        new, where, code = np.unique(code[at], return_index=True, return_inverse=True)
        row[at] = n_symbols + code
        n_symbols += len(new)
        stop = np.append(starts[1:], len(words))[at + 1]
        long = (stop - starts[at])[where] >= shortest
        number = np.where(long, n_listed + np.cumsum(long) - 1, -1)[code]
        n_listed += int(long.sum())
        listed.append((starts[at][where][long], starts[at + 1][where][long], stop[where][long]))
        places.append((number[number >= 0], starts[at][number >= 0]))
        kept = np.ones(len(row), bool)
        kept[at + 1] = False
        row, starts, doc = row[kept], starts[kept], doc[kept]
    none = np.zeros(0, np.int64)
    symbols = Borders(*map(np.concatenate, zip(*listed))) if listed else Borders(none, none, none)
    place_symbol, place_start = map(np.concatenate, zip(*places)) if places else (none, none)
    return Grammar(symbols, place_symbol, place_start, starts, np.searchsorted(starts, bounds))


def halved_rows(grammar: Grammar, bounds: np.ndarray, shortest: int) -> Iterator[Borders]:
    """The borders of the rows that are left, by halving each row until single symbols remain."""
    edges = np.append(grammar.row_starts, bounds[-1])
    low, high = grammar.row_bounds[:-1], grammar.row_bounds[1:]
    while True:
        useful = (high - low > 1) & (edges[high] - edges[low] >= shortest)
        low, high = low[useful], high[useful]
        if not len(low):
            return
        middle = (low + high) // 2
        yield Borders(edges[low], edges[middle], edges[high])
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])


def _agreement(prefix: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``left`` and ``right`` on, forwards (``step`` 1) or backwards (-1), up to ``most``."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        if step > 0:
            same = span_hashes(prefix, left, left + middle) == span_hashes(prefix, right, right + middle)
        else:
            same = span_hashes(prefix, left - middle, left) == span_hashes(prefix, right - middle, right)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def runs_at_borders(words: np.ndarray, prefix: np.ndarray, borders: Borders, copies: int,
                    shortest: int) -> tuple[np.ndarray, Runs]:
    """Runs of at least ``copies`` periods that reach over each border, with the number of the border.

    Half of such a run, at least two periods, lies on one side of the border.  So a period is tried only if the words
    beside the border repeat at that distance on one side.
    """
    low, middle, high = borders
    found = []
    for side in (1, -1):
        periods = (high - middle if side > 0 else middle - low) // 2
        border = np.repeat(np.arange(len(low)), periods)
        period = spread(np.ones(len(low), np.int64), periods)
        beside = (middle if side > 0 else middle - 1)[border]
        same = np.flatnonzero(words[beside] == words[beside + side * period])
        border, period, at = border[same], period[same], middle[border[same]]
        left = at if side > 0 else at - 2 * period
        same = span_hashes(prefix, left, left + period) == span_hashes(prefix, left + period, left + 2 * period)
        found.append((border[same], left[same], period[same]))
    border, left, period = map(np.concatenate, zip(*found))
    right = left + period
    end = right + _agreement(prefix, left, right, high[border] - right, 1)
    start = left - _agreement(prefix, left, right, left - low[border], -1)
    long = end - start >= np.maximum(shortest, copies * period)
    border, start, end, period = border[long], start[long], end[long], period[long]
    order = np.lexsort((period, end, start, border))
    border, runs = border[order], Runs(start[order], end[order], period[order])
    first = np.ones(len(border), bool)  # a multiple of a period has the same stretch
    first[1:] = (np.diff(border) != 0) | (np.diff(runs.start) != 0) | (np.diff(runs.end) != 0)
    return border[first], runs.take(first)


def _joined(runs: Runs) -> Runs:
    """Whole runs from their pieces: those of one period that share a period of words belong together."""
    if not len(runs.start):
        return runs
    runs = runs.take(np.lexsort((runs.start, runs.period)))
    shift = runs.period * (int(runs.end.max()) + 1)  # keeps periods apart
    reach = np.maximum.accumulate(runs.end + shift)
    first = np.flatnonzero(np.concatenate([[True], (runs.start + shift)[1:] > reach[:-1] - runs.period[1:]]))
    whole = Runs(runs.start[first], np.maximum.reduceat(runs.end, first), runs.period[first])
    whole = whole.take(np.lexsort((whole.period, whole.end, whole.start)))
    smallest = np.ones(len(whole.start), bool)
    smallest[1:] = (np.diff(whole.start) != 0) | (np.diff(whole.end) != 0)
    whole = whole.take(smallest)
    return whole.take(np.lexsort((whole.period, whole.start)))


def find_runs(hashes: np.ndarray, bounds: np.ndarray, copies: int = 4, shortest: int = 6) -> Runs:
    """All maximal runs in the words of some documents, given by hashes, in order of start and period."""
    words = np.unique(hashes, return_inverse=True)[1]
    prefix = running_hashes(hashes)
    grammar = repair(words, bounds, shortest)
    symbol, inside = runs_at_borders(words, prefix, grammar.symbols, copies, shortest)
    pieces = []
    if len(symbol):
        order = np.argsort(grammar.place_symbol, kind="stable")
        first = np.searchsorted(grammar.place_symbol[order], symbol)
        n_places = np.searchsorted(grammar.place_symbol[order], symbol, "right") - first
        moved = grammar.place_start[order[spread(first, n_places)]] - np.repeat(grammar.symbols.low[symbol], n_places)
        start, end, period = (np.repeat(column, n_places) for column in inside)
        pieces.append(Runs(start + moved, end + moved, period))
    pieces += [runs_at_borders(words, prefix, borders, copies, shortest)[1]
               for borders in halved_rows(grammar, bounds, shortest)]
    none = np.zeros(0, np.int64)
    return _joined(Runs(*map(np.concatenate, zip(*pieces)))) if pieces else Runs(none, none, none)


def _collapse(batches: Iterator[pa.RecordBatch], copies: int, shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            found = find_words(texts)
            bounds = found.bounds
            runs = find_runs(word_hashes(texts, found), bounds, copies, shortest)
            edges = np.zeros(bounds[-1] + 1, np.int64)
            np.add.at(edges, runs.start + runs.period, 1)
            np.add.at(edges, runs.end, -1)
            kept = np.cumsum(edges[:-1]) == 0
            whole = np.concatenate([[0], np.cumsum(~kept)])
            collapsed = []
            for k, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
                words = texts.data[a:b].tobytes().split()  # bytes split at ASCII white space only
                if whole[bounds[k + 1]] > whole[bounds[k]]:
                    words = compress(words, kept[bounds[k]:bounds[k + 1]].tolist())
                collapsed.append(b" ".join(words))
            doc = np.searchsorted(bounds, runs.start, "right") - 1
            fields = [runs.start - bounds[doc], runs.end - runs.start, runs.period]
            listed = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in fields], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(bounds).astype(np.int64)), listed,
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", copies: int = 4,
                  shortest: int = 6) -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for every document.

    A run is a stretch of at least ``shortest`` words that repeats its smallest period at least ``copies`` (4 or more)
    times and cannot grow on either side.  ``runs`` lists ``start`` (a word number, from 0), ``length`` and ``period``, by
    start and then period.  ``collapsed`` is the text with the first period of each run alone, its words joined by
    one space.  Words are separated by ASCII white space, and are equal if their 64-bit hashes are.  Null and empty texts
    have no words; rows are judged one by one, so ids may repeat or be null.
    """
    if copies < 4:
        raise ValueError("a run needs at least four copies of its period")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_collapse, copies=copies, shortest=shortest),
        "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    ).withColumnRenamed("id", id_col)
