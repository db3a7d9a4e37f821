"""Bursts: the stretches of months in which an item is about twice as frequent as usual.

An item is calm or bursting in each month.  Bursting doubles its expected share of the articles, and starting to burst has
a price, so a single busy month seldom counts.  The cheapest course of states is found month by month, for many
items at once (Kleinberg, Bursty and Hierarchical Structure in Streams, 2002, with two states).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Totals closer than this count as equal; the course with fewer bursting months wins.
TOLERANCE = 1e-9


def burst_months(gains: np.ndarray, start_cost: float) -> np.ndarray:
    """Which months burst, for rows of items: the choice of months with the highest gains less the cost of each start."""
    n, months = gains.shape
    best = np.zeros((2, n))  # of courses that end calm, and bursting
    best[1] = -np.inf
    used = np.zeros((2, n))
    came = np.zeros((2, months, n), bool)  # whether the month before was bursting

    def better(a: np.ndarray, b: np.ndarray, used_a: np.ndarray, used_b: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            near = np.abs(a - b) < TOLERANCE
        return np.where(near, used_a < used_b, a > b)

    for month in range(months):
        came[0, month] = better(best[1], best[0], used[1], used[0])
        came[1, month] = ~better(best[0] - start_cost, best[1], used[0], used[1])
        calm = np.where(came[0, month], best[1], best[0]), np.where(came[0, month], used[1], used[0])
        burst = np.where(came[1, month], best[1], best[0] - start_cost), np.where(came[1, month], used[1], used[0])
        best, used = np.stack([calm[0], burst[0] + gains[:, month]]), np.stack([calm[1], burst[1] + 1])
    out, state = np.zeros((n, months), bool), better(best[1], best[0], used[1], used[0])
    for month in reversed(range(months)):
        out[:, month] = state
        state = np.where(state, came[1, month], came[0, month])
    return out


def _bursts(batches: Iterator[pa.RecordBatch], months: list[dt.date], articles: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of bursting months from each item's list of months and its list of counts."""
    total = articles.sum()
    for batch in batches:
        counts = np.zeros((batch.num_rows, len(months)))
        row = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
        counts[row, batch.column(1).flatten().to_numpy()] = batch.column(2).flatten().to_numpy()
        share = counts.sum(axis=1, keepdims=True) / total
        share = np.where(share < 0.5, share, 0)
        gains = counts * np.log(2) + (articles - counts) * (np.log1p(-2 * share) - np.log1p(-share))
        gains[share[:, 0] == 0] = -1
        found = np.pad(burst_months(gains, np.log(len(months))), ((0, 0), (1, 1))).astype(np.int8)
        steps = np.diff(found, axis=1)
        (item, first), (_, after) = np.nonzero(steps == 1), np.nonzero(steps == -1)
        inside = lambda values: pa.array([values[i, a:b].sum() for i, a, b in zip(item, first, after)], pa.float64())
        day = pa.array(months, pa.date32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(item)), day.take(pa.array(first)), day.take(pa.array(after - 1)),
             inside(counts).cast(pa.int64()), inside(gains)], ["item", "first_month", "last_month", "n_articles", "weight"])


def item_bursts(articles: DataFrame, items: DataFrame) -> DataFrame:
    """``(item, first_month, last_month, n_articles, weight)``: the bursts of every item.

    ``articles`` has one row ``(pmid, month)`` per article and ``items`` rows ``(pmid, month, item)``; repeats within an article
    count once.  Months are those with articles, so gaps are skipped.  ``weight`` is what the months of the burst gain
    by bursting.  Items that half of all articles have never burst.
    """
    sizes = sorted(articles.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect())  # one row per calendar month
    months = [row.month for row in sizes]
    places = articles.sparkSession.createDataFrame(list(enumerate(months)), "place int, month date")
    counts = (items.select("pmid", "month", "item").distinct().groupBy("item", "month").agg(F.count(F.lit(1)).alias("n"))
              .join(F.broadcast(places), "month"))
    lists = counts.groupBy("item").agg(F.collect_list(F.struct("place", "n")).alias("c")).select("item", "c.place", "c.n")
    return lists.mapInArrow(partial(_bursts, months=months, articles=np.array([row.n for row in sizes], float)),
                            "item string, first_month date, last_month date, n_articles long, weight double")
