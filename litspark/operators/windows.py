"""Date-window filters over the search date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.operators.articles import latest_versions
from litspark.session import materialize


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def window_bounds(end: str | dt.date, days: int = 7,
                  start: str | dt.date | None = None) -> tuple[dt.date, dt.date]:
    """``(first, last)`` dates of a trailing window, or of ``start``..``end``."""
    end_d = as_date(end)
    first = as_date(start) if start is not None else end_d - dt.timedelta(days=days)
    return first, end_d


def filter_date_window(articles: DataFrame, end: str | dt.date, days: int = 7,
                       start: str | dt.date | None = None, column: str = "search_date") -> DataFrame:
    """Rows whose ``column`` lies from ``end - days`` (or ``start``) to ``end``, both included.

    ``start`` after ``end`` selects nothing.  On a stored table the bounds are pushed to the
    scan; for current articles use :func:`latest_in_window`.
    """
    first, last = window_bounds(end, days, start)
    return articles.filter((F.col(column) >= F.lit(first)) & (F.col(column) <= F.lit(last)))


def latest_in_window(citations: DataFrame, end: str | dt.date, days: int = 7,
                     start: str | dt.date | None = None, with_reason: bool = False) -> DataFrame:
    """Current articles (see ``latest_versions``) whose search date lies in the window.

    Only articles with some delivered row in the window can qualify, so their ids are found first
    with a filter that reaches the scan.  They are written out, which tells Spark their exact size:
    a few are broadcast, and then only their rows are shuffled to pick the latest version.
    The window is applied again afterwards, as a later version may have moved the date.
    """
    touched = filter_date_window(citations.select("pmid", "search_date"), end, days, start).select("pmid").distinct()
    rows = citations.join(materialize(touched, "window-ids"), "pmid", "left_semi")
    return filter_date_window(latest_versions(rows, with_reason=with_reason), end, days, start)
