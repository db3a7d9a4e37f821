"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from litspark.schemas import CITATION
from litspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="litspark-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="litspark-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def author(fore, last, affs):
    return {"fore_name": fore, "last_name": last, "affiliations": affs}


def pub(year, month, medline=None):
    return {"year": year, "month": month, "day": None, "medline_date": medline}


FETCHED = dt.datetime(2021, 3, 7, 7, 0)
SEARCHED = dt.date(2021, 3, 5)


def citation(pmid, title, sections, country, pub_date, authors, keyword_lists, version=1, request_id=1,
             fetched_at=FETCHED, search_date=SEARCHED, journal="J"):
    return (pmid, version, request_id, fetched_at, search_date, journal, country, title, sections,
            pub_date, authors, keyword_lists)


def golden_rows():
    """Seven hand-written articles covering the validation and normalisation rules."""
    return [
        citation(1, "Alpha", ["First.", "Second."], "England", pub("2021", "Mar"),
                 [author("Ana", "Lee", ["Lab A", "Lab B"]), author(None, None, [])],
                 [["Vaccine", "mRNA"], ["VACCINE"]]),
        citation(2, "Beta", ["Only."], "Japan", pub("2021", "03"),
                 [author("Ana", "Lee", ["Lab C"]), author(None, "Solo", [])], []),
        citation(3, "Gamma", ["G."], "England", pub("2021", None), [author("Bo", "Kim", [])], [["mrna"]]),
        citation(4, "Alpha", ["D."], "England", pub(None, None, "2020 Nov-Dec"),
                 [author("Ana", "Lee", []), author("Bo", "Kim", ["Affiliation Office"])], [["Safety"]]),
        citation(5, "Delta", None, "Japan", pub("2021", "Jan"), [author("Bo", "Kim", [])], [["x"]]),
        citation(6, "Epsilon", ["E."], "Japan", pub("2021", "Jan"), None, [["x"]]),
        citation(7, "Zeta", ["Z."], None, pub("2021", "Jan"), [author("Bo", "Kim", [])], [["x"]]),
    ]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(golden_rows(), CITATION)
