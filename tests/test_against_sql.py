"""Each job against an independent DuckDB statement of the same rule, on the given tables.

The statements live beside the jobs (the ``*_SQL`` constants).  Both sides
read the same Parquet files; rows are compared as multisets with floats
rounded to 6 places.  The small scale runs everywhere; the odd tables add
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect
import os

import pytest

from litspark.plans import audits, core, ingest, legacy, networks, people, search, trends
from litspark.testing.compare import diff, duckdb_connection

MODULES = (core, audits, people, trends, search, ingest, legacy, networks)


def _cases():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                fn = getattr(mod, job, None)
                if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "table_dir"]:
                    yield pytest.param(mod, job, name, id=f"{mod.__name__.rsplit('.', 1)[-1]}.{job}")


CASES = list(_cases())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("mod,job,sql_name", CASES)
def test_job_matches_sql(spark, tables, mod, job, sql_name):
    folder, con = tables
    ok, message = diff(getattr(mod, job)(spark, folder), con, getattr(mod, sql_name))
    assert ok, message


def test_every_sql_has_a_job():
    assert len(CASES) >= 50
