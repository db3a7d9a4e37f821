"""Overdue ids are the same for any batches and after a stop, on made-up lists and deliveries."""

import datetime as dt

import pytest

from litspark.schemas import CITATION
from litspark.streaming.overdue import ID_LIST, overdue_ids, track_listed_ids
from tests.conftest import author, citation, pub

START = dt.datetime(2021, 3, 7, 7)
HOUR, WEEK = dt.timedelta(hours=1), dt.timedelta(days=7)
#: When the record of each listed id came, after its request: in time, at both ends, too early, too late, never.
DELAYS = {1: HOUR, 2: WEEK, 3: -WEEK, 4: -WEEK - HOUR, 5: WEEK + HOUR, 6: None}


def _expected(requests):
    return sorted((r, p, at + WEEK) for r, at in requests.items() for p in (4, 5, 6) if at + WEEK < max(requests.values()) + WEEK + HOUR)


@pytest.mark.parametrize("files, stop", [(1, False), (None, False), (2, True)])
def test_any_batches_and_a_restart_give_the_same_ids(spark, tmp_path, files, stop):
    requests = {k: START + k * WEEK for k in range(4)}
    asked = spark.createDataFrame(list(requests.items()), "request_id long, requested_at timestamp")
    row = lambda r, p, at: citation(p, "T", ["A"], "X", pub("2021", "Mar"), [author("A", "B", [])], None, request_id=r, fetched_at=at)

    def land(part):
        listed = [(r, p) for r in part for p in DELAYS] * 2 + [(99, 1)]
        came = [row(r, p, requests[r] + delay) for r in part for p, delay in DELAYS.items() if delay] + [row(99, 1, START)]
        spark.createDataFrame(listed, ID_LIST).repartition(3).write.mode("append").parquet(f"{tmp_path}/lists")
        spark.createDataFrame(came, CITATION).repartition(3).write.mode("append").parquet(f"{tmp_path}/records")

    def track(on_write=None):
        return track_listed_ids(spark, f"{tmp_path}/lists", f"{tmp_path}/records", asked, f"{tmp_path}/store",
                                f"{tmp_path}/checkpoint", max_files_per_trigger=files, on_write=on_write)

    def fail(batch_id, table):
        if table == "listed":
            raise RuntimeError("stopped between two tables")

    land([2, 0])
    if stop:
        with pytest.raises(Exception, match="stopped"):
            track(fail)
    track()
    land([1, 3])
    assert sorted(map(tuple, overdue_ids(track()).collect())) == _expected(requests)
