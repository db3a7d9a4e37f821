"""Ids that a search listed but whose records did not come in time, kept current while both stream in.

Lists and deliveries arrive in any order and in batches of any size.  A watermark would drop whichever of the two lags
behind, so each micro-batch only stores its narrow keys (request, article, time), as its own partition that a replay
overwrites.  The report joins these keys: an id is overdue once records delivered later than its term are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litspark.plans.store import Store
from litspark.schemas import CITATION
from litspark.session import ensure_checkpoint_dir
from litspark.streaming.ingest import BatchPartitions, WriteHook, run_ingest

_KEYS = [T.StructField("request_id", T.LongType()), T.StructField("pmid", T.LongType())]
ID_LIST = T.StructType(_KEYS)
KEY_TABLES = {"listed": T.StructType([*_KEYS, T.StructField("at", T.TimestampType())]),
              "delivered": T.StructType([*_KEYS, T.StructField("at", T.TimestampType())])}


def key_stream(spark: SparkSession, lists: str, deliveries: str, requests: DataFrame,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """``(kind, request_id, pmid, at)``: listed ids at the time of their request, and delivered records.

    ``lists`` and ``deliveries`` are landing folders of Parquet files.  Ids of unknown requests are left out.
    """
    def landed(schema: T.StructType, folder: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader).parquet(folder)

    times = requests.select("request_id", F.col("requested_at").cast("timestamp").alias("at"))
    listed = landed(ID_LIST, lists).join(times, "request_id").select(F.lit("listed").alias("kind"), "request_id", "pmid", "at")
    delivered = landed(CITATION, deliveries).select(F.lit("delivered").alias("kind"), "request_id", "pmid",
                                                    F.col("fetched_at").cast("timestamp").alias("at"))
    return listed.unionByName(delivered)


class KeyStore(BatchPartitions):
    """``foreachBatch`` sink that stores the distinct keys of a batch."""

    def __init__(self, store: Store, name: str, checkpoint: str, on_write: WriteHook | None = None):
        super().__init__(name, checkpoint)
        self.store, self.on_write = store, on_write

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        ingest_id = self.ingest_id(batch.sparkSession, batch_id)
        keys = batch.distinct().checkpoint(eager=True)
        for table in KEY_TABLES:
            self.store.write(table, keys.filter(F.col("kind") == table), ingest_id)
            if self.on_write:
                self.on_write(batch_id, table)


def track_listed_ids(spark: SparkSession, lists: str, deliveries: str, requests: DataFrame, store_root: str, checkpoint: str,
                     name: str = "listed", max_files_per_trigger: int | None = None, on_write: WriteHook | None = None) -> Store:
    """Take in all lists and deliveries that have landed so far; call again with the same ``checkpoint`` to go on."""
    store = Store(spark, store_root, KEY_TABLES)
    store.create_tables()
    run_ingest(spark, key_stream(spark, lists, deliveries, requests, max_files_per_trigger),
               KeyStore(store, name, checkpoint, on_write), checkpoint)
    return store


def overdue_ids(store: Store, days: int = 7) -> DataFrame:
    """``(request_id, pmid, due_at)``: listed ids without a record within ``days`` of 24 hours before or after the request.

    Only ids due before the latest delivery are listed, as the others may still come.  A record that comes later does not
    remove its id.
    """
    term = F.make_dt_interval(F.lit(days))
    listed = store.read("listed").distinct().withColumn("due_at", F.col("at") + term)
    latest = store.read("delivered").agg(F.max("at")).first()[0]
    got = store.read("delivered").select("request_id", "pmid", F.col("at").alias("got_at"))
    in_time = ((listed["request_id"] == got["request_id"]) & (listed["pmid"] == got["pmid"])
               & (F.col("got_at") >= F.col("at") - term) & (F.col("got_at") <= F.col("due_at")))
    return (listed.filter(F.col("due_at") < F.lit(latest)).join(got, in_time, "left_anti")
            .select("request_id", "pmid", "due_at"))
