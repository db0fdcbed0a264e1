"""Visits to the app, kept current as both logs arrive.

Open visits are live state, kept per group of users.  A micro-batch extends, joins or adds
visits and reports those it touched as they now stand, so a visit is complete in the result
as soon as its last row has arrived.  Once nothing has arrived for a visit for as long as the
pause that ends one, it leaves the state: with the micro-batch that shows it, or by a timer.

A row that comes later still starts a live visit of its own.  Readers join what lies no
further apart than the pause, which corrects the visit reported before.  Time since
arrival counts for the timers, not the events' own time, so broken clocks and late rows
neither hold state forever nor lose a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators.sessions import GAP_MINUTES
from daybook.plans import storage
from daybook.plans.publish import write_partitions
from daybook.streaming.arrivals import read_arrivals, run_available

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# opened and first name a user's live visit: the turn of the user's group in which it was first seen and its first event then.
REPORTED = (
    "user_id bigint, opened bigint, first bigint, started_at timestamp_ntz, ended_at timestamp_ntz,"
    " feed_events bigint, messages bigint"
)
GROUPS = 1024  # of users; each is handled in one call per micro-batch, which costs far more than a row
FOLD_EVERY = 50  # micro-batches after which reported versions of visits are folded into the last ones


def _keeper(gap_minutes: int):
    # Built inside a function so the class travels with the task by value and the
    # Python workers do not need this package installed.
    import numpy as np
    import pandas as pd
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    gap = gap_minutes * 60_000_000  # microseconds
    fields = ["user_id", "start", "end", "feed", "messages", "opened", "first", "arrived"]

    class VisitKeeper(StatefulProcessor):
        """Live visits of one group of users: user, start, end, feed events, messages, opened, first, last arrival."""

        def init(self, handle) -> None:
            self._handle = handle
            self._live = handle.getListState("visits", ", ".join(f"{f} bigint" for f in fields))
            self._turns = handle.getValueState("turns", "n bigint")

        def handleInputRows(self, key, rows, timerValues):
            events = pd.concat(list(rows))
            time = events["time"].to_numpy("datetime64[us]").astype(np.int64)
            feed = events["in_feed"].to_numpy(np.int64)
            turn = self._turns.get()[0] + 1 if self._turns.exists() else 0
            self._turns.update((turn,))
            fresh = np.column_stack(
                [events["user_id"].to_numpy(np.int64), time, time, feed, 1 - feed, np.full_like(time, turn), time, events["arrived"]]
            )
            known = self._known()
            parts = np.concatenate([known, fresh])
            is_known = np.arange(len(parts)) < len(known)
            order = np.lexsort((parts[:, 1], parts[:, 0]))
            parts, is_known = parts[order], is_known[order]

            user, start = parts[:, 0], parts[:, 1]
            reached = pd.Series(parts[:, 2]).groupby(user).cummax().to_numpy()
            begins = np.ones(len(parts), bool)
            begins[1:] = (user[1:] != user[:-1]) | (start[1:] - reached[:-1] > gap)
            at, visit = np.flatnonzero(begins), np.cumsum(begins) - 1
            visits = parts[at]
            for column, combine in ((2, np.maximum), (3, np.add), (4, np.add), (7, np.maximum)):
                visits[:, column] = combine.reduceat(parts[:, column], at)
            # A visit keeps the name under which it has been reported; where two have met, the second name goes.
            old = np.flatnonzero(is_known)
            named, first = np.unique(visit[old], return_index=True)
            visits[named, 5:7] = parts[old[first], 5:7]
            gone = parts[np.delete(old, first)]
            gone[:, 3:5] = 0

            # The watermark reaches this arrival with the micro-batch, so what is over by then need not be stored.
            arrived = int(fresh[:, 7].max())
            self._keep(visits[visits[:, 7] > arrived - gap // 1000])
            self._handle.registerTimer(arrived + gap // 1000)
            touched = np.unique(visit[~is_known])
            yield self._reported(np.concatenate([visits[touched], gone]))

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            known = self._known()
            self._keep(known[known[:, 7] > expiredTimerInfo.getExpiryTimeInMs() - gap // 1000])
            yield self._reported(known[:0])

        def _known(self):
            live = [tuple(v) for v in self._live.get()] if self._live.exists() else []
            return np.array(live, np.int64).reshape(-1, len(fields))

        def _keep(self, visits) -> None:
            if len(visits):
                self._live.put([tuple(v) for v in visits.tolist()])
            else:
                self._live.clear()

        def _reported(self, visits):
            user, start, end, feed, messages, opened, first, _ = visits.T
            return pd.DataFrame(
                {
                    "user_id": user,
                    "opened": opened,
                    "first": first,
                    "started_at": start.astype("datetime64[us]"),
                    "ended_at": end.astype("datetime64[us]"),
                    "feed_events": feed,
                    "messages": messages,
                }
            )

        def close(self) -> None:
            pass

    return VisitKeeper()


def _latest(visits: DataFrame) -> DataFrame:
    """Each live visit as it was last reported."""
    rest = [c for c in visits.columns if c not in ("user_id", "opened", "first", "batch")]
    last = F.max_by(F.struct(*rest), "batch").alias("v")
    return visits.groupBy("user_id", "opened", "first").agg(last, F.max("batch").alias("batch")).select(
        "user_id", "opened", "first", "v.*", "batch"
    )


def _stored(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reported versions: the latest folded ones and those of later micro-batches."""
    reader = spark.read.schema(f"{REPORTED}, batch bigint")
    folded = storage.versions(spark, f"{out_dir}/folded", key="upto")
    if not folded:
        return reader.parquet(f"{out_dir}/reported")
    later = [n for n in storage.versions(spark, f"{out_dir}/reported", "batch", only_committed=False) if n > folded[-1]]
    old = reader.parquet(f"{out_dir}/folded/upto={folded[-1]}")
    if not later:
        return old
    root = f"{out_dir}/reported"
    return old.unionByName(reader.option("basePath", root).parquet(*(f"{root}/batch={n}" for n in later)))


def visits_batch(out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), f"{out_dir}/reported", ["batch"])
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            target = f"{out_dir}/folded/upto={batch_id}"
            if storage.exists(batch.sparkSession, f"{out_dir}/reported") and not storage.exists(batch.sparkSession, target):
                _latest(_stored(batch.sparkSession, out_dir)).write.parquet(target)

    return process


def start_visits(
    spark: SparkSession,
    feed_landing: str,
    msg_landing: str,
    out_dir: str,
    checkpoint_dir: str,
    gap_minutes: int = GAP_MINUTES,
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Start the stream; live visits are kept in RocksDB, so they need not fit in memory."""
    if gap_minutes <= 0:
        raise ValueError("gap_minutes must be positive")

    def rows(landing: str, schema, in_feed: int) -> DataFrame:
        return read_arrivals(spark, landing, schema, files_per_batch).select(
            "user_id", "time", F.lit(in_feed).alias("in_feed"), F.col("received_at").cast("timestamp").alias("received")
        )

    # The watermark follows arrival; its column is left out below, so no row counts as late.
    arrivals = (
        rows(feed_landing, schemas.FEED_ACTIONS, 1)
        .unionByName(rows(msg_landing, schemas.MESSAGE_ACTIONS, 0))
        .where(F.col("user_id").isNotNull())
        .withWatermark("received", "0 seconds")
        .select(
            F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).alias("users"),
            "user_id",
            "time",
            "in_feed",
            F.unix_millis("received").alias("arrived"),
        )
    )
    visits = arrivals.groupBy("users").transformWithStateInPandas(
        statefulProcessor=_keeper(gap_minutes), outputStructType=REPORTED, outputMode="Update", timeMode="EventTime"
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    writer = (
        visits.writeStream.outputMode("update")
        .foreachBatch(visits_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings it was started with
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def visits_available(
    spark, feed_landing, msg_landing, out_dir, checkpoint_dir, gap_minutes=GAP_MINUTES, files_per_batch=None
) -> None:
    run_available(
        [start_visits(spark, feed_landing, msg_landing, out_dir, checkpoint_dir, gap_minutes, True, files_per_batch)]
    )


def read_visits(spark: SparkSession, out_dir: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: user_id, started_at, ended_at, feed_events, messages."""
    columns = ["user_id", "started_at", "ended_at", "feed_events", "messages"]
    if not storage.exists(spark, f"{out_dir}/reported"):
        return spark.createDataFrame([], REPORTED).select(*columns)
    parts = _latest(_stored(spark, out_dir)).where("feed_events + messages > 0")
    by_start = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.col("started_at") > F.col("before") + F.expr(f"INTERVAL '{int(gap_minutes)}' MINUTE")
    return (
        parts.withColumn("before", before)
        .withColumn("visit", F.count_if(pause).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("feed_events").alias("feed_events"),
            F.sum("messages").alias("messages"),
        )
        .select(*columns)
    )
