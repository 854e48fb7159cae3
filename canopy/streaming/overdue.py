"""Alarms for policies that the delivery feed has been silent about for too long.

Each policy keeps a small state: when it was last received, and which delivery is
in force. A timer in event time runs out once the feed as a whole has gone past the
allowed silence, so an alarm needs no further delivery of its policy. State, timers
and the place in the feed are restored together after a stop; each batch of alarms
has a folder of its own, which a repeated batch replaces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from canopy.operators.feed import FeedSpec

#: Keyed state with timers needs this store.
STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

MOMENT = "__received"


class SilenceWatch(StatefulProcessor):
    """Says when a policy was last received before a silence that was too long. Times are microseconds since 1970."""

    def __init__(self, keys: Sequence[str], silence: timedelta, ended: str):
        self.keys = keys
        self.silence = silence // timedelta(microseconds=1)
        self.ended = ended

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("policy", "last long, reported boolean, sent long, id long, kind string")

    def _alarm(self, key: tuple, last: int) -> Row:
        at, due = (datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=t) for t in (last, last + self.silence))
        return Row(**dict(zip(self.keys, key, strict=True)), last_received_at=at, overdue_at=due)

    def _timer(self, last: int) -> int:
        # A timer runs out when the feed is past it by a millisecond, the unit of its clock, and the clock is kept one behind.
        return (last + self.silence) // 1000 - 1

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        newest: dict[int, tuple] = {}
        for row in rows:
            delivery = row["__sent"], row["__id"], row["__kind"]
            newest[row["__at"]] = max(newest.get(row["__at"], delivery), delivery)
        last, reported, *best = self.state.get() if self.state.exists() else (None, True, None)
        best = tuple(best) if last is not None else None
        if not reported:
            self.handle.deleteTimer(self._timer(last))
        for at in sorted(newest):
            if last is not None and at > last + self.silence and not reported:
                yield self._alarm(key, last)
            best = newest[at] if best is None else max(best, newest[at])
            last = at if last is None else max(at, last)
            reported = best[2] == self.ended  # nothing more is expected of an ended policy
        if not reported:
            self.handle.registerTimer(self._timer(last))
        self.state.update((last, reported, *best))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last, _, *best = self.state.get()
        self.state.update((last, True, *best))
        yield self._alarm(key, last)

    def close(self) -> None:
        pass


def follow_silence(stream: DataFrame, spec: FeedSpec, silence: timedelta, path: str, checkpoint: str) -> None:
    """Write the alarms for all that ``stream`` offers now below ``path``; called again, go on from ``checkpoint``.

    The feed must come in order of receipt. Rows of one moment may be split between
    batches. Silences are told apart to the millisecond.
    """
    spark = stream.sparkSession
    rows = stream.select(
        *spec.keys,
        F.col(spec.received).cast("timestamp").alias(MOMENT),
        F.unix_micros(F.col(spec.received).cast("timestamp")).alias("__at"),
        F.unix_micros(F.col(spec.sent).cast("timestamp")).alias("__sent"),
        F.col(spec.id).cast("long").alias("__id"),
        F.col(spec.kind).alias("__kind"),
    ).withWatermark(MOMENT, "1 millisecond")
    schema = ", ".join(f"{k} string" for k in spec.keys) + ", last_received_at timestamp, overdue_at timestamp"
    alarms = rows.groupBy(*spec.keys).transformWithState(SilenceWatch(spec.keys, silence, spec.term), schema, "Append", "EventTime")

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={number}")

    name, provider = STORE
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        alarms.writeStream.outputMode("append").foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(name, before)


def raised_alarms(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch")
