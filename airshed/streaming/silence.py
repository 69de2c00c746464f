"""Alerts on stations that fall silent, and the all-clear when they return.

The clock is the landing time of all answers, usable or not. Per station, Spark
keeps when it was last heard and a timer that runs out when its patience does. An
alert is therefore given while the silence lasts, as soon as later answers of any
station show how late it is.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from airshed.sources.payloads import ACCEPTED, parse_payloads
from airshed.streaming.landed import run_stream

SILENT, BACK = "silent", "back"
EVENT_SCHEMA = "requested_id string, last_heard_at bigint, event string, event_at bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def heard_runs(times: np.ndarray, patience: int, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches without a silence: ``runs`` and the single ``times`` merged, each with its first and last time."""
    starts = np.concatenate([times, np.array([r[0] for r in runs], np.int64)])
    ends = np.concatenate([times, np.array([r[1] for r in runs], np.int64)])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(starts[1:] - ends[:-1] > patience) + 1
    return list(zip(starts[np.r_[0, new]].tolist(), ends[np.r_[new - 1, len(ends) - 1]].tolist())) if len(starts) else []


class SilenceWatch(StatefulProcessor):
    """Events of one station; all times are microseconds."""

    def __init__(self, patience: int):
        self.patience = patience

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("station", "last_heard_at bigint, alerted boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Answers of a batch come in any order and number; only stretches between silences are held.
        runs: list[tuple[int, int]] = []
        for batch in rows:
            runs = heard_runs(batch.loc[batch["heard"], "landed_at_us"].to_numpy(np.int64), self.patience, runs)
        if not runs:
            return
        last, alerted = self.state.get() if self.state.exists() else (None, False)
        events = []
        for first_heard, last_heard in runs:
            if last is not None and (alerted or first_heard - last > self.patience):
                if not alerted:
                    events.append((key[0], last, SILENT, last + self.patience))
                events.append((key[0], last, BACK, first_heard))
                alerted = False
            last = last_heard if last is None else max(last, last_heard)
        self.state.update((last, False))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        # A timer also runs out when the clock shows exactly its millisecond, which is not late yet.
        self.handle.registerTimer((last + self.patience) // 1000 + 1)
        if events:
            yield self._frame(events)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, _ = self.state.get()
        self.state.update((last, True))
        yield self._frame([(key[0], last, SILENT, last + self.patience)])

    def _frame(self, events: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(events, columns=["requested_id", "last_heard_at", "event", "event_at"])

    def close(self) -> None:
        pass


def start_silence_alerts(landed: DataFrame, out_path: str, checkpoint: str, patience: dt.timedelta = dt.timedelta(hours=6), available_now: bool = True):
    """Write an event when a station has sent nothing usable for longer than ``patience``, and one when it is heard again.

    ``landed`` is a stream of answers in landing order. The file sink makes each
    batch visible once, so a restart neither loses nor repeats alerts. Silences
    are told apart to the millisecond.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Unusable answers are passed on as well: they move the clock.
    clocked = parse_payloads(landed.withWatermark("landed_at", "0 seconds"))
    heard = clocked.select("requested_id", F.unix_micros("landed_at").alias("landed_at_us"), (F.col("outcome") == ACCEPTED).alias("heard"))
    events = heard.groupBy("requested_id").transformWithStateInPandas(
        SilenceWatch(patience // dt.timedelta(microseconds=1)), outputStructType=EVENT_SCHEMA, outputMode="Append", timeMode="EventTime"
    )
    timed = events.select("requested_id", *[F.timestamp_micros(c).alias(c) if c.endswith("_at") else F.col(c) for c in ("last_heard_at", "event", "event_at")])
    # Timers need this state store. A stream keeps the settings that it starts with, so the session gets its own back.
    conf = landed.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKS_DB)
    try:
        return run_stream(timed.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint, available_now)
    finally:
        conf.set(STATE_STORE, before)


def silence_events(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts and all-clears written so far."""
    return spark.read.schema("requested_id string, last_heard_at timestamp, event string, event_at timestamp").parquet(out_path)
