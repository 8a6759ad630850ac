"""Streaming jobs over the clock-record feed.

``punch_stream`` drops resent copies of a punch: rows equal in employee,
date, clock times and remote flag whose arrival lies within a window (7 days)
of the punch's first arrival.  ``daily_hours_stream`` keeps per-day totals
and emits each day once it closes, one week after the day ends.

Both use ``applyInPandasWithState`` with event-time timeouts on the arrival
time, so a key's state lives only until the watermark passes its window and
the state store stays bounded by the rule, not by the history of the feed.
Arithmetic on hours stays in Spark expressions; the per-group Python code
only decides which rows survive and keeps small counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from workstar.functions.measures import hours_worked

PUNCH_KEY = ("employee_id", "date", "clock_in_time", "clock_out_time", "remote_flag")
DAY_US = 86_400_000_000


# Extra lifetime of state beyond its rule, so a session time zone other than
# UTC (watermarks are instants, arrival times are zone-free) never evicts
# state or closes a day early.  Late eviction only delays output.
SLACK_US = DAY_US


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _with_event_time(stream: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Watermarked event time, plus the zone-free arrival time in microseconds."""
    ts = F.col(time_col).cast("timestamp")
    return (stream.withColumn("_event_ts", ts)
            .withColumn("_event_us", F.unix_micros(ts))
            .withColumn("_arrival_us", F.timestamp_diff("MICROSECOND", _epoch(), F.col(time_col)))
            .withWatermark("_event_ts", delay))


_PUNCH_OUT = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("clock_in_time", T.TimestampNTZType()),
    T.StructField("clock_out_time", T.TimestampNTZType()),
    T.StructField("_arrival_us", T.LongType()),
])
_PUNCH_COLUMNS = [f.name for f in _PUNCH_OUT.fields]
# Open punches of one bucket, as packed 64-bit numbers: the two halves of their
# identity, first arrival (zone-free) and when they expire (against the watermark).
_PUNCH_STATE = T.StructType([T.StructField("open", T.BinaryType())])


def first_arrivals(punch: np.ndarray, arrival: np.ndarray, start: np.ndarray, window_us: int) -> np.ndarray:
    """Places of the rows that begin a punch, for rows sorted by punch and arrival.

    ``start`` is the first arrival of each punch that is open already, below every arrival if none is.
    A row more than the window after the last beginning begins anew.  Each pass settles one
    beginning of every punch, and only rows behind it are looked at again.
    """
    start, found = start.copy(), []
    rows = np.arange(len(punch))
    while True:
        rows = rows[arrival[rows] - start[punch[rows]] > window_us]
        if not len(rows):
            return np.sort(np.concatenate(found)) if found else rows
        first = rows[np.r_[True, punch[rows][1:] != punch[rows][:-1]]]
        start[punch[first]] = arrival[first]
        found.append(first)


def _punch_first_rows(window_us: int):
    never = np.iinfo(np.int64).min // 2

    def keep_first(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(state.get[0], np.int64).reshape(-1, 4) if state.exists else np.zeros((0, 4), np.int64)
        held = held[held[:, 3] > state.getCurrentWatermarkMs()]
        if not state.hasTimedOut:
            rows = pd.concat(list(batches), ignore_index=True)
            ids = np.concatenate([held[:, :2], rows[["_punch", "_punch2"]].to_numpy(np.int64)])
            order = np.lexsort((ids[:, 1], ids[:, 0]))
            new = np.r_[True, (ids[order][1:] != ids[order][:-1]).any(axis=1)]
            punch = np.empty(len(ids), np.int64)
            punch[order] = np.cumsum(new) - 1
            opened, punch = punch[:len(held)], punch[len(held):]
            start = np.full(int(new.sum()), never)
            start[opened] = held[:, 2]
            # a row without an arrival time counts as the earliest
            arrival = rows["_arrival_us"].fillna(never // 2).to_numpy(np.int64)
            order = np.lexsort((rows["line_no"].to_numpy(), arrival, punch))
            kept = order[first_arrivals(punch[order], arrival[order], start, window_us)]
            yield rows.iloc[kept][_PUNCH_COLUMNS]
            expires = (rows["_event_us"].fillna(never // 2).to_numpy(np.int64)[kept] + window_us + SLACK_US) // 1000
            latest = np.diff(punch[kept], append=-1) != 0
            last = kept[latest]
            began = np.column_stack([rows[["_punch", "_punch2"]].to_numpy(np.int64)[last], arrival[last], expires[latest]])
            held = np.concatenate([held[~np.isin(opened, punch[last])], began])
            held = held[held[:, 3] > state.getCurrentWatermarkMs()]
        if len(held):
            state.update((held.tobytes(),))
            state.setTimeoutTimestamp(int(held[:, 3].min()))
        elif state.exists:
            state.remove()
    return keep_first


def punch_stream(stream: DataFrame, window_days: int = 7, watermark_delay: str = "1 hour",
                 buckets: int | None = None) -> DataFrame:
    """First arrival of every punch; later copies within the window are dropped.

    Input: clock records with ``recorded_at`` (arrival) and ``line_no``.
    Output: line_no, employee_id, date, recorded_at, hours_worked.

    Punches are grouped into ``buckets`` by a hash of their identity, so
    copies of a punch always meet in one group, Python runs once per bucket
    and micro-batch (not once per punch), and a pooled high-volume employee
    id is spread over all buckets.  A bucket's state holds only punches whose
    window is still open.  By default there are 8 buckets per shuffle
    partition (at least 256), so state per bucket stays small as the cluster
    and the feed grow; each bucket costs one Python call per micro-batch.
    """
    if buckets is None:
        partitions = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(256, 8 * partitions)
    timed = _with_event_time(stream, "recorded_at", watermark_delay)
    # 128 bits stand for the values; the hash passes over NULLs, so it is told where they are
    values = [x for c in PUNCH_KEY for x in (F.col(c).isNull(), F.col(c))]
    keyed = timed.withColumn("_punch", F.xxhash64(F.lit(1), *values)).withColumn(
        "_punch2", F.xxhash64(F.lit(2), *values)).withColumn("_bucket", F.pmod("_punch", F.lit(buckets)))
    firsts = keyed.select("_bucket", "_punch", "_punch2", *_PUNCH_COLUMNS, "_event_us", "_event_ts") \
        .groupBy("_bucket").applyInPandasWithState(
            _punch_first_rows(window_days * DAY_US), _PUNCH_OUT, _PUNCH_STATE, "append",
            GroupStateTimeout.EventTimeTimeout)
    recorded = F.timestamp_add("MICROSECOND", F.col("_arrival_us"), _epoch())
    return firsts.select(
        "line_no", "employee_id", "date", recorded.alias("recorded_at"),
        hours_worked("clock_in_time", "clock_out_time").alias("hours_worked"))


_DAY_OUT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("records", T.LongType()),
    T.StructField("employees", T.LongType()),
    T.StructField("hundredths", T.LongType()),
    T.StructField("has_hours", T.BooleanType()),
])
_DAY_STATE = T.StructType([
    T.StructField("records", T.LongType()),
    T.StructField("hundredths", T.LongType()),
    T.StructField("has_hours", T.BooleanType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
])


def _day_totals(close_after_days: int):
    def totals(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        day, bucket = key
        if state.hasTimedOut:
            records, hundredths, has_hours, ids = state.get
            state.remove()
            yield pd.DataFrame({"date": [day], "bucket": [bucket], "records": [records],
                                "employees": [len(ids)], "hundredths": [hundredths], "has_hours": [has_hours]})
            return
        rows = pd.concat(list(batches), ignore_index=True)
        records, hundredths, has_hours, ids = state.get if state.exists else (0, 0, False, [])
        records += len(rows)
        h = rows["hundredths"].dropna()
        hundredths += int(h.sum())
        has_hours = bool(has_hours or len(h) > 0)
        new_ids = rows["employee_id"].dropna().astype("int64").to_numpy()
        ids = np.union1d(np.asarray(ids, dtype="int64"), new_ids).tolist()
        state.update((records, hundredths, has_hours, ids))
        close_us = pd.Timestamp(day).value // 1000 + close_after_days * DAY_US
        state.setTimeoutTimestamp((close_us + SLACK_US) // 1000)
        return
        yield
    return totals


def daily_hours_stream(stream: DataFrame, close_after_days: int = 8, watermark_delay: str = "1 hour",
                       buckets: int | None = None) -> DataFrame:
    """Per-day partial totals, emitted when each day closes.

    A row counts for its date only if it arrives before the start of the day
    ``close_after_days`` days after that date; later rows and rows without a
    date are dropped.  Resent copies are counted like any row.

    A day's rows are split into ``buckets`` by a hash of the employee id, so
    a busy day is spread over many tasks and each state holds only the ids
    of its bucket.  Each (day, bucket) emits one partial row when the day
    closes: records, distinct employees, hours in hundredths.  Buckets hold
    disjoint ids, so ``daily_totals`` adds the partials up exactly.  The
    default is one bucket per eight shuffle partitions: each (day, bucket)
    costs one Python call per micro-batch, so small feeds want few buckets
    and large clusters many.
    """
    if buckets is None:
        buckets = max(1, int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    timed = _with_event_time(stream, "recorded_at", watermark_delay)
    close = F.to_timestamp_ntz(F.date_add(F.col("date"), close_after_days))
    # One expression that mentions the event time, so the optimizer keeps it
    # above the watermark: every arrival, counted or not, advances event time.
    rule = F.col("_event_ts").isNotNull() & F.col("date").isNotNull() & (F.col("recorded_at") < close)
    counted = timed.filter(F.coalesce(rule, F.lit(False)))
    hundredths = (hours_worked("clock_in_time", "clock_out_time") * 100).cast("bigint")
    bucket = F.pmod(F.xxhash64("employee_id"), F.lit(buckets)).cast("int")
    prepared = counted.select("date", bucket.alias("bucket"), "employee_id", hundredths.alias("hundredths"),
                              "_event_ts")
    return prepared.groupBy("date", "bucket").applyInPandasWithState(
        _day_totals(close_after_days), _DAY_OUT, _DAY_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def daily_totals(partials: DataFrame) -> DataFrame:
    """Daily records, distinct employees and total hours from the per-bucket partials."""
    hours = F.when(F.max("has_hours"), F.sum("hundredths").cast("decimal(20,0)") / 100).cast("decimal(15,2)")
    return partials.groupBy("date").agg(
        F.sum("records").cast("bigint").alias("records"), F.sum("employees").cast("bigint").alias("employees"),
        hours.alias("total_hours"))


def start_with_partitions(writer, spark, state_partitions: int | None):
    """Start a stream whose stateful operators use ``state_partitions`` partitions.

    The count is taken from the session when the query starts and then kept
    in the checkpoint for every later run; the session setting is restored
    right after the start.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_parquet_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                       query_name: str | None = None, state_partitions: int | None = None):
    """Append a stream to a Parquet folder; the checkpoint makes restarts exactly-once."""
    writer = df.writeStream.format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(writer, df.sparkSession, state_partitions)
