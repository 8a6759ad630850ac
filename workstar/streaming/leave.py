"""Streaming validation of leave requests.

Each arriving request is checked with column expressions; good rows go to
the accepted table and bad rows to a quarantine with one row per problem.
Both outputs of a micro-batch are written under that batch's id with
overwrite, so a batch replayed after a failure replaces its own earlier
output instead of duplicating it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workstar.functions.dates import date_format_class

PROBLEMS = ("bad_request_date", "no_employee", "missing_leave_dates", "reversed_range", "no_type")


def request_problems(df: DataFrame) -> Column:
    """Array of the problems a leave request row shows (empty when it is good)."""
    fmt = date_format_class("request_date")
    start, end = F.col("start_date"), F.col("end_date")
    checks = [
        F.when(fmt.isin("missing", "invalid"), F.lit("bad_request_date")),
        F.when(F.col("employee_id").isNull(), F.lit("no_employee")),
        F.when(start.isNull() | end.isNull(), F.lit("missing_leave_dates")),
        F.when(end < start, F.lit("reversed_range")),
        F.when(F.coalesce(F.col("pto_type").rlike(r"(?U)^\s*$"), F.lit(True)), F.lit("no_type")),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_batch(batch: DataFrame, accepted_dir: str, quarantine_dir: str, batch_id: int) -> None:
    checked = batch.withColumn("_problems", request_problems(batch)).persist()
    try:
        good = checked.filter(F.size("_problems") == 0).drop("_problems")
        bad = checked.select("line_no", F.explode("_problems").alias("problem"))
        good.write.mode("overwrite").parquet(os.path.join(accepted_dir, f"batch_id={batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch_id={batch_id}"))
    finally:
        checked.unpersist()


def validate_requests_stream(stream: DataFrame, accepted_dir: str, quarantine_dir: str,
                             checkpoint: str, available_now: bool = True):
    """Start the validation stream; returns the StreamingQuery."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: split_batch(df, accepted_dir, quarantine_dir, batch_id))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
