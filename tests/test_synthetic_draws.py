"""Seeded demo draws stay within their bounds and near their weights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from workstar.functions.synth import (
    synth_birth_date, synth_leaver_flag, synth_separation_date, synth_separation_reason, uniform,
)

AS_OF = dt.date(2025, 6, 30)


def test_uniform_matches_its_definition(spark):
    import hashlib
    got = spark.range(7, 8).select(uniform(42, "birth", "id").alias("u")).first().u
    assert got == int(hashlib.md5(b"42:birth:7").hexdigest()[:8], 16) / 2 ** 32
    assert int(hashlib.md5(b"42:birth:7").hexdigest()[:8], 16) == 4063677353


def test_draws_stay_in_bounds_and_near_their_weights(spark):
    ids = spark.range(100000, 300000).withColumnRenamed("id", "employee_id")
    hire = F.date_sub(F.lit(AS_OF), (F.col("employee_id") % 3000).cast("int"))
    df = ids.select("employee_id", hire.alias("hire"),
                    synth_birth_date("employee_id", AS_OF, 42).alias("birth"),
                    synth_leaver_flag("employee_id", 42).alias("leaver"))
    df = df.withColumn("sep", synth_separation_date("employee_id", F.col("leaver"), "hire", AS_OF, 42))
    stats = df.agg(
        F.min(F.datediff(F.lit(AS_OF), "birth")).alias("min_back"),
        F.max(F.datediff(F.lit(AS_OF), "birth")).alias("max_back"),
        F.avg(F.col("leaver").cast("double")).alias("leaver_share"),
        F.min(F.when(F.col("sep").isNotNull(), F.datediff("sep", "hire"))).alias("min_stay"),
        F.sum(F.when(F.col("sep") > F.lit(AS_OF), 1).otherwise(0)).alias("future_seps"),
        F.sum(F.when(F.col("sep").isNotNull() & (F.datediff(F.lit(AS_OF), "hire") <= 65), 1).otherwise(0)).alias("short"),
    ).first()
    assert stats.min_back >= 22 * 365 and stats.max_back <= 70 * 365 + 364
    assert abs(stats.leaver_share - 0.25) < 0.01
    assert stats.min_stay >= 30 and stats.future_seps == 0 and stats.short == 0

    def shares(age_at):
        r = ids.select(synth_separation_reason("employee_id", F.lit(AS_OF), F.lit(age_at), 42).alias("r"))
        counts = {row.r: row.n for row in r.groupBy("r").agg(F.count(F.lit(1)).alias("n")).collect()}
        total = sum(counts.values())
        return {k: v / total for k, v in counts.items()}

    old, late, young = shares(70), shares(62), shares(40)
    assert abs(old["Retired"] - 0.80) < 0.01 and abs(old["New Opportunity"] - 0.10) < 0.01
    assert abs(late["Retired"] - 0.40) < 0.01 and abs(late["Work Environment"] - 0.15) < 0.01
    assert "Retired" not in young and all(abs(v - 1 / 3) < 0.01 for v in young.values())
