"""Predictive and descriptive models: attrition risk, engagement drivers and
behavioural segments.

Features are per-employee aggregates computed with DataFrame operations;
fitting uses Spark ML (distributed tree aggregations) or closed-form
aggregates, so no training data passes through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.config import AS_OF
from workstar.functions.dates import age_years, lit_date
from workstar.operators.keys import dedup_keep_first
from workstar.plans.context import HRWarehouse
from workstar.session import stored

RISK_FEATURES = ("salary_band_f", "low_band", "age_f", "age_missing", "over_62", "tenure_f",
                 "remote_mismatch", "remote_pref", "surveys", "avg_satisfaction_f",
                 "avg_engagement_f", "avg_manager_f", "avg_enps_f", "survey_missing")


def attrition_features(staff: DataFrame, survey: DataFrame, cutoff) -> DataFrame:
    """Employees active at ``cutoff`` with attributes and survey history up to it.

    Separation columns are used only for the label, never as features.
    """
    c = lit_date(cutoff)
    first = dedup_keep_first(staff, ["employee_id"], ["line_no"])
    sep = F.col("separation_date")
    pop = first.filter((F.col("hire_date") <= c) & (sep.isNull() | (sep > c)))
    answers = survey.filter(F.col("survey_date") <= c).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.avg("engagement_index").alias("avg_engagement"),
        F.avg("manager_effectiveness").alias("avg_manager"),
        F.avg("enps").alias("avg_enps"))
    x = pop.join(answers, "employee_id", "left")
    age = age_years("birth_date", cutoff)
    pref = F.lower(F.col("preferred_work_mode"))
    fill = lambda col, v: F.coalesce(F.col(col).cast("double"), F.lit(v))
    return x.select(
        "employee_id", "separation_date",
        fill("salary_band", 4.0).alias("salary_band_f"),
        F.when(F.col("salary_band") <= 2, 1.0).otherwise(0.0).alias("low_band"),
        F.coalesce(age.cast("double"), F.lit(40.0)).alias("age_f"),
        F.when(age.isNull(), 1.0).otherwise(0.0).alias("age_missing"),
        F.when(age > 62, 1.0).otherwise(0.0).alias("over_62"),
        (F.datediff(c, F.col("hire_date")) / F.lit(365.25)).alias("tenure_f"),
        F.when((pref == "remote") & (F.coalesce(F.col("remote_eligibility"), F.lit(0)) == 0), 1.0)
        .otherwise(0.0).alias("remote_mismatch"),
        F.when(pref == "remote", 1.0).otherwise(0.0).alias("remote_pref"),
        F.coalesce(F.col("surveys").cast("double"), F.lit(0.0)).alias("surveys"),
        fill("avg_satisfaction", 5.5).alias("avg_satisfaction_f"),
        fill("avg_engagement", 5.5).alias("avg_engagement_f"),
        fill("avg_manager", 5.5).alias("avg_manager_f"),
        fill("avg_enps", 0.0).alias("avg_enps_f"),
        F.when(F.col("surveys").isNull(), 1.0).otherwise(0.0).alias("survey_missing"))


def attrition_risk_model(spark: SparkSession, data_dir: str, cutoff=_dt.date(2024, 6, 30),
                         horizon_end=AS_OF) -> DataFrame:
    """One-year attrition risk for employees active at the cut-off, scored on held-out ids.

    Label: separated after the cut-off and on or before ``horizon_end``.
    Employees whose id is divisible by 5 are held out for scoring; the rest
    train a standardised logistic regression.
    """
    wh = HRWarehouse(spark, data_dir)
    feats = attrition_features(wh.extract("staff"), wh.extract("survey_responses"), cutoff)
    sep = F.col("separation_date")
    label = F.when((sep > lit_date(cutoff)) & (sep <= lit_date(horizon_end)), 1).otherwise(0)
    data = feats.withColumn("label", label.cast("int"))
    held_out = (F.col("employee_id") % 5) == 0
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipe.fit(data.filter(~held_out))
    scored = model.transform(data.filter(held_out))
    return scored.select("employee_id", "label",
                         vector_to_array("probability")[1].alias("risk"))


def engagement_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS fit of satisfaction on engagement and manager effectiveness, with R^2.

    Solved in closed form from one pass of covariance aggregates, so the fit
    is exact and costs a single distributed aggregation.
    """
    sv = HRWarehouse(spark, data_dir).extract("survey_responses")
    y, x1, x2 = (F.col(c).cast("double") for c in ("satisfaction_score", "engagement_index",
                                                    "manager_effectiveness"))
    rows = sv.filter(F.col("satisfaction_score").isNotNull() & F.col("engagement_index").isNotNull()
                     & F.col("manager_effectiveness").isNotNull())
    m = rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.covar_pop(x1, x1).alias("s11"), F.covar_pop(x2, x2).alias("s22"), F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"), F.covar_pop(y, y).alias("syy"))
    s11, s22, s12, s1y, s2y, syy = (F.col(c) for c in ("s11", "s22", "s12", "s1y", "s2y", "syy"))
    det = s11 * s22 - s12 * s12
    b1 = F.try_divide(s22 * s1y - s12 * s2y, det)
    b2 = F.try_divide(s11 * s2y - s12 * s1y, det)
    fit = m.select("n", "my", "m1", "m2", "s1y", "s2y", "syy", b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    r2 = F.lit(1.0) - F.try_divide(F.col("syy") - F.col("b1") * F.col("s1y") - F.col("b2") * F.col("s2y"),
                                   F.col("syy"))
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), b0.alias("coefficient")),
        F.struct(F.lit("engagement_index").alias("term"), F.col("b1").alias("coefficient")),
        F.struct(F.lit("manager_effectiveness").alias("term"), F.col("b2").alias("coefficient")))
    return fit.select(F.explode(terms).alias("t"), r2.alias("r2"), F.col("n").alias("rows_used")).select(
        "t.term", "t.coefficient", "r2", "rows_used")


SEGMENT_FEATURES = ("attendance_records", "avg_hours", "remote_share", "leave_hours", "leave_requests",
                    "avg_satisfaction", "avg_engagement")


def employee_segments(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 4, seed: int = 42) -> DataFrame:
    """Behavioural segments of employees from attendance, leave and survey profiles.

    Per-employee profiles are aggregated from the facts, standardised and
    clustered with k-means; every employee gets one segment label.
    """
    wh = HRWarehouse(spark, data_dir, as_of)
    emp = wh.employees().select("employee_sk", "employee_id", "department")
    flag = F.col("remote_flag")
    att = wh.attendance_hours.groupBy("employee_sk").agg(
        F.count(F.lit(1)).alias("attendance_records"),
        F.avg(F.col("hours_worked").cast("double")).alias("avg_hours"),
        F.try_divide(F.sum(F.when(flag == "1", 1.0).otherwise(0.0)), F.count(flag).cast("double")).alias("remote_share"))
    leave = wh.fact_request.groupBy("employee_sk").agg(
        F.sum("hours_taken").alias("leave_hours"), F.count(F.lit(1)).alias("leave_requests"))
    surv = wh.fact_survey.groupBy("employee_sk").agg(
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.avg("engagement_index").alias("avg_engagement"))
    prof = emp.join(att, "employee_sk", "left").join(leave, "employee_sk", "left").join(surv, "employee_sk", "left")
    defaults = {"attendance_records": 0.0, "avg_hours": 0.0, "remote_share": 0.0, "leave_hours": 0.0,
                "leave_requests": 0.0, "avg_satisfaction": 5.5, "avg_engagement": 5.5}
    prof = prof.select("employee_sk", "employee_id", "department",
                       *[F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c) for c, v in defaults.items()])
    prof = stored(prof, "employee-profiles")  # the scaler, k-means and the labels all read it
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(prof)
    return model.transform(prof).select("employee_sk", "employee_id", "department",
                                        F.col("segment").cast("int"), *SEGMENT_FEATURES)
