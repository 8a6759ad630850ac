"""Workforce reporting jobs: attrition, compensation, diversity, attendance,
leave, survey and training metrics.

Every job takes (spark, data_dir) and returns a DataFrame.  Employee metrics
exclude the unknown member; "active" means hired on or before the as-of date
and not separated before it.  Star joins are left joins, so facts with a
NULL key still count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workstar.config import AS_OF
from workstar.functions.dates import age_at_separation, age_years, lit_date
from workstar.operators import metrics as M
from workstar.operators.anonymous import large_groups
from workstar.operators.asof import latest_before
from workstar.operators.golden import golden_records
from workstar.operators.metrics import active_on, count_if, ratio
from workstar.operators.survival import staying_curve
from workstar.plans.context import HRWarehouse


def _with_department(fact: DataFrame, wh: HRWarehouse, sk: str = "employee_sk") -> DataFrame:
    emp = wh.dim_employee.select(F.col("employee_sk").alias("_dept_sk"), "department")
    return fact.join(emp, fact[sk] == emp["_dept_sk"], "left").drop("_dept_sk")


def _with_calendar(fact: DataFrame, wh: HRWarehouse, cols, sk: str = "date_sk") -> DataFrame:
    cal = wh.dim_calendar.select(F.col("date_sk").alias("_cal_sk"), *cols)
    return fact.join(cal, fact[sk] == cal["_cal_sk"], "left").drop("_cal_sk")


def _year_of_key(sk: str):
    """Calendar year of a yyyyMMdd key (NULL for key 0 or NULL)."""
    return F.when(F.col(sk) > 0, (F.col(sk) / 10000).cast("int"))


# -- headcount, attrition, compensation, diversity --------------------------

def attrition_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Hired, active, leavers, attrition/retention rates and leavers by reason per department."""
    wh = HRWarehouse(spark, data_dir, as_of)
    return M.attrition_metrics(wh.employees(), ["department"], as_of)


def compensation_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Active headcount, share and mean tenure per salary band within each department."""
    wh = HRWarehouse(spark, data_dir, as_of)
    return M.compensation_metrics(wh.employees(), ["department"], as_of)


def diversity_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Active headcount, share and mean salary band by gender and by ethnicity per department."""
    wh = HRWarehouse(spark, data_dir, as_of)
    emp = wh.employees()
    return M.diversity_metrics(emp, "gender", ["department"], as_of).unionByName(
        M.diversity_metrics(emp, "ethnicity", ["department"], as_of))


def monthly_headcount(spark: SparkSession, data_dir: str, as_of=AS_OF,
                      first=_dt.date(2023, 1, 1), last=_dt.date(2025, 12, 1)) -> DataFrame:
    """Active headcount per department at each month end, January 2023 to December 2025.

    Each employee expands into the month ends they were active at (at most
    one row per month of the range), so no employee x month join is needed.
    """
    wh = HRWarehouse(spark, data_dir, as_of)
    emp = wh.employees().filter(F.col("hire_date").isNotNull())
    hire, sep = F.col("hire_date"), F.col("separation_date")
    first_end = F.last_day(hire)
    last_end = F.when(sep.isNull(), F.lit(_dt.date(9999, 12, 31))).when(
        sep == F.last_day(sep), sep).otherwise(F.last_day(F.add_months(sep, -1)))
    lo = F.greatest(F.trunc(first_end, "month"), F.lit(first))
    hi = F.least(F.trunc(last_end, "month"), F.lit(last))
    months = emp.select("department", F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    ends = months.select("department", F.explode("m").alias("m")).select(
        "department", F.last_day("m").alias("month_end"))
    return ends.groupBy("department", "month_end").agg(F.count(F.lit(1)).alias("headcount"))


def hire_leave_flows(spark: SparkSession, data_dir: str, as_of=AS_OF,
                     first_ym: int = 202301, last_ym: int = 202512) -> DataFrame:
    """Monthly hires, leavers and net change per department."""
    wh = HRWarehouse(spark, data_dir, as_of)
    emp = wh.employees()
    ym = lambda c: (F.year(c) * 100 + F.month(c)).cast("int")
    hires = emp.select("department", ym("hire_date").alias("year_month"),
                       F.lit(1).alias("h"), F.lit(0).alias("l"))
    leaves = emp.select("department", ym("separation_date").alias("year_month"),
                        F.lit(0).alias("h"), F.lit(1).alias("l"))
    both = hires.unionByName(leaves).filter(F.col("year_month").between(first_ym, last_ym))
    out = both.groupBy("department", "year_month").agg(
        F.sum("h").cast("bigint").alias("hires"), F.sum("l").cast("bigint").alias("leavers"))
    return out.withColumn("net", F.col("hires") - F.col("leavers"))


def tenure_band_distribution(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Active employees per tenure band, company-wide."""
    wh = HRWarehouse(spark, data_dir, as_of)
    t = F.col("tenure_years")
    band = (F.when(t.isNull(), "unknown").when(t < 1, "<1").when(t < 2, "1-2")
            .when(t < 5, "2-5").when(t < 10, "5-10").otherwise("10+"))
    agg = wh.employees().filter(active_on(as_of)).groupBy(band.alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("headcount"))
    return M.share_within(agg, "headcount", []).select("tenure_band", "headcount", "share")


def _age_band(age):
    a = F.col(age)
    return (F.when(a.isNull(), "unknown").when(a < 25, "<25").when(a < 35, "25-34")
            .when(a < 45, "35-44").when(a < 55, "45-54").when(a < 65, "55-64").otherwise("65+"))


def age_band_distribution(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Active headcount per department and age band."""
    wh = HRWarehouse(spark, data_dir, as_of)
    return wh.employees().filter(active_on(as_of)).groupBy(
        "department", _age_band("age").alias("age_band")).agg(F.count(F.lit(1)).alias("headcount"))


def leaver_reason_by_age_band(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Separation reasons by age at separation (<60, 60-64, 65+)."""
    wh = HRWarehouse(spark, data_dir, as_of)
    leavers = wh.employees().filter(F.col("separation_date") < lit_date(as_of))
    age_at = age_at_separation("age", "separation_date", as_of)
    band = (F.when(F.col("age").isNull(), "unknown").when(age_at < 60, "<60")
            .when(age_at < 65, "60-64").otherwise("65+"))
    agg = leavers.groupBy(band.alias("age_band"), "separation_reason").agg(
        F.count(F.lit(1)).alias("leavers"))
    return M.share_within(agg, "leavers", ["age_band"]).select(
        "age_band", "separation_reason", "leavers", "share")


def cohort_retention(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Retention of hire-year cohorts one, two and three years after hire."""
    wh = HRWarehouse(spark, data_dir, as_of)
    emp = wh.employees().filter(F.col("hire_date").isNotNull())
    n = F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("years_after")
    rows = emp.select(F.year("hire_date").alias("cohort_year"), "hire_date", "separation_date", n)
    mark = F.date_add(F.col("hire_date"), F.col("years_after") * 365)
    eligible = rows.filter(mark <= lit_date(as_of))
    sep = F.col("separation_date")
    out = eligible.groupBy("cohort_year", "years_after").agg(
        F.count(F.lit(1)).alias("eligible"), count_if(sep.isNull() | (sep >= mark)).alias("retained"))
    return out.withColumn("retention_rate", ratio("retained", "eligible"))


# -- attendance --------------------------------------------------------------

def attendance_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Hours worked per department and month, leaving out records after an employee left."""
    wh = HRWarehouse(spark, data_dir, as_of)
    star = _with_calendar(wh.attendance_hours, wh, ["year", "month"])
    star = star.withColumn("year_month", (F.col("year") * 100 + F.col("month")).cast("int"))
    return M.attendance_metrics(star, ["department", "year_month"])


def attendance_drilldown(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Attendance records and hours by year, quarter and month with subtotals and a total."""
    wh = HRWarehouse(spark, data_dir, as_of)
    daily = wh.attendance_hours.groupBy("date_sk").agg(
        F.count(F.lit(1)).alias("day_records"), F.sum("hours_worked").alias("day_hours"))
    star = _with_calendar(daily, wh, ["year", "quarter", "month"])
    out = M.drilldown(star, ["year", "quarter", "month"],
                      [F.coalesce(F.sum("day_records"), F.lit(0)).alias("records"),
                       F.sum("day_hours").cast("decimal(15,2)").alias("total_hours")],
                      ["year", "quarter", "month"])
    return out.select("level", "year", "quarter", "month", "records", "total_hours")


def attendance_month_pivot(spark: SparkSession, data_dir: str, as_of=AS_OF, year: int = 2024) -> DataFrame:
    """Hours per employee in each month of a year, one column per month (m01..m12)."""
    wh = HRWarehouse(spark, data_dir, as_of)
    star = _with_calendar(wh.attendance_hours.filter(F.col("employee_sk").isNotNull()), wh,
                          [F.col("year").alias("_y"), F.col("month").alias("_m")])
    in_year = star.filter(F.col("_y") == year)
    pivot = in_year.groupBy("employee_sk").pivot("_m", list(range(1, 13))).agg(
        F.sum("hours_worked").cast("decimal(15,2)"))
    return pivot.select("employee_sk", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def remote_share_by_weekday(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Share of remote attendance per department and day of the week."""
    wh = HRWarehouse(spark, data_dir, as_of)
    dated = wh.attendance_hours.filter(F.col("date_sk") != 0)
    star = _with_calendar(dated, wh, ["weekday"])
    flag = F.col("remote_flag")
    out = star.groupBy("department", "weekday").agg(
        F.count(F.lit(1)).alias("records"), F.count(flag).alias("flagged"),
        count_if(flag == "1").alias("remote"))
    return out.withColumn("remote_share", ratio("remote", "flagged"))


def weekend_work_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Attendance on weekend days per department and month."""
    wh = HRWarehouse(spark, data_dir, as_of)
    star = _with_calendar(wh.attendance_hours, wh, ["year", "month", "is_weekend"])
    weekend = star.filter((F.col("is_weekend") == 1) & (F.col("date_sk") != 0))
    return weekend.groupBy("department", (F.col("year") * 100 + F.col("month")).cast("int").alias("year_month")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("employee_sk").alias("employees"),
        F.sum("hours_worked").cast("decimal(15,2)").alias("total_hours"))


def audit_sample_attendance(spark: SparkSession, data_dir: str, seed: int = 42, rate: float = 0.01) -> DataFrame:
    """A repeatable one-percent audit sample of attendance records.

    Membership is a hash of (seed, line number) alone, so it never depends on
    partitioning or on which other rows exist.
    """
    from workstar.functions.synth import uniform
    att = HRWarehouse(spark, data_dir).extract("attendance")
    return att.filter(uniform(seed, "audit", "line_no") < F.lit(rate)).select(
        "line_no", "employee_id", "date", "clock_in_time", "clock_out_time")


# -- leave -------------------------------------------------------------------

def pto_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Leave requests, approval rate and hours taken per leave type and request month."""
    wh = HRWarehouse(spark, data_dir, as_of)
    star = _with_calendar(wh.fact_request, wh, ["year", "month"], sk="request_date_sk")
    star = star.withColumn("year_month", (F.col("year") * 100 + F.col("month")).cast("int"))
    return M.pto_metrics(star, ["pto_type", "year_month"])


def leave_usage_per_employee_year(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Leave requested, approved and hours taken per employee and request year, by type."""
    wh = HRWarehouse(spark, data_dir, as_of)
    star = _with_calendar(wh.fact_request.filter(F.col("employee_sk").isNotNull()), wh, ["year"],
                          sk="request_date_sk")
    per_type = star.groupBy("employee_sk", "year", "pto_type").agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("approved") == 1).alias("a"),
        F.sum("hours_taken").cast("bigint").alias("h"))
    entry = F.when(F.col("pto_type").isNotNull(), F.struct("pto_type", "h"))
    return per_type.groupBy("employee_sk", "year").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("a").cast("bigint").alias("approved_requests"),
        F.sum("h").cast("bigint").alias("hours_taken"),
        F.map_from_entries(F.collect_list(entry)).alias("by_type"))


def top_absentees_by_department(spark: SparkSession, data_dir: str, as_of=AS_OF,
                                year: int = 2024, top: int = 5) -> DataFrame:
    """Top employees per department by approved leave hours requested in a year."""
    wh = HRWarehouse(spark, data_dir, as_of)
    req = wh.fact_request.filter(F.col("employee_sk").isNotNull() &
                                 (_year_of_key("request_date_sk") == year))
    per_emp = req.groupBy("employee_sk").agg(F.sum("hours_taken").cast("bigint").alias("hours_taken"))
    star = _with_department(per_emp, wh)
    w = Window.partitionBy("department").orderBy(F.col("hours_taken").desc(), F.col("employee_sk"))
    ranked = star.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("department", "rank", "employee_sk", "hours_taken")


def approval_rate_by_manager(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Leave approval rate and hours taken of each manager's direct reports."""
    wh = HRWarehouse(spark, data_dir, as_of)
    per_emp = wh.fact_request.filter(F.col("employee_sk").isNotNull()).groupBy("employee_sk").agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("approved") == 1).alias("a"),
        F.sum("hours_taken").cast("bigint").alias("h"))
    with_id = per_emp.join(wh.employees().select("employee_sk", "employee_id"), "employee_sk")
    edges = _direct_edges(wh)
    out = with_id.join(edges, "employee_id").groupBy("manager_id").agg(
        F.sum("n").cast("bigint").alias("requests"), F.sum("a").cast("bigint").alias("approved_requests"),
        F.sum("h").cast("bigint").alias("hours_taken"))
    return out.withColumn("approval_rate", ratio("approved_requests", "requests")).select(
        "manager_id", "requests", "approved_requests", "approval_rate", "hours_taken")


def _direct_edges(wh: HRWarehouse) -> DataFrame:
    """Distinct employee -> manager edges, NULL managers and self-loops left out."""
    lines = wh.extract("reporting_lines")
    return lines.filter(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id"))) \
        .select("employee_id", "manager_id").distinct()


# -- survey ------------------------------------------------------------------

def _survey_means(prefix: str = "avg_"):
    return [
        F.avg(F.col("satisfaction_score").cast("double")).alias(prefix + "satisfaction"),
        F.avg(F.col("engagement_index").cast("double")).alias(prefix + "engagement"),
        F.avg(F.col("manager_effectiveness").cast("double")).alias(prefix + "manager_effectiveness"),
        F.avg(F.col("enps").cast("double")).alias(prefix + "enps"),
    ]


def survey_engagement_by_department(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Mean survey scores and eNPS per department and calendar quarter."""
    wh = HRWarehouse(spark, data_dir, as_of)
    star = _with_calendar(_with_department(wh.fact_survey, wh), wh, ["year", "quarter"])
    return star.groupBy("department", "year", "quarter").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("employee_sk").alias("respondents"),
        *_survey_means())


def survey_response_rate(spark: SparkSession, data_dir: str, as_of=AS_OF,
                         years=(2023, 2024, 2025)) -> DataFrame:
    """Share of each department's employees who answered the survey in each year."""
    wh = HRWarehouse(spark, data_dir, as_of)
    yr = F.explode(F.array(*[F.lit(y) for y in years])).alias("year")
    emp = wh.employees().select("employee_sk", "department", "hire_date", "separation_date", yr)
    y_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    y_start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    sep = F.col("separation_date")
    pop = emp.filter((F.col("hire_date") <= y_end) & (sep.isNull() | (sep >= y_start)))
    answered = wh.fact_survey.filter(F.col("employee_sk").isNotNull()).select(
        "employee_sk", _year_of_key("date_sk").alias("year")).filter(
        F.col("year").isin(*years)).distinct().withColumn("_answered", F.lit(1))
    joined = pop.join(answered, ["employee_sk", "year"], "left")
    out = joined.groupBy("department", "year").agg(
        F.count(F.lit(1)).alias("population"), F.count("_answered").alias("respondents"))
    return out.withColumn("response_rate", ratio("respondents", "population"))


def survey_comment_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each normalised survey comment is given."""
    from workstar.functions.measures import normalize_text
    sv = HRWarehouse(spark, data_dir).extract("survey_responses")
    norm = sv.withColumn("comment", normalize_text("comments")).filter(
        F.col("comment").isNotNull() & (F.col("comment") != ""))
    return norm.groupBy("comment").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("employee_id").alias("respondents"),
        F.min("line_no").alias("first_line_no"))


def manager_team_engagement(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Average survey scores of each manager's direct team."""
    wh = HRWarehouse(spark, data_dir, as_of)
    sv = wh.fact_survey.filter(F.col("employee_sk").isNotNull()).join(
        wh.employees().select("employee_sk", "employee_id"), "employee_sk")
    star = sv.join(_direct_edges(wh), "employee_id")
    return star.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("employee_id").alias("respondents"),
        *_survey_means())


# -- training ----------------------------------------------------------------

def training_events_once(wh: HRWarehouse) -> DataFrame:
    """One row per training event id: the listing with the smallest line number."""
    from workstar.operators.keys import dedup_keep_first
    return dedup_keep_first(wh.extract("training_events"), ["event_id"], ["line_no"])


def _status_is(s: str):
    return F.lower(F.col("status")) == s


def training_course_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments, completion rate and mean score per course, each event once."""
    ev = training_events_once(HRWarehouse(spark, data_dir))
    done = _status_is("completed")
    out = ev.groupBy("course_code", "course_name").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("employee_id").alias("employees"),
        count_if(done).alias("completed"), count_if(_status_is("in progress")).alias("in_progress"),
        count_if(_status_is("failed")).alias("failed"), count_if(_status_is("withdrawn")).alias("withdrawn"),
        F.avg(F.when(done, F.col("score").cast("double"))).alias("avg_score"))
    return out.withColumn("completion_rate", ratio("completed", "events")).select(
        "course_code", "course_name", "events", "employees", "completed", "in_progress", "failed",
        "withdrawn", "completion_rate", "avg_score")


def _employee_department(wh: HRWarehouse) -> DataFrame:
    return wh.employees().select(F.col("employee_id").alias("_dep_id"), "department")


def training_hours_by_department(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Completed training hours per department and completion year."""
    wh = HRWarehouse(spark, data_dir, as_of)
    ev = training_events_once(wh).filter(_status_is("completed"))
    dep = _employee_department(wh)
    star = ev.join(dep, ev["employee_id"] == dep["_dep_id"], "left")
    return star.groupBy("department", F.year("completion_date").alias("year")).agg(
        F.count(F.lit(1)).alias("completed_events"), F.countDistinct("employee_id").alias("employees"),
        F.sum("hours").cast("decimal(14,1)").alias("hours"))


def training_leaderboard(spark: SparkSession, data_dir: str, as_of=AS_OF, top: int = 3) -> DataFrame:
    """Top employees per department by completed training hours."""
    wh = HRWarehouse(spark, data_dir, as_of)
    ev = training_events_once(wh).filter(_status_is("completed") & F.col("employee_id").isNotNull())
    per_emp = ev.groupBy("employee_id").agg(
        F.coalesce(F.sum("hours"), F.lit(0)).cast("decimal(14,1)").alias("hours"))
    dep = _employee_department(wh)
    star = per_emp.join(dep, per_emp["employee_id"] == dep["_dep_id"], "left")
    w = Window.partitionBy("department").orderBy(F.col("hours").desc(), F.col("employee_id"))
    ranked = star.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("department", "rank", "employee_id", "hours")


# -- reviews -----------------------------------------------------------------

def performance_by_manager(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Review activity and mean review score per reviewing manager."""
    wh = HRWarehouse(spark, data_dir, as_of)
    reviews = wh.extract("performance_reviews").distinct().filter(F.col("manager_id").isNotNull())
    score = F.col("overall_score")
    agg = reviews.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("employee_id").alias("employees"),
        F.avg(score).alias("avg_score"), F.min(score).alias("min_score"), F.max(score).alias("max_score"))
    mgr = wh.dim_manager.filter(F.col("manager_sk") != 0).select(
        F.col("manager_id").alias("_m_id"), F.col("manager_name").alias("_m_name"))
    emp = wh.employees().select(F.col("employee_id").alias("_e_id"), F.col("name").alias("_e_name"))
    named = agg.join(mgr, agg["manager_id"] == mgr["_m_id"], "left").join(
        emp, agg["manager_id"] == emp["_e_id"], "left")
    return named.select("manager_id", F.coalesce("_m_name", "_e_name").alias("manager_name"),
                        "reviews", "employees", "avg_score", "min_score", "max_score")


# -- one row per employee / department ----------------------------------------

def employee_profile_360(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """One wide row per employee with attendance, leave, survey, training and review figures.

    Each source is aggregated per employee before the joins, so the joins
    only see one row per employee and source.
    """
    wh = HRWarehouse(spark, data_dir, as_of)
    emp = wh.employees().select("employee_sk", "employee_id", "department")
    att = wh.attendance_hours.groupBy("employee_sk").agg(
        F.count(F.lit(1)).alias("attendance_records"),
        F.sum("hours_worked").cast("decimal(15,2)").alias("hours_worked"))
    leave = wh.fact_request.groupBy("employee_sk").agg(
        F.sum("hours_taken").cast("bigint").alias("leave_hours"))
    surv = wh.fact_survey.groupBy("employee_sk").agg(
        F.count(F.lit(1)).alias("survey_responses"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"))
    train = wh.extract("training_events").filter(_status_is("completed")).groupBy("employee_id").agg(
        F.countDistinct("event_id").alias("completed_trainings"))
    rev = wh.extract("performance_reviews").distinct().groupBy("employee_id").agg(
        F.avg("overall_score").alias("avg_review_score"))
    out = (emp.join(att, "employee_sk", "left").join(leave, "employee_sk", "left")
           .join(surv, "employee_sk", "left").join(train, "employee_id", "left")
           .join(rev, "employee_id", "left"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select("employee_sk", "employee_id", "department", zero("attendance_records"),
                      "hours_worked", "leave_hours", zero("survey_responses"), "avg_satisfaction",
                      zero("completed_trainings"), "avg_review_score")


def department_scorecard(spark: SparkSession, data_dir: str, as_of=AS_OF, year: int = 2024) -> DataFrame:
    """One row per department: headcount, attrition, hours, leave, engagement and training in a year."""
    wh = HRWarehouse(spark, data_dir, as_of)
    emp = wh.employees()
    base = M.attrition_metrics(emp, ["department"], as_of).select("department", "active", "attrition_rate")
    base = base.filter(F.col("active") > 0)
    key_dep = emp.select("employee_sk", "department")
    id_dep = emp.select("employee_id", "department")

    def per_dept(fact, year_col, measures):
        f = fact.filter(F.col("employee_sk").isNotNull() & (year_col == year))
        per_emp = f.groupBy("employee_sk").agg(*measures)
        return per_emp.join(key_dep, "employee_sk")

    att = per_dept(wh.attendance_hours, _year_of_key("date_sk"), [F.sum("hours_worked").alias("v")]) \
        .groupBy("department").agg(F.sum("v").cast("decimal(15,2)").alias("hours_2024"))
    leave = per_dept(wh.fact_request, _year_of_key("request_date_sk"), [F.sum("hours_taken").alias("v")]) \
        .groupBy("department").agg(F.sum("v").cast("bigint").alias("leave_hours_2024"))
    surv = per_dept(wh.fact_survey, _year_of_key("date_sk"),
                    [F.sum(F.col("satisfaction_score").cast("double")).alias("s"),
                     F.count("satisfaction_score").alias("c")]) \
        .groupBy("department").agg(ratio(F.sum("s"), F.sum("c")).alias("avg_satisfaction_2024"))
    ev = wh.extract("training_events").filter(
        _status_is("completed") & (F.year("completion_date") == year)).select("employee_id", "event_id")
    train = ev.join(id_dep, "employee_id").groupBy("department").agg(
        F.countDistinct("event_id").alias("completed_trainings_2024"))
    out = base
    for part in (att, leave, surv, train):
        keyed = part.withColumnRenamed("department", "_part_department")
        out = out.join(keyed, out["department"].eqNullSafe(keyed["_part_department"]), "left") \
            .drop("_part_department")
    return out.select(
        "department", "active", "attrition_rate",
        F.coalesce("hours_2024", F.lit(0).cast("decimal(15,2)")).alias("hours_2024"),
        F.coalesce("leave_hours_2024", F.lit(0).cast("bigint")).alias("leave_hours_2024"),
        "avg_satisfaction_2024",
        F.coalesce("completed_trainings_2024", F.lit(0).cast("bigint")).alias("completed_trainings_2024"))


def overtime_report(spark: SparkSession, data_dir: str, as_of=AS_OF, threshold: float = 10.0) -> DataFrame:
    """Shifts longer than a threshold (10 hours) per department and month, with the hours beyond it.

    Every punch counts once, and overnight shifts end on the next day.  Shifts
    on calendar days count; the month is the calendar row's.
    """
    wh = HRWarehouse(spark, data_dir, as_of)
    long_shifts = wh.shift_hours.filter((F.col("date_sk") > 0) & (F.col("hours_worked") > threshold))
    star = _with_calendar(long_shifts, wh, ["year", "month"])
    extra = F.col("hours_worked") - F.lit(threshold).cast("decimal(5,2)")
    return star.groupBy("department", (F.col("year") * 100 + F.col("month")).cast("int").alias("year_month")).agg(
        F.count(F.lit(1)).alias("long_shifts"), F.countDistinct("employee_sk").alias("employees"),
        F.sum(extra).cast("decimal(15,2)").alias("overtime_hours"))


def attrition_survival(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """How long people stay per department, and whether it loses people unlike the others."""
    d = lit_date(as_of)
    people = HRWarehouse(spark, data_dir, as_of).employees().filter(F.col("hire_date") <= d)
    left = F.coalesce(F.col("separation_date") < d, F.lit(False))
    people = people.filter("separation_date is null or separation_date >= hire_date").select(
        "department", left.alias("left"),
        F.datediff(F.when(left, F.col("separation_date")).otherwise(d), "hire_date").alias("stay"))
    return staying_curve(people, "department", {"stay_1_year": 365, "stay_5_years": 1825})


def survey_with_last_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey answer with the employee's latest performance review up to that day."""
    wh = HRWarehouse(spark, data_dir)
    reviews = wh.extract("performance_reviews").filter(~F.isnan("overall_score")).select(
        "employee_id", F.col("review_date").alias("last_review_date"), F.col("overall_score").alias("last_score"))
    answers = wh.extract("survey_responses").select("line_no", "employee_id", "survey_date", "satisfaction_score")
    found = latest_before(answers, reviews, "employee_id", "survey_date", "last_review_date", "last_score")
    return found.withColumn("days_since_review", F.datediff("survey_date", "last_review_date"))


def anonymous_attrition_extract(spark: SparkSession, data_dir: str, as_of=AS_OF, smallest: int = 10) -> DataFrame:
    """Employees and leavers by ranges of age, hire year and salary band, in groups of at least ten people.

    A missing value counts as 0, and departments with fewer people are left out.
    """
    wh = HRWarehouse(spark, data_dir, as_of)
    people = golden_records(wh.extract("staff"), wh.extract("departments")).filter(F.col("hire_date") <= lit_date(as_of))
    attributes = {"age": age_years("birth_date", as_of), "hire_year": F.year("hire_date"), "salary_band": F.col("salary_band")}
    shown = people.select("department", *[F.coalesce(c, F.lit(0)).alias(name) for name, c in attributes.items()],
                          F.coalesce(F.col("separation_date") < lit_date(as_of), F.lit(False)).alias("leavers"))
    return large_groups(shown, "department", list(attributes), "leavers", smallest)


def pay_gap_like_for_like(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Salary bands of men less those of women per department, plain and against men of the same job.

    The second gap takes each woman who has male colleagues of her department and job title, and compares
    her band with their mean.  Positive gaps mean that men are in higher bands.
    """
    wh = HRWarehouse(spark, data_dir, as_of)
    people = golden_records(wh.extract("staff"), wh.extract("departments")).filter(active_on(as_of))
    band, gender = F.col("salary_band"), F.lower("gender")
    jobs = people.filter(band.isNotNull()).groupBy("department", "job_title").agg(
        *[x for sex, name in (("female", "women"), ("male", "men")) for x in (
            F.count_if(gender == sex).alias(name),
            F.coalesce(F.sum(F.when(gender == sex, band.cast("bigint"))), F.lit(0)).alias(f"{name}_bands"))])
    same_job = F.col("job_title").isNotNull() & (F.col("men") > 0) & (F.col("women") > 0)
    job_gap = F.when(same_job, F.col("women") * F.col("men_bands") / F.col("men") - F.col("women_bands"))
    found = jobs.withColumn("job_gap", job_gap).groupBy("department").agg(
        *[F.sum(c).alias(c) for c in ("women", "men", "women_bands", "men_bands", "job_gap")],
        F.coalesce(F.sum(F.when(same_job, F.col("women"))), F.lit(0)).alias("compared_women"))
    return found.filter("women > 0 and men > 0").select(
        "department", "women", "men",
        (F.col("men_bands") / F.col("men") - F.col("women_bands") / F.col("women")).alias("raw_gap"),
        "compared_women", ratio(F.col("job_gap"), F.col("compared_women")).alias("adjusted_gap"))
