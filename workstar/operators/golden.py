"""One clean record per employee from all its listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workstar.session import stored

# Columns whose values are a limited vocabulary, written in many ways.
VOCABULARY = ("job_title", "department", "office_location", "gender", "education_level", "preferred_work_mode",
              "ethnicity", "separation_reason")
OTHER = ("hire_date", "salary_band", "birth_date", "remote_eligibility", "separation_date")
COLUMNS = ("employee_id", "name", "job_title", "department", "department_key", "office_location", "hire_date",
           "salary_band", "birth_date", "gender", "education_level", "remote_eligibility", "preferred_work_mode",
           "ethnicity", "separation_date", "separation_reason", "listings")


def clean_text(c: Column) -> Column:
    """White space of any kind trimmed and its inner runs made one space; NULL without a letter or digit."""
    tidy = F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    return F.when(tidy.rlike(r"[\p{L}\p{Nd}]"), tidy)


def same_value(c: Column) -> Column:
    """Equal for texts whose letters and digits agree in order, whatever their case."""
    return F.lower(F.upper(F.regexp_replace(c, r"[^\p{L}\p{Nd}]", "")))


def golden_records(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """The latest filled value of every column per employee, in its commonest spelling.

    Spellings are counted over all listings; of equally common ones the first by code point is shown.
    """
    gender = clean_text(F.col("gender"))
    full = F.when(F.upper(gender) == "F", "Female").when(F.upper(gender) == "M", "Male").otherwise(gender)
    clean = staff.withColumns({c: clean_text(F.col(c)) for c in ("name", *VOCABULARY)} | {"gender": full})

    words = clean.select(F.explode(F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).alias("text"))
                                             for c in VOCABULARY])).alias("w")).select("w.*").filter("text is not null")
    counts = words.groupBy("of", "text").agg(F.count(F.lit(1)).alias("n")).withColumn("value", same_value(F.col("text")))
    shown = stored(counts.groupBy("of", "value").agg(F.min(F.struct(-F.col("n"), F.col("text"))).alias("best"))
                   .select("of", "value", F.col("best.text").alias("text")), "spellings")

    def latest(c: str) -> Column:
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("line_no"))).alias(c)

    merged = clean.filter("employee_id <> 0").groupBy("employee_id").agg(
        *map(latest, ("name", *VOCABULARY, *OTHER)), F.count(F.lit(1)).alias("listings"))
    keys = departments.select(same_value(clean_text(F.col("department"))).alias("_same"), "department_key")
    keys = keys.groupBy("_same").agg(F.min("department_key").alias("department_key"))
    merged = merged.withColumn("_value", same_value(F.col("department"))).join(
        keys, F.col("_value") == F.col("_same"), "left").drop("_value", "_same")
    for c in VOCABULARY:
        spelling = shown.filter(F.col("of") == c).select(F.col("value").alias("_value"), F.col("text").alias("_text"))
        merged = (merged.join(spelling, same_value(F.col(c)) == F.col("_value"), "left")
                  .withColumn(c, F.col("_text")).drop("_value", "_text"))
    return merged.select(*COLUMNS)
