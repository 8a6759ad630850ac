"""Declared schemas of the raw extracts and of the warehouse tables.

Raw extracts are read with these schemas (binding columns by name), so a
missing or retyped column fails early instead of surfacing as a wrong join.
Warehouse schemas carry the declared text widths that the load enforces.
"""

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DATE": T.DateType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "ARRAY<INT>": T.ArrayType(T.IntegerType()),
    "DECIMAL(4,1)": T.DecimalType(4, 1), "DECIMAL(5,1)": T.DecimalType(5, 1),
    "DECIMAL(5,2)": T.DecimalType(5, 2),
}


def _schema(spec: str) -> T.StructType:
    """Schema from "name TYPE, ..." text, using the types listed in _TYPES."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "staff": _schema(
        "employee_id BIGINT, name STRING, job_title STRING, department STRING, "
        "office_location STRING, hire_date DATE, salary_band INT, birth_month INT, "
        "birth_date DATE, gender STRING, education_level STRING, remote_eligibility INT, "
        "preferred_work_mode STRING, department_key INT, tenure_years DOUBLE, "
        "ethnicity STRING, separation_date DATE, separation_reason STRING, line_no BIGINT"
    ),
    "departments": _schema("department_key INT, department STRING"),
    "managers": _schema(
        "manager_id BIGINT, manager_name STRING, manager_department STRING, line_no BIGINT"
    ),
    "reporting_lines": _schema("employee_id BIGINT, manager_id BIGINT"),
    "calendar_days": _schema(
        "date DATE, year INT, quarter INT, month INT, day INT, weekday INT, "
        "is_weekend INT, week_of_year INT, month_name STRING, dow_name STRING"
    ),
    "attendance": _schema(
        "employee_id BIGINT, date DATE, clock_in_time TIMESTAMP_NTZ, "
        "clock_out_time TIMESTAMP_NTZ, remote_flag STRING, recorded_at TIMESTAMP_NTZ, "
        "line_no BIGINT"
    ),
    "leave_requests": _schema(
        "employee_id BIGINT, request_date STRING, start_date DATE, end_date DATE, "
        "pto_type STRING, approved INT, reason STRING, line_no BIGINT"
    ),
    "survey_responses": _schema(
        "employee_id BIGINT, survey_date DATE, satisfaction_score INT, "
        "engagement_index INT, manager_effectiveness INT, enps INT, comments STRING, "
        "line_no BIGINT"
    ),
    "training_events": _schema(
        "event_id STRING, employee_id BIGINT, course_code STRING, course_name STRING, "
        "provider STRING, status STRING, hours DECIMAL(4,1), score DECIMAL(5,1), "
        "completion_date DATE, line_no BIGINT"
    ),
    "performance_reviews": _schema(
        "employee_id BIGINT, manager_id BIGINT, review_date DATE, overall_score DOUBLE"
    ),
    "daily_leave": _schema("employee_id BIGINT, date DATE, hours INT, pto_type STRING"),
    "access_users": _schema(
        "principal STRING, employee_id BIGINT, is_active INT, "
        "granted_department_keys ARRAY<INT>"
    ),
}

# Warehouse tables: schema, primary key, and declared text widths.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_employee": _schema(
        "employee_sk BIGINT, employee_id BIGINT, name STRING, birth_date DATE, age INT, "
        "job_title STRING, department STRING, office_location STRING, hire_date DATE, "
        "salary_band INT, gender STRING, education_level STRING, remote_eligibility INT, "
        "preferred_work_mode STRING, department_key INT, tenure_years DECIMAL(5,2), "
        "ethnicity STRING, separation_date DATE, separation_reason STRING"
    ),
    "dim_department": _schema("department_sk INT, department STRING, department_key INT"),
    "dim_manager": _schema(
        "manager_sk INT, manager_id BIGINT, manager_name STRING, manager_department STRING"
    ),
    "dim_calendar": _schema(
        "date_sk INT, date DATE, year INT, quarter INT, month INT, day INT, weekday INT, "
        "is_weekend INT, week_of_year INT, month_name STRING, dow_name STRING"
    ),
    "dim_course": _schema("course_sk INT, course_code STRING, course_name STRING"),
    "fact_attendance": _schema(
        "fact_id BIGINT, employee_sk BIGINT, date_sk INT, hours_worked DECIMAL(5,2), "
        "remote_flag STRING"
    ),
    "fact_request": _schema(
        "fact_id BIGINT, employee_sk BIGINT, request_date_sk INT, start_date_sk INT, "
        "end_date_sk INT, pto_type STRING, approved INT, reason STRING, hours_taken INT"
    ),
    "fact_survey": _schema(
        "fact_id BIGINT, employee_sk BIGINT, date_sk INT, satisfaction_score INT, "
        "engagement_index INT, manager_effectiveness INT, enps INT, comments STRING"
    ),
    "fact_training": _schema("fact_id BIGINT, employee_sk BIGINT, course_sk INT, score INT"),
}

PRIMARY_KEYS: dict[str, str] = {
    "dim_employee": "employee_sk",
    "dim_department": "department_sk",
    "dim_manager": "manager_sk",
    "dim_calendar": "date_sk",
    "dim_course": "course_sk",
    "fact_attendance": "fact_id",
    "fact_request": "fact_id",
    "fact_survey": "fact_id",
    "fact_training": "fact_id",
}

# (fact table, fact column, dimension table, dimension key)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("fact_attendance", "employee_sk", "dim_employee", "employee_sk"),
    ("fact_attendance", "date_sk", "dim_calendar", "date_sk"),
    ("fact_request", "employee_sk", "dim_employee", "employee_sk"),
    ("fact_request", "request_date_sk", "dim_calendar", "date_sk"),
    ("fact_request", "start_date_sk", "dim_calendar", "date_sk"),
    ("fact_request", "end_date_sk", "dim_calendar", "date_sk"),
    ("fact_survey", "employee_sk", "dim_employee", "employee_sk"),
    ("fact_survey", "date_sk", "dim_calendar", "date_sk"),
    ("fact_training", "employee_sk", "dim_employee", "employee_sk"),
    ("fact_training", "course_sk", "dim_course", "course_sk"),
)

# Declared widths (in characters) of the warehouse text columns.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "dim_employee": {
        "name": 100, "job_title": 100, "department": 100, "office_location": 100,
        "gender": 20, "education_level": 50, "preferred_work_mode": 50,
        "ethnicity": 50, "separation_reason": 50,
    },
    "dim_department": {"department": 25},
    "dim_manager": {"manager_name": 100, "manager_department": 50},
    "dim_course": {"course_code": 20, "course_name": 100},
    "fact_attendance": {"remote_flag": 20},
    "fact_request": {"pto_type": 30, "reason": 50},
    "fact_survey": {"comments": 200},
}

DIMENSIONS = ("dim_employee", "dim_department", "dim_manager", "dim_calendar", "dim_course")
FACTS = ("fact_attendance", "fact_request", "fact_survey", "fact_training")
WAREHOUSE_TABLES = DIMENSIONS + FACTS
