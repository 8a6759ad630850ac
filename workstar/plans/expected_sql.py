"""Expected-result SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the raw extracts registered as views
under their own names, written independently of the Spark code so the two
can be compared row for row in tests.  The shared WITH blocks restate the
warehouse builders (as of 2025-06-30).
"""

# -- warehouse builders as WITH blocks ------------------------------------------

_DIM_EMPLOYEE = """
emp_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY line_no) AS rn
    FROM staff WHERE employee_id IS DISTINCT FROM 0) WHERE rn = 1),
dim_employee AS (
  SELECT CAST(0 AS BIGINT) AS employee_sk, CAST(0 AS BIGINT) AS employee_id, 'Unknown' AS name,
    CAST(NULL AS DATE) AS birth_date, CAST(NULL AS INTEGER) AS age, 'Unknown' AS job_title,
    'Unknown' AS department, 'Unknown' AS office_location, CAST(NULL AS DATE) AS hire_date,
    0 AS salary_band, 'Unknown' AS gender, 'Unknown' AS education_level,
    CAST(NULL AS INTEGER) AS remote_eligibility, 'Unknown' AS preferred_work_mode, 0 AS department_key,
    CAST(NULL AS DECIMAL(5,2)) AS tenure_years, 'Unknown' AS ethnicity,
    CAST(NULL AS DATE) AS separation_date, CAST(NULL AS VARCHAR) AS separation_reason
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT), employee_id, name, birth_date,
    CAST(floor(date_diff('day', birth_date, DATE '2025-06-30') / 365) AS INTEGER),
    job_title, department, office_location, hire_date, salary_band, gender, education_level,
    remote_eligibility, preferred_work_mode, department_key,
    CAST(round_even(date_diff('day', hire_date, DATE '2025-06-30') / 365.25, 2) AS DECIMAL(5,2)),
    ethnicity, separation_date, separation_reason
  FROM emp_first),
employees AS (SELECT * FROM dim_employee WHERE employee_sk <> 0),
emp_keys AS (
  SELECT employee_id, employee_sk,
    CAST(strftime(separation_date, '%Y%m%d') AS INTEGER) AS separation_sk
  FROM employees)"""

_DIM_CALENDAR = """
dim_calendar AS (
  SELECT 0 AS date_sk, CAST(NULL AS DATE) AS date, 0 AS year, 0 AS quarter, 0 AS month, 0 AS day,
    0 AS weekday, 0 AS is_weekend, 0 AS week_of_year, 'UNK' AS month_name, 'UNK' AS dow_name
  UNION ALL
  SELECT DISTINCT CAST(strftime(date, '%Y%m%d') AS INTEGER), date, year, quarter, month, day,
    weekday, is_weekend, coalesce(week_of_year, 0), month_name, dow_name
  FROM calendar_days),
cal_keys AS (SELECT date, date_sk FROM dim_calendar WHERE date_sk <> 0)"""

_FACT_ATTENDANCE = """
att_numbered AS (SELECT *, row_number() OVER (ORDER BY line_no) AS fact_id FROM attendance),
att_flagged AS (
  SELECT a.fact_id, a.line_no, a.employee_id, a.date, a.remote_flag, k.employee_sk, k.separation_sk,
    CASE WHEN a.date IS NULL THEN 0 ELSE c.date_sk END AS date_sk,
    CAST(round_even((epoch_us(a.clock_out_time) - epoch_us(a.clock_in_time)) / 3600000000.0, 1)
         AS DECIMAL(5,2)) AS hours_worked
  FROM att_numbered a
  LEFT JOIN emp_keys k ON a.employee_id = k.employee_id
  LEFT JOIN cal_keys c ON a.date = c.date),
fact_attendance AS (
  SELECT fact_id, employee_sk, date_sk, hours_worked, remote_flag FROM att_flagged
  WHERE NOT coalesce(separation_sk IS NOT NULL AND (date_sk IS NULL OR date_sk > separation_sk), false))"""

# Attendance with each punch once and overnight shifts put right.
_SHIFTS = """
shifts AS (
  SELECT employee_id, date, clock_in_time, remote_flag, line_no,
    CASE WHEN clock_out_time < clock_in_time THEN clock_out_time + INTERVAL 1 DAY ELSE clock_out_time END AS clock_out_time
  FROM (SELECT employee_id, date, clock_in_time, clock_out_time, remote_flag, min(line_no) AS line_no
        FROM attendance GROUP BY ALL))"""

_FACT_SHIFTS = _FACT_ATTENDANCE.replace("FROM attendance", "FROM shifts")

_FACT_REQUEST = """
req_parsed AS (
  SELECT *, CASE
    WHEN regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(request_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN CAST(try_strptime(request_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(request_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN CAST(try_strptime(request_date, '%m/%d/%Y') AS DATE)
  END AS request_day
  FROM leave_requests),
req_keyed AS (
  SELECT q.*, k.employee_sk, k.separation_sk,
    CASE WHEN q.request_day IS NULL THEN 0 ELSE c1.date_sk END AS request_date_sk,
    CASE WHEN q.start_date IS NULL THEN 0 ELSE c2.date_sk END AS start_date_sk,
    CASE WHEN q.end_date IS NULL THEN 0 ELSE c3.date_sk END AS end_date_sk
  FROM req_parsed q
  LEFT JOIN emp_keys k ON q.employee_id = k.employee_id
  LEFT JOIN cal_keys c1 ON q.request_day = c1.date
  LEFT JOIN cal_keys c2 ON q.start_date = c2.date
  LEFT JOIN cal_keys c3 ON q.end_date = c3.date),
req_valid AS (
  SELECT *, row_number() OVER (ORDER BY line_no) AS fact_id FROM req_keyed
  WHERE request_date_sk IS NOT NULL AND request_date_sk <= 20250630),
req_shaped AS (
  SELECT fact_id, line_no, employee_id, employee_sk, separation_sk, request_date_sk, start_date_sk,
    end_date_sk, pto_type,
    CASE WHEN approved = 0 THEN 0 ELSE 1 END AS approved,
    CASE WHEN jury_reason = 'Auto-generated to satisfy constraints' THEN
      CASE pto_type WHEN 'Vacation' THEN 'Personal Time Off' WHEN 'Sick Leave' THEN 'Medical Reason'
                    WHEN 'Jury Duty' THEN 'Court Mandate' ELSE 'General PTO Request' END
      ELSE jury_reason END AS reason,
    CASE WHEN approved = 0 THEN 0 WHEN span IS NULL OR span <= 0 THEN 8 ELSE (span + 1) * 8 END
      AS hours_taken
  FROM (
    SELECT *,
      CASE WHEN lower(pto_type) = 'jury duty' AND contains(lower(reason), 'travel')
           THEN 'Court Mandate' ELSE reason END AS jury_reason,
      CASE WHEN start_date_sk > 0 AND end_date_sk > 0 THEN
        date_diff('day', strptime(CAST(start_date_sk AS VARCHAR), '%Y%m%d'),
                         strptime(CAST(end_date_sk AS VARCHAR), '%Y%m%d')) END AS span
    FROM req_valid)),
fact_request AS (
  SELECT fact_id, employee_sk, request_date_sk, start_date_sk, end_date_sk, pto_type, approved,
    reason, hours_taken
  FROM req_shaped
  WHERE NOT coalesce(separation_sk IS NOT NULL AND request_date_sk > separation_sk, false))"""

_FACT_SURVEY = """
sv_numbered AS (SELECT *, row_number() OVER (ORDER BY line_no) AS fact_id FROM survey_responses),
sv_keyed AS (
  SELECT s.*, k.employee_sk, k.separation_sk,
    CASE WHEN s.survey_date IS NULL THEN 0 ELSE c.date_sk END AS date_sk
  FROM sv_numbered s
  LEFT JOIN emp_keys k ON s.employee_id = k.employee_id
  LEFT JOIN cal_keys c ON s.survey_date = c.date),
fact_survey AS (
  SELECT fact_id, employee_sk, date_sk, satisfaction_score, engagement_index, manager_effectiveness,
    enps, comments
  FROM sv_keyed
  WHERE NOT coalesce(separation_sk IS NOT NULL AND (date_sk IS NULL OR date_sk > separation_sk), false))"""

_DIM_COURSE = """
dim_course AS (
  SELECT 0 AS course_sk, 'UNK' AS course_code, 'Unknown' AS course_name
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER), course_code, course_name
  FROM (SELECT course_code, course_name, min(line_no) AS first_line FROM training_events
        GROUP BY course_code, course_name))"""

_FACT_TRAINING = """
fact_training AS (
  SELECT row_number() OVER (ORDER BY t.line_no) AS fact_id, k.employee_sk, c.course_sk,
    CAST(trunc(t.score) AS INTEGER) AS score
  FROM training_events t
  LEFT JOIN emp_keys k ON t.employee_id = k.employee_id
  LEFT JOIN (SELECT * FROM dim_course WHERE course_sk <> 0) c
    ON t.course_code IS NOT DISTINCT FROM c.course_code
   AND t.course_name IS NOT DISTINCT FROM c.course_name)"""

_EVENTS_ONCE = """
events_once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY line_no) AS rn FROM training_events)
  WHERE rn = 1)"""

_LEAVE_DAYS = """
leave_days AS (
  SELECT fact_id, employee_sk, pto_type,
    CAST(strptime(CAST(start_date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS start_day,
    CAST(strptime(CAST(end_date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS end_day,
    CAST(unnest(generate_series(strptime(CAST(start_date_sk AS VARCHAR), '%Y%m%d'),
                                strptime(CAST(end_date_sk AS VARCHAR), '%Y%m%d'),
                                INTERVAL 1 DAY)) AS DATE) AS leave_date
  FROM fact_request
  WHERE approved = 1 AND start_date_sk > 0 AND end_date_sk > 0 AND start_date_sk <= end_date_sk)"""

_EDGES = """
direct_edges AS (
  SELECT DISTINCT employee_id, manager_id FROM reporting_lines
  WHERE manager_id IS NOT NULL AND manager_id <> employee_id)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks) + "\n"


_EMP = _with(_DIM_EMPLOYEE)
_ATT = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_ATTENDANCE)
_REQ = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_REQUEST)
_SUR = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_SURVEY)

# -- builders ------------------------------------------------------------------

DIM_EMPLOYEE_BUILD = _EMP + "SELECT * FROM dim_employee"

DIM_CALENDAR_BUILD = _with(_DIM_CALENDAR) + "SELECT * FROM dim_calendar"

DIM_DEPARTMENT_BUILD = """
WITH firsts AS (SELECT department, min(department_key) AS department_key FROM departments GROUP BY department)
SELECT 0 AS department_sk, 'Unknown' AS department, 0 AS department_key
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY department_key, department) AS INTEGER), department, department_key
FROM firsts"""

DIM_MANAGER_BUILD = """
SELECT 0 AS manager_sk, CAST(0 AS BIGINT) AS manager_id, 'Unknown' AS manager_name, 'Unknown' AS manager_department
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER), manager_id, manager_name, manager_department
FROM (SELECT *, row_number() OVER (PARTITION BY manager_id ORDER BY line_no) AS rn FROM managers)
WHERE rn = 1"""

DIM_COURSE_BUILD = _with(_DIM_COURSE) + "SELECT * FROM dim_course"

DIM_REQUEST_TYPE_BUILD = """
SELECT 0 AS request_type_sk, 'Unknown' AS pto_type
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER), pto_type
FROM (SELECT pto_type, min(line_no) AS first_line FROM leave_requests WHERE pto_type IS NOT NULL
      GROUP BY pto_type)"""

CALENDAR_GENERATE = """
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS date
  FROM calendar_days)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_sk, date, year(date) AS year,
  quarter(date) AS quarter, month(date) AS month, day(date) AS day, isodow(date) AS weekday,
  CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend, weekofyear(date) AS week_of_year,
  strftime(date, '%b') AS month_name, strftime(date, '%a') AS dow_name
FROM days"""

FACT_ATTENDANCE_BUILD = _ATT + "SELECT * FROM fact_attendance"

FACT_REQUEST_BUILD = _REQ + "SELECT * FROM fact_request"

FACT_SURVEY_BUILD = _SUR + "SELECT * FROM fact_survey"

FACT_TRAINING_BUILD = _with(_DIM_EMPLOYEE, _DIM_COURSE, _FACT_TRAINING) + "SELECT * FROM fact_training"

FACT_PTO_BUILD = _with(_DIM_EMPLOYEE, _DIM_CALENDAR) + """
SELECT row_number() OVER (ORDER BY d.date NULLS FIRST, d.employee_id NULLS FIRST, d.hours NULLS FIRST,
                                   d.pto_type NULLS FIRST) AS fact_id,
  k.employee_sk, CASE WHEN d.date IS NULL THEN 0 ELSE c.date_sk END AS date_sk, d.hours, d.pto_type
FROM daily_leave d
LEFT JOIN emp_keys k ON d.employee_id = k.employee_id
LEFT JOIN cal_keys c ON d.date = c.date"""

FACT_PERFORMANCE_BUILD = _with(_DIM_EMPLOYEE, _DIM_CALENDAR) + """
SELECT row_number() OVER (ORDER BY p.review_date NULLS FIRST, p.employee_id NULLS FIRST,
                                   p.manager_id NULLS FIRST, p.overall_score NULLS FIRST) AS fact_id,
  k.employee_sk, r.employee_sk AS reviewer_sk,
  CASE WHEN p.review_date IS NULL THEN 0 ELSE c.date_sk END AS date_sk, p.overall_score
FROM performance_reviews p
LEFT JOIN emp_keys k ON p.employee_id = k.employee_id
LEFT JOIN emp_keys r ON p.manager_id = r.employee_id
LEFT JOIN cal_keys c ON p.review_date = c.date"""

DIM_EMPLOYEE_SYNTHETIC = _EMP + """,
draws AS (
  SELECT *,
    CAST(('0x' || substr(md5('42:years:' || employee_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u_years,
    CAST(('0x' || substr(md5('42:days:' || employee_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u_days,
    CAST(('0x' || substr(md5('42:left:' || employee_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u_left,
    CAST(('0x' || substr(md5('42:stay:' || employee_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u_stay,
    CAST(('0x' || substr(md5('42:reason:' || employee_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u_reason,
    date_diff('day', hire_date, DATE '2025-06-30') AS d
  FROM employees),
births AS (
  SELECT *, DATE '2025-06-30' - CAST((22 + floor(u_years * 49)) * 365 + floor(u_days * 365) AS INTEGER)
    AS s_birth
  FROM draws),
seps AS (
  SELECT *, CAST(floor(date_diff('day', s_birth, DATE '2025-06-30') / 365) AS INTEGER) AS s_age,
    CASE WHEN u_left < 0.25 AND d > 65 THEN hire_date + CAST(30 + floor(u_stay * (d - 30 + 1)) AS INTEGER)
    END AS s_sep
  FROM births),
aged AS (
  SELECT *, s_age - CAST(floor(date_diff('day', s_sep, DATE '2025-06-30') / 365) AS INTEGER) AS age_at
  FROM seps)
SELECT CAST(0 AS BIGINT) AS employee_sk, CAST(0 AS BIGINT) AS employee_id, CAST(NULL AS DATE) AS birth_date,
  CAST(NULL AS INTEGER) AS age, CAST(NULL AS DATE) AS hire_date, CAST(NULL AS DATE) AS separation_date,
  CAST(NULL AS VARCHAR) AS separation_reason
UNION ALL
SELECT employee_sk, employee_id, s_birth, s_age, hire_date, s_sep,
  CASE WHEN s_sep IS NULL THEN NULL
       WHEN age_at >= 65 THEN CASE WHEN u_reason < 0.10 THEN 'New Opportunity' WHEN u_reason < 0.15
         THEN 'Work Environment' WHEN u_reason < 0.20 THEN 'Changing Careers' ELSE 'Retired' END
       WHEN age_at >= 60 THEN CASE WHEN u_reason < 0.30 THEN 'New Opportunity' WHEN u_reason < 0.45
         THEN 'Work Environment' WHEN u_reason < 0.60 THEN 'Changing Careers' ELSE 'Retired' END
       ELSE CASE WHEN u_reason < 1.0 / 3 THEN 'New Opportunity' WHEN u_reason < 2.0 / 3
         THEN 'Work Environment' ELSE 'Changing Careers' END END
FROM aged"""

# -- workforce metrics ------------------------------------------------------------

_ACTIVE = ("hire_date <= DATE '2025-06-30' AND (separation_date IS NULL "
           "OR separation_date >= DATE '2025-06-30')")

ATTRITION_METRICS = _EMP + """
SELECT department, count(*) AS hired,
  count(*) FILTER (WHERE separation_date IS NULL OR separation_date >= DATE '2025-06-30') AS active,
  count(*) FILTER (WHERE separation_date < DATE '2025-06-30') AS leavers,
  (count(*) FILTER (WHERE separation_date < DATE '2025-06-30')) / count(*) AS attrition_rate,
  1 - (count(*) FILTER (WHERE separation_date < DATE '2025-06-30')) / count(*) AS retention_rate,
  count(*) FILTER (WHERE separation_date < DATE '2025-06-30' AND separation_reason = 'New Opportunity')
    AS leavers_new_opportunity,
  count(*) FILTER (WHERE separation_date < DATE '2025-06-30' AND separation_reason = 'Work Environment')
    AS leavers_work_environment,
  count(*) FILTER (WHERE separation_date < DATE '2025-06-30' AND separation_reason = 'Changing Careers')
    AS leavers_changing_careers,
  count(*) FILTER (WHERE separation_date < DATE '2025-06-30' AND separation_reason = 'Retired')
    AS leavers_retired,
  count(*) FILTER (WHERE separation_date < DATE '2025-06-30' AND (separation_reason IS NULL OR
    separation_reason NOT IN ('New Opportunity', 'Work Environment', 'Changing Careers', 'Retired')))
    AS leavers_other
FROM employees WHERE hire_date <= DATE '2025-06-30'
GROUP BY department"""

COMPENSATION_METRICS = _EMP + f"""
SELECT department, salary_band, count(*) AS headcount,
  count(*) / sum(count(*)) OVER (PARTITION BY department) AS share,
  avg(CAST(tenure_years AS DOUBLE)) AS avg_tenure_years
FROM employees WHERE {_ACTIVE}
GROUP BY department, salary_band"""

DIVERSITY_METRICS = _EMP + f"""
SELECT attribute, department, value, count(*) AS headcount,
  count(*) / sum(count(*)) OVER (PARTITION BY attribute, department) AS share,
  avg(salary_band) AS avg_salary_band
FROM (SELECT 'gender' AS attribute, department, gender AS value, salary_band FROM employees WHERE {_ACTIVE}
      UNION ALL
      SELECT 'ethnicity', department, ethnicity, salary_band FROM employees WHERE {_ACTIVE})
GROUP BY attribute, department, value"""

ATTENDANCE_METRICS = _ATT + """
SELECT e.department, c.year * 100 + c.month AS year_month, count(*) AS records,
  count(DISTINCT f.employee_sk) AS employees,
  CAST(sum(f.hours_worked) AS DECIMAL(15,2)) AS total_hours, avg(CAST(f.hours_worked AS DOUBLE)) AS avg_hours,
  (count(*) FILTER (WHERE f.remote_flag = '1')) / nullif(count(f.remote_flag), 0) AS remote_share
FROM fact_attendance f
LEFT JOIN dim_employee e ON f.employee_sk = e.employee_sk
LEFT JOIN dim_calendar c ON f.date_sk = c.date_sk
GROUP BY e.department, c.year * 100 + c.month"""

PTO_METRICS = _REQ + """
SELECT f.pto_type, c.year * 100 + c.month AS year_month, count(*) AS requests,
  count(*) FILTER (WHERE f.approved = 1) AS approved_requests,
  (count(*) FILTER (WHERE f.approved = 1)) / count(*) AS approval_rate,
  CAST(sum(f.hours_taken) AS BIGINT) AS hours_taken
FROM fact_request f LEFT JOIN dim_calendar c ON f.request_date_sk = c.date_sk
GROUP BY f.pto_type, c.year * 100 + c.month"""

ATTENDANCE_DRILLDOWN = _ATT + """
SELECT CASE grouping(c.year, c.quarter, c.month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
  c.year, c.quarter, c.month, count(*) AS records, CAST(sum(f.hours_worked) AS DECIMAL(15,2)) AS total_hours
FROM fact_attendance f LEFT JOIN dim_calendar c ON f.date_sk = c.date_sk
GROUP BY ROLLUP (c.year, c.quarter, c.month)"""

MONTHLY_HEADCOUNT = _EMP + """,
month_ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m))
SELECT e.department, m.month_end, count(*) AS headcount
FROM month_ends m JOIN employees e
  ON e.hire_date <= m.month_end AND (e.separation_date IS NULL OR e.separation_date >= m.month_end)
GROUP BY e.department, m.month_end"""

HIRE_LEAVE_FLOWS = _EMP + """,
moves AS (
  SELECT department, year(hire_date) * 100 + month(hire_date) AS year_month, 1 AS h, 0 AS l FROM employees
  UNION ALL
  SELECT department, year(separation_date) * 100 + month(separation_date), 0, 1 FROM employees)
SELECT department, year_month, CAST(sum(h) AS BIGINT) AS hires, CAST(sum(l) AS BIGINT) AS leavers,
  CAST(sum(h) - sum(l) AS BIGINT) AS net
FROM moves WHERE year_month BETWEEN 202301 AND 202512
GROUP BY department, year_month"""

TENURE_BAND_DISTRIBUTION = _EMP + f"""
SELECT tenure_band, count(*) AS headcount, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CASE WHEN tenure_years IS NULL THEN 'unknown' WHEN tenure_years < 1 THEN '<1'
                  WHEN tenure_years < 2 THEN '1-2' WHEN tenure_years < 5 THEN '2-5'
                  WHEN tenure_years < 10 THEN '5-10' ELSE '10+' END AS tenure_band
      FROM employees WHERE {_ACTIVE})
GROUP BY tenure_band"""

AGE_BAND_DISTRIBUTION = _EMP + f"""
SELECT department, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
  WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
  count(*) AS headcount
FROM employees WHERE {_ACTIVE}
GROUP BY ALL"""

LEAVER_REASON_BY_AGE_BAND = _EMP + """
SELECT age_band, separation_reason, count(*) AS leavers,
  count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS share
FROM (SELECT separation_reason,
        CASE WHEN age IS NULL THEN 'unknown'
             WHEN age - floor(date_diff('day', separation_date, DATE '2025-06-30') / 365) < 60 THEN '<60'
             WHEN age - floor(date_diff('day', separation_date, DATE '2025-06-30') / 365) < 65 THEN '60-64'
             ELSE '65+' END AS age_band
      FROM employees WHERE separation_date < DATE '2025-06-30')
GROUP BY age_band, separation_reason"""

COHORT_RETENTION = _EMP + """
SELECT year(hire_date) AS cohort_year, n AS years_after, count(*) AS eligible,
  count(*) FILTER (WHERE separation_date IS NULL OR separation_date >= hire_date + n * 365) AS retained,
  (count(*) FILTER (WHERE separation_date IS NULL OR separation_date >= hire_date + n * 365)) / count(*)
    AS retention_rate
FROM employees, (SELECT unnest([1, 2, 3]) AS n)
WHERE hire_date IS NOT NULL AND hire_date + n * 365 <= DATE '2025-06-30'
GROUP BY year(hire_date), n"""

ATTENDANCE_MONTH_PIVOT = _ATT + """
SELECT f.employee_sk, """ + ", ".join(
    f"CAST(sum(f.hours_worked) FILTER (WHERE c.month = {m}) AS DECIMAL(15,2)) AS m{m:02d}" for m in range(1, 13)) + """
FROM fact_attendance f JOIN dim_calendar c ON f.date_sk = c.date_sk
WHERE f.employee_sk IS NOT NULL AND c.year = 2024 AND f.date_sk <> 0
GROUP BY f.employee_sk"""

REMOTE_SHARE_BY_WEEKDAY = _ATT + """
SELECT e.department, c.weekday, count(*) AS records, count(f.remote_flag) AS flagged,
  count(*) FILTER (WHERE f.remote_flag = '1') AS remote,
  (count(*) FILTER (WHERE f.remote_flag = '1')) / nullif(count(f.remote_flag), 0) AS remote_share
FROM fact_attendance f
LEFT JOIN dim_employee e ON f.employee_sk = e.employee_sk
JOIN dim_calendar c ON f.date_sk = c.date_sk
WHERE f.date_sk <> 0
GROUP BY e.department, c.weekday"""

WEEKEND_WORK_REPORT = _ATT + """
SELECT e.department, c.year * 100 + c.month AS year_month, count(*) AS records,
  count(DISTINCT f.employee_sk) AS employees, CAST(sum(f.hours_worked) AS DECIMAL(15,2)) AS total_hours
FROM fact_attendance f
LEFT JOIN dim_employee e ON f.employee_sk = e.employee_sk
JOIN dim_calendar c ON f.date_sk = c.date_sk
WHERE c.is_weekend = 1 AND f.date_sk <> 0
GROUP BY e.department, c.year * 100 + c.month"""

AUDIT_SAMPLE_ATTENDANCE = """
SELECT line_no, employee_id, date, clock_in_time, clock_out_time FROM attendance
WHERE CAST(('0x' || substr(md5('42:audit:' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01"""

LEAVE_USAGE_PER_EMPLOYEE_YEAR = _REQ + """,
per_type AS (
  SELECT f.employee_sk, c.year, f.pto_type, count(*) AS n, count(*) FILTER (WHERE f.approved = 1) AS a,
    sum(f.hours_taken) AS h
  FROM fact_request f LEFT JOIN dim_calendar c ON f.request_date_sk = c.date_sk
  WHERE f.employee_sk IS NOT NULL
  GROUP BY ALL)
SELECT employee_sk, year, CAST(sum(n) AS BIGINT) AS requests, CAST(sum(a) AS BIGINT) AS approved_requests,
  CAST(sum(h) AS BIGINT) AS hours_taken,
  coalesce(map_from_entries(list(struct_pack(k := pto_type, v := CAST(h AS BIGINT)))
           FILTER (WHERE pto_type IS NOT NULL)), MAP {}) AS by_type
FROM per_type GROUP BY employee_sk, year"""

TOP_ABSENTEES_BY_DEPARTMENT = _REQ + """,
per_emp AS (
  SELECT employee_sk, CAST(sum(hours_taken) AS BIGINT) AS hours_taken FROM fact_request
  WHERE employee_sk IS NOT NULL AND request_date_sk BETWEEN 20240101 AND 20241231
  GROUP BY employee_sk),
ranked AS (
  SELECT e.department, p.employee_sk, p.hours_taken,
    row_number() OVER (PARTITION BY e.department ORDER BY p.hours_taken DESC, p.employee_sk) AS rank
  FROM per_emp p LEFT JOIN dim_employee e ON p.employee_sk = e.employee_sk)
SELECT department, CAST(rank AS INTEGER) AS rank, employee_sk, hours_taken FROM ranked WHERE rank <= 5"""

APPROVAL_RATE_BY_MANAGER = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_REQUEST, _EDGES) + """
SELECT d.manager_id, count(*) AS requests, count(*) FILTER (WHERE f.approved = 1) AS approved_requests,
  (count(*) FILTER (WHERE f.approved = 1)) / count(*) AS approval_rate,
  CAST(sum(f.hours_taken) AS BIGINT) AS hours_taken
FROM fact_request f JOIN employees e ON f.employee_sk = e.employee_sk
JOIN direct_edges d ON d.employee_id = e.employee_id
GROUP BY d.manager_id"""

SURVEY_ENGAGEMENT_BY_DEPARTMENT = _SUR + """
SELECT e.department, c.year, c.quarter, count(*) AS responses, count(DISTINCT f.employee_sk) AS respondents,
  avg(f.satisfaction_score) AS avg_satisfaction, avg(f.engagement_index) AS avg_engagement,
  avg(f.manager_effectiveness) AS avg_manager_effectiveness, avg(f.enps) AS avg_enps
FROM fact_survey f
LEFT JOIN dim_employee e ON f.employee_sk = e.employee_sk
LEFT JOIN dim_calendar c ON f.date_sk = c.date_sk
GROUP BY e.department, c.year, c.quarter"""

SURVEY_RESPONSE_RATE = _SUR + """,
pop AS (
  SELECT e.employee_sk, e.department, y.year FROM employees e, (SELECT unnest([2023, 2024, 2025]) AS year) y
  WHERE e.hire_date <= make_date(y.year, 12, 31)
    AND (e.separation_date IS NULL OR e.separation_date >= make_date(y.year, 1, 1))),
answered AS (
  SELECT DISTINCT employee_sk, date_sk // 10000 AS year FROM fact_survey
  WHERE employee_sk IS NOT NULL AND date_sk > 0)
SELECT p.department, p.year, count(*) AS population, count(a.employee_sk) AS respondents,
  count(a.employee_sk) / count(*) AS response_rate
FROM pop p LEFT JOIN answered a ON p.employee_sk = a.employee_sk AND p.year = a.year
GROUP BY p.department, p.year"""

SURVEY_COMMENT_FREQUENCY = """
SELECT comment, count(*) AS responses, count(DISTINCT employee_id) AS respondents,
  min(line_no) AS first_line_no
FROM (SELECT lower(trim(regexp_replace(comments, '\\s+', ' ', 'g'))) AS comment, employee_id, line_no
      FROM survey_responses)
WHERE comment IS NOT NULL AND comment <> ''
GROUP BY comment"""

MANAGER_TEAM_ENGAGEMENT = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_SURVEY, _EDGES) + """
SELECT d.manager_id, count(*) AS responses, count(DISTINCT e.employee_id) AS respondents,
  avg(f.satisfaction_score) AS avg_satisfaction, avg(f.engagement_index) AS avg_engagement,
  avg(f.manager_effectiveness) AS avg_manager_effectiveness, avg(f.enps) AS avg_enps
FROM fact_survey f JOIN employees e ON f.employee_sk = e.employee_sk
JOIN direct_edges d ON d.employee_id = e.employee_id
GROUP BY d.manager_id"""

TRAINING_COURSE_OUTCOMES = _with(_EVENTS_ONCE) + """
SELECT course_code, course_name, count(*) AS events, count(DISTINCT employee_id) AS employees,
  count(*) FILTER (WHERE lower(status) = 'completed') AS completed,
  count(*) FILTER (WHERE lower(status) = 'in progress') AS in_progress,
  count(*) FILTER (WHERE lower(status) = 'failed') AS failed,
  count(*) FILTER (WHERE lower(status) = 'withdrawn') AS withdrawn,
  (count(*) FILTER (WHERE lower(status) = 'completed')) / count(*) AS completion_rate,
  avg(CAST(score AS DOUBLE)) FILTER (WHERE lower(status) = 'completed') AS avg_score
FROM events_once GROUP BY course_code, course_name"""

TRAINING_HOURS_BY_DEPARTMENT = _with(_DIM_EMPLOYEE, _EVENTS_ONCE) + """
SELECT e.department, year(t.completion_date) AS year, count(*) AS completed_events,
  count(DISTINCT t.employee_id) AS employees, CAST(sum(t.hours) AS DECIMAL(14,1)) AS hours
FROM events_once t LEFT JOIN employees e ON t.employee_id = e.employee_id
WHERE lower(t.status) = 'completed'
GROUP BY e.department, year(t.completion_date)"""

TRAINING_LEADERBOARD = _with(_DIM_EMPLOYEE, _EVENTS_ONCE) + """,
per_emp AS (
  SELECT employee_id, CAST(coalesce(sum(hours), 0) AS DECIMAL(14,1)) AS hours FROM events_once
  WHERE lower(status) = 'completed' AND employee_id IS NOT NULL GROUP BY employee_id),
ranked AS (
  SELECT e.department, p.employee_id, p.hours,
    row_number() OVER (PARTITION BY e.department ORDER BY p.hours DESC, p.employee_id) AS rank
  FROM per_emp p LEFT JOIN employees e ON p.employee_id = e.employee_id)
SELECT department, CAST(rank AS INTEGER) AS rank, employee_id, hours FROM ranked WHERE rank <= 3"""

PERFORMANCE_BY_MANAGER = _EMP + """,
mgr AS (
  SELECT manager_id, manager_name FROM (
    SELECT *, row_number() OVER (PARTITION BY manager_id ORDER BY line_no) AS rn FROM managers) WHERE rn = 1),
reviews AS (SELECT DISTINCT * FROM performance_reviews WHERE manager_id IS NOT NULL)
SELECT r.manager_id, coalesce(any_value(m.manager_name), any_value(e.name)) AS manager_name,
  count(*) AS reviews, count(DISTINCT r.employee_id) AS employees, avg(r.overall_score) AS avg_score,
  min(r.overall_score) AS min_score, max(r.overall_score) AS max_score
FROM reviews r LEFT JOIN mgr m ON r.manager_id = m.manager_id
LEFT JOIN employees e ON r.manager_id = e.employee_id
GROUP BY r.manager_id"""

EMPLOYEE_PROFILE_360 = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_ATTENDANCE, _FACT_REQUEST, _FACT_SURVEY) + """,
a AS (SELECT employee_sk, count(*) AS n, CAST(sum(hours_worked) AS DECIMAL(15,2)) AS h FROM fact_attendance GROUP BY 1),
l AS (SELECT employee_sk, CAST(sum(hours_taken) AS BIGINT) AS h FROM fact_request GROUP BY 1),
s AS (SELECT employee_sk, count(*) AS n, avg(satisfaction_score) AS sat FROM fact_survey GROUP BY 1),
t AS (SELECT employee_id, count(DISTINCT event_id) AS n FROM training_events
      WHERE lower(status) = 'completed' GROUP BY 1),
r AS (SELECT employee_id, avg(overall_score) AS sc FROM (SELECT DISTINCT * FROM performance_reviews) GROUP BY 1)
SELECT e.employee_sk, e.employee_id, e.department, coalesce(a.n, 0) AS attendance_records,
  a.h AS hours_worked, l.h AS leave_hours, coalesce(s.n, 0) AS survey_responses, s.sat AS avg_satisfaction,
  coalesce(t.n, 0) AS completed_trainings, r.sc AS avg_review_score
FROM employees e
LEFT JOIN a ON e.employee_sk = a.employee_sk LEFT JOIN l ON e.employee_sk = l.employee_sk
LEFT JOIN s ON e.employee_sk = s.employee_sk LEFT JOIN t ON e.employee_id = t.employee_id
LEFT JOIN r ON e.employee_id = r.employee_id"""

DEPARTMENT_SCORECARD = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_ATTENDANCE, _FACT_REQUEST, _FACT_SURVEY) + """,
base AS (
  SELECT department,
    count(*) FILTER (WHERE separation_date IS NULL OR separation_date >= DATE '2025-06-30') AS active,
    (count(*) FILTER (WHERE separation_date < DATE '2025-06-30')) / count(*) AS attrition_rate
  FROM employees WHERE hire_date <= DATE '2025-06-30' GROUP BY department),
a AS (SELECT e.department, sum(f.hours_worked) AS v FROM fact_attendance f JOIN employees e USING (employee_sk)
      WHERE f.date_sk BETWEEN 20240101 AND 20241231 GROUP BY e.department),
l AS (SELECT e.department, sum(f.hours_taken) AS v FROM fact_request f JOIN employees e USING (employee_sk)
      WHERE f.request_date_sk BETWEEN 20240101 AND 20241231 GROUP BY e.department),
s AS (SELECT e.department, avg(f.satisfaction_score) AS v FROM fact_survey f JOIN employees e USING (employee_sk)
      WHERE f.date_sk BETWEEN 20240101 AND 20241231 GROUP BY e.department),
t AS (SELECT e.department, count(DISTINCT t.event_id) AS v FROM training_events t
      JOIN employees e ON t.employee_id = e.employee_id
      WHERE lower(t.status) = 'completed' AND year(t.completion_date) = 2024 GROUP BY e.department)
SELECT b.department, b.active, b.attrition_rate,
  CAST(coalesce(a.v, 0) AS DECIMAL(15,2)) AS hours_2024, CAST(coalesce(l.v, 0) AS BIGINT) AS leave_hours_2024,
  s.v AS avg_satisfaction_2024, coalesce(t.v, 0) AS completed_trainings_2024
FROM base b
LEFT JOIN a ON b.department IS NOT DISTINCT FROM a.department
LEFT JOIN l ON b.department IS NOT DISTINCT FROM l.department
LEFT JOIN s ON b.department IS NOT DISTINCT FROM s.department
LEFT JOIN t ON b.department IS NOT DISTINCT FROM t.department
WHERE b.active > 0"""

# -- leave calendar -----------------------------------------------------------------

_LEAVE = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_REQUEST, _LEAVE_DAYS)

LEAVE_DAY_EXPANSION = _LEAVE + "SELECT fact_id, employee_sk, leave_date, pto_type FROM leave_days"

LEAVE_OVERLAP_DETECTION = _LEAVE + """,
intervals AS (SELECT DISTINCT fact_id, employee_sk, start_day, end_day FROM leave_days
              WHERE employee_sk IS NOT NULL)
SELECT a.fact_id AS fact_id_a, b.fact_id AS fact_id_b, a.employee_sk,
  CAST(date_diff('day', greatest(a.start_day, b.start_day), least(a.end_day, b.end_day)) + 1 AS INTEGER)
    AS overlap_days,
  greatest(a.start_day, b.start_day) AS first_shared_day
FROM intervals a JOIN intervals b ON a.employee_sk = b.employee_sk AND a.fact_id < b.fact_id
WHERE a.start_day <= b.end_day AND b.start_day <= a.end_day"""

ATTENDANCE_LEAVE_CONFLICTS = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_ATTENDANCE, _FACT_REQUEST,
                                   _LEAVE_DAYS) + """
SELECT f.fact_id AS attendance_fact_id, d.fact_id AS request_fact_id, f.employee_sk, c.date, f.hours_worked,
  d.pto_type
FROM fact_attendance f JOIN dim_calendar c ON f.date_sk = c.date_sk AND f.date_sk <> 0
JOIN leave_days d ON d.employee_sk = f.employee_sk AND d.leave_date = c.date"""

CONCURRENT_ABSENCE_PEAK = _LEAVE + """,
daily AS (
  SELECT e.department, d.leave_date, count(DISTINCT d.employee_sk) AS absent
  FROM leave_days d LEFT JOIN dim_employee e ON d.employee_sk = e.employee_sk
  WHERE d.employee_sk IS NOT NULL GROUP BY e.department, d.leave_date),
ranked AS (
  SELECT *, year(leave_date) * 100 + month(leave_date) AS year_month,
    row_number() OVER (PARTITION BY department, year(leave_date) * 100 + month(leave_date)
                       ORDER BY absent DESC, leave_date) AS rn
  FROM daily)
SELECT department, year_month, absent AS peak_absent, leave_date AS peak_date FROM ranked WHERE rn = 1"""

# -- data quality ------------------------------------------------------------------------

DEPARTMENT_CONFORMANCE_CHECK = _EMP + """,
dep AS (SELECT department, min(department_key) AS department_key FROM departments GROUP BY department)
SELECT e.employee_sk, e.employee_id, e.department, e.department_key,
  CASE WHEN NOT EXISTS (SELECT 1 FROM dep WHERE dep.department_key = e.department_key) THEN 'unknown_key'
       ELSE 'name_mismatch' END AS issue
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM dep WHERE dep.department_key = e.department_key
                  AND dep.department = e.department)"""

REPORTING_LINE_CONFLICTS = """
SELECT employee_id, list_sort(list(DISTINCT manager_id) FILTER (WHERE manager_id IS NOT NULL)) AS managers,
  bool_or(manager_id IS NULL) AS has_null_manager, count(*) AS edges
FROM reporting_lines GROUP BY employee_id
HAVING count(DISTINCT manager_id) + max(CASE WHEN manager_id IS NULL THEN 1 ELSE 0 END) >= 2"""

SURVEY_SCORE_RANGE_CHECK = """
SELECT line_no, employee_id, column_name, value FROM (
  UNPIVOT (SELECT line_no, employee_id, satisfaction_score, engagement_index, manager_effectiveness, enps
           FROM survey_responses)
  ON satisfaction_score, engagement_index, manager_effectiveness, enps INTO NAME column_name VALUE value)
WHERE (column_name = 'enps' AND (value < -100 OR value > 100))
   OR (column_name <> 'enps' AND (value < 1 OR value > 10))"""

ACTIVE_ROSTER_AS_OF = """
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY line_no) AS rn FROM staff)
  WHERE rn = 1),
mgr AS (SELECT employee_id, min(manager_id) AS manager_id FROM reporting_lines
        WHERE manager_id <> employee_id GROUP BY employee_id)
SELECT f.employee_id, f.name, f.department, m.manager_id,
  CAST(round_even(date_diff('day', f.hire_date, DATE '2024-12-31') / 365.25, 2) AS DECIMAL(5,2)) AS tenure_years
FROM firsts f LEFT JOIN mgr m ON f.employee_id = m.employee_id
WHERE f.hire_date <= DATE '2024-12-31' AND (f.separation_date IS NULL OR f.separation_date >= DATE '2024-12-31')"""

SOURCE_KEY_VIOLATIONS = """
SELECT 'staff' AS table_name, 'employee_id' AS key_column, CAST(employee_id AS VARCHAR) AS key_value,
  count(*) AS occurrences FROM staff GROUP BY employee_id HAVING employee_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'managers', 'manager_id', CAST(manager_id AS VARCHAR), count(*) FROM managers GROUP BY manager_id
  HAVING manager_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'departments', 'department', department, count(*) FROM departments GROUP BY department
  HAVING department IS NULL OR count(*) > 1
UNION ALL
SELECT 'calendar_days', 'date', strftime(date, '%Y-%m-%d'), count(*) FROM calendar_days GROUP BY date
  HAVING date IS NULL OR count(*) > 1
UNION ALL
SELECT 'training_events', 'event_id', event_id, count(*) FROM training_events GROUP BY event_id
  HAVING event_id IS NULL OR count(*) > 1"""

ORPHAN_EMPLOYEE_REFERENCES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS employee_id, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT employee_id FROM staff) GROUP BY {c}"
    for t, c in (("attendance", "employee_id"), ("leave_requests", "employee_id"),
                 ("survey_responses", "employee_id"), ("training_events", "employee_id"),
                 ("performance_reviews", "employee_id"), ("performance_reviews", "manager_id"),
                 ("daily_leave", "employee_id"), ("reporting_lines", "employee_id"),
                 ("reporting_lines", "manager_id")))

REQUEST_DATE_PARSE = _with(_FACT_REQUEST.split("req_keyed AS")[0].rstrip().rstrip(",")) + """
SELECT line_no, request_date, request_day AS parsed_date,
  CASE WHEN request_date IS NULL OR request_date = '' THEN 'missing'
       WHEN request_day IS NOT NULL AND regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
       WHEN request_day IS NOT NULL AND regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'iso_time'
       WHEN request_day IS NOT NULL AND regexp_full_match(request_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'us'
       ELSE 'invalid' END AS format
FROM req_parsed"""

ATTENDANCE_SHIFT_ANOMALIES = """
SELECT line_no, employee_id, date, anomaly FROM (
  SELECT line_no, employee_id, date, 'missing_date' AS anomaly FROM attendance WHERE date IS NULL
  UNION ALL SELECT line_no, employee_id, date, 'missing_clock_in' FROM attendance WHERE clock_in_time IS NULL
  UNION ALL SELECT line_no, employee_id, date, 'missing_clock_out' FROM attendance WHERE clock_out_time IS NULL
  UNION ALL SELECT line_no, employee_id, date, 'out_before_in' FROM attendance WHERE clock_out_time < clock_in_time
  UNION ALL SELECT line_no, employee_id, date, 'date_mismatch' FROM attendance
    WHERE date IS NOT NULL AND clock_in_time IS NOT NULL AND CAST(clock_in_time AS DATE) <> date)"""

DUPLICATE_PUNCH_REPORT = """
SELECT employee_id, date, clock_in_time, clock_out_time, remote_flag, min(line_no) AS first_line_no,
  count(*) AS copies, max(recorded_at) AS last_recorded_at
FROM attendance GROUP BY employee_id, date, clock_in_time, clock_out_time, remote_flag
HAVING count(*) >= 2"""

ATTENDANCE_SEPARATION_QUARANTINE = _ATT + """
SELECT a.line_no, a.employee_id, a.date, e.separation_date,
  CASE WHEN a.date_sk IS NULL THEN 'outside_calendar' ELSE 'after_separation' END AS cause
FROM att_flagged a JOIN employees e ON a.employee_sk = e.employee_sk
WHERE a.separation_sk IS NOT NULL AND (a.date_sk IS NULL OR a.date_sk > a.separation_sk)"""

REQUEST_FILTER_QUARANTINE = _REQ + """
SELECT line_no, employee_id, request_date,
  CASE WHEN request_date_sk IS NULL THEN 'outside_calendar' ELSE 'future' END AS cause
FROM req_keyed WHERE request_date_sk IS NULL OR request_date_sk > 20250630
UNION ALL
SELECT r.line_no, r.employee_id, q.request_date, 'after_separation'
FROM req_shaped r JOIN req_parsed q ON r.line_no = q.line_no
WHERE r.separation_sk IS NOT NULL AND r.request_date_sk > r.separation_sk"""

STAFF_RELISTING_CHANGES = """
WITH listed AS (
  SELECT *, count(*) OVER (PARTITION BY employee_id) AS listings,
    row_number() OVER (PARTITION BY employee_id ORDER BY line_no) AS rn
  FROM staff),
firsts AS (SELECT * FROM listed WHERE rn = 1),
pairs AS (
  SELECT l.employee_id, l.listings, """ + ", ".join(
    f"(l.{c} IS DISTINCT FROM f.{c}) AS c_{c}" for c in (
        "name", "job_title", "department", "office_location", "hire_date", "salary_band", "birth_month",
        "birth_date", "gender", "education_level", "remote_eligibility", "preferred_work_mode",
        "department_key", "tenure_years", "ethnicity", "separation_date", "separation_reason")) + """
  FROM listed l JOIN firsts f ON l.employee_id = f.employee_id
  WHERE l.listings >= 2 AND l.rn > 1)
SELECT employee_id, replace(column_name, 'c_', '') AS column_name, max(listings) AS listings,
  count(*) FILTER (WHERE changed) AS changed_listings
FROM (UNPIVOT pairs ON COLUMNS('^c_') INTO NAME column_name VALUE changed)
GROUP BY employee_id, column_name HAVING count(*) FILTER (WHERE changed) > 0"""

# -- security ---------------------------------------------------------------------------

ANALYST_COLUMN_MASKING = _EMP + """
SELECT employee_sk, employee_id, job_title, department, office_location, hire_date, education_level,
  remote_eligibility, preferred_work_mode, department_key, tenure_years, separation_date
FROM dim_employee"""

OWN_ROWS_SECURITY = _ATT + """
SELECT u.principal, f.fact_id
FROM access_users u JOIN employees e ON u.employee_id = e.employee_id
JOIN fact_attendance f ON f.employee_sk = e.employee_sk
WHERE u.is_active = 1"""

DEPARTMENT_ROWS_SECURITY = _EMP + """,
grants AS (SELECT DISTINCT principal, unnest(granted_department_keys) AS k FROM access_users WHERE is_active = 1)
SELECT g.principal, e.employee_sk, e.department_key
FROM grants g JOIN dim_employee e ON e.department_key = g.k"""

# -- hierarchy ---------------------------------------------------------------------------

EMPLOYEE_MANAGER_LOOKUP = _EMP + """,
edges AS (SELECT DISTINCT employee_id, manager_id FROM reporting_lines WHERE manager_id IS NOT NULL)
SELECT e.employee_sk, e.employee_id, d.manager_id, m.employee_sk AS manager_sk, m.name AS manager_name
FROM employees e LEFT JOIN edges d ON e.employee_id = d.employee_id
LEFT JOIN employees m ON d.manager_id = m.employee_id"""

_WALK = """
WITH RECURSIVE walk(employee_id, ancestor_id, depth, path) AS (
  SELECT employee_id, manager_id, 1, [employee_id, manager_id] FROM (
    SELECT DISTINCT employee_id, manager_id FROM reporting_lines WHERE manager_id IS NOT NULL)
  UNION ALL
  SELECT w.employee_id, e.manager_id, w.depth + 1, list_append(w.path, e.manager_id)
  FROM walk w JOIN (SELECT DISTINCT employee_id, manager_id FROM reporting_lines
                    WHERE manager_id IS NOT NULL) e ON e.employee_id = w.ancestor_id
  WHERE w.ancestor_id <> w.employee_id AND NOT list_contains(list_slice(w.path, 2, len(w.path)), e.manager_id)),
pairs AS (SELECT employee_id, ancestor_id, min(depth) AS depth FROM walk GROUP BY employee_id, ancestor_id)
"""

REPORTING_CLOSURE = _WALK + """
SELECT employee_id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM pairs WHERE employee_id <> ancestor_id"""

REPORTING_CYCLES = _WALK + """
SELECT employee_id, CAST(depth AS INTEGER) AS cycle_length FROM pairs WHERE employee_id = ancestor_id"""

ORG_HEADCOUNT_ROLLUP = _WALK + """,
direct AS (SELECT manager_id, count(DISTINCT employee_id) AS direct_reports FROM reporting_lines
           WHERE manager_id IS NOT NULL AND manager_id <> employee_id GROUP BY manager_id),
total AS (SELECT ancestor_id AS manager_id, count(*) AS total_reports FROM pairs
          WHERE employee_id <> ancestor_id GROUP BY ancestor_id)
SELECT d.manager_id, d.direct_reports, coalesce(t.total_reports, 0) AS total_reports
FROM direct d LEFT JOIN total t ON d.manager_id = t.manager_id"""

REPORTING_LEVELS = """
WITH RECURSIVE down(employee_id, level, root_id, path) AS (
  SELECT DISTINCT employee_id, 0, employee_id, [employee_id] FROM reporting_lines WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, d.level + 1, d.root_id, list_append(d.path, e.employee_id)
  FROM down d JOIN (SELECT DISTINCT employee_id, manager_id FROM reporting_lines
                    WHERE manager_id IS NOT NULL) e ON e.manager_id = d.employee_id
  WHERE NOT list_contains(d.path, e.employee_id)),
best AS (SELECT employee_id, min(level) AS level FROM down GROUP BY employee_id),
placed AS (SELECT b.employee_id, b.level, min(d.root_id) AS root_id FROM best b
           JOIN down d ON d.employee_id = b.employee_id AND d.level = b.level GROUP BY b.employee_id, b.level)
SELECT p.employee_id, CAST(x.level AS INTEGER) AS level, x.root_id
FROM (SELECT DISTINCT employee_id FROM reporting_lines) p LEFT JOIN placed x ON p.employee_id = x.employee_id"""

# -- models and streams (batch statements of their results) ------------------------------

ENGAGEMENT_DRIVER_REGRESSION = """
WITH rows AS (
  SELECT CAST(satisfaction_score AS DOUBLE) AS y, CAST(engagement_index AS DOUBLE) AS x1,
    CAST(manager_effectiveness AS DOUBLE) AS x2 FROM survey_responses
  WHERE satisfaction_score IS NOT NULL AND engagement_index IS NOT NULL AND manager_effectiveness IS NOT NULL),
m AS (SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, covar_pop(x1, x1) AS s11,
        covar_pop(x2, x2) AS s22, covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y,
        covar_pop(y, y) AS syy FROM rows),
b AS (SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
        (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM m)
SELECT term, coefficient, 1 - (syy - b1 * s1y - b2 * s2y) / syy AS r2, n AS rows_used FROM (
  SELECT *, 'intercept' AS term, my - b1 * m1 - b2 * m2 AS coefficient FROM b
  UNION ALL SELECT *, 'engagement_index', b1 FROM b
  UNION ALL SELECT *, 'manager_effectiveness', b2 FROM b)"""

ATTENDANCE_STREAM_DAILY_HOURS = """
SELECT date, count(*) AS records, count(DISTINCT employee_id) AS employees,
  CAST(sum(round_even((epoch_us(clock_out_time) - epoch_us(clock_in_time)) / 3600000000.0, 1))
       AS DECIMAL(15,2)) AS total_hours
FROM attendance
WHERE date IS NOT NULL AND recorded_at < CAST(date + 8 AS TIMESTAMP)
GROUP BY date"""

LEAVE_REQUEST_STREAM_VALIDATION = _with(_FACT_REQUEST.split("req_keyed AS")[0].rstrip().rstrip(",")) + """
SELECT line_no, problem FROM (
  SELECT line_no, 'bad_request_date' AS problem FROM req_parsed WHERE request_day IS NULL
  UNION ALL SELECT line_no, 'no_employee' FROM req_parsed WHERE employee_id IS NULL
  UNION ALL SELECT line_no, 'missing_leave_dates' FROM req_parsed WHERE start_date IS NULL OR end_date IS NULL
  UNION ALL SELECT line_no, 'reversed_range' FROM req_parsed WHERE end_date < start_date
  UNION ALL SELECT line_no, 'no_type' FROM req_parsed
    WHERE pto_type IS NULL OR regexp_full_match(pto_type, '\\s*'))"""

WAREHOUSE_CSV_EXPORT = FACT_ATTENDANCE_BUILD
WAREHOUSE_JDBC_LOAD = FACT_TRAINING_BUILD

LOAD_VALIDATION_REPORT = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_ATTENDANCE, _FACT_REQUEST, _FACT_SURVEY,
                               _DIM_COURSE, _FACT_TRAINING) + """,
dim_department AS (SELECT department FROM departments GROUP BY department),
dim_manager AS (SELECT manager_id FROM managers GROUP BY manager_id),
counts AS (
SELECT 'dim_employee' AS table_name, (SELECT count(*) FROM staff) AS rows_in,
  (SELECT count(*) FROM employees) AS rows_loaded, 0 AS null_employee_keys, 0 AS null_date_keys
UNION ALL SELECT 'dim_department', (SELECT count(*) FROM departments), (SELECT count(*) FROM dim_department), 0, 0
UNION ALL SELECT 'dim_manager', (SELECT count(*) FROM managers), (SELECT count(*) FROM dim_manager), 0, 0
UNION ALL SELECT 'dim_calendar', (SELECT count(*) FROM calendar_days),
  (SELECT count(*) FROM dim_calendar WHERE date_sk <> 0), 0, 0
UNION ALL SELECT 'dim_course', (SELECT count(*) FROM training_events),
  (SELECT count(*) FROM dim_course WHERE course_sk <> 0), 0, 0
UNION ALL SELECT 'fact_attendance', (SELECT count(*) FROM attendance), (SELECT count(*) FROM fact_attendance),
  (SELECT count(*) FROM fact_attendance WHERE employee_sk IS NULL),
  (SELECT count(*) FROM fact_attendance WHERE date_sk IS NULL)
UNION ALL SELECT 'fact_request', (SELECT count(*) FROM leave_requests), (SELECT count(*) FROM fact_request),
  (SELECT count(*) FROM fact_request WHERE employee_sk IS NULL),
  (SELECT count(*) FROM fact_request WHERE request_date_sk IS NULL OR start_date_sk IS NULL OR end_date_sk IS NULL)
UNION ALL SELECT 'fact_survey', (SELECT count(*) FROM survey_responses), (SELECT count(*) FROM fact_survey),
  (SELECT count(*) FROM fact_survey WHERE employee_sk IS NULL),
  (SELECT count(*) FROM fact_survey WHERE date_sk IS NULL)
UNION ALL SELECT 'fact_training', (SELECT count(*) FROM training_events), (SELECT count(*) FROM fact_training),
  (SELECT count(*) FROM fact_training WHERE employee_sk IS NULL), 0)
SELECT table_name, rows_in, rows_loaded, rows_in - rows_loaded AS rows_removed, null_employee_keys,
  null_date_keys FROM counts"""

ABSENCE_RATE_BY_DEPARTMENT = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _SHIFTS, _FACT_SHIFTS, _FACT_REQUEST, _LEAVE_DAYS) + """,
w AS (SELECT e.department, year(c.date) * 100 + month(c.date) AS year_month, sum(f.hours_worked) AS w
      FROM fact_attendance f JOIN dim_calendar c ON f.date_sk = c.date_sk
      LEFT JOIN dim_employee e ON f.employee_sk = e.employee_sk
      WHERE f.employee_sk IS NOT NULL AND f.date_sk > 0 GROUP BY ALL),
l AS (SELECT e.department, year(d.leave_date) * 100 + month(d.leave_date) AS year_month, count(*) * 8 AS l
      FROM leave_days d LEFT JOIN dim_employee e ON d.employee_sk = e.employee_sk
      WHERE d.employee_sk IS NOT NULL GROUP BY ALL),
both_sides AS (SELECT department, year_month, w, 0 AS l FROM w UNION ALL
               SELECT department, year_month, NULL, l FROM l)
SELECT department, year_month, CAST(coalesce(sum(w), 0) AS DECIMAL(15,2)) AS worked_hours,
  CAST(sum(l) AS BIGINT) AS leave_hours,
  CASE WHEN coalesce(sum(w), 0) + sum(l) > 0 THEN sum(l) / (coalesce(sum(w), 0) + sum(l)) END AS absence_rate
FROM both_sides GROUP BY department, year_month"""

SICK_LEAVE_BRADFORD_FACTOR = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_REQUEST, _LEAVE_DAYS) + """,
days AS (SELECT DISTINCT employee_sk, leave_date AS d FROM leave_days
         WHERE employee_sk IS NOT NULL AND lower(trim(pto_type)) = 'sick leave'),
firsts AS (SELECT employee_sk, d FROM days x WHERE year(d) = 2024 AND NOT EXISTS (
             SELECT 1 FROM days y WHERE y.employee_sk = x.employee_sk AND y.d = x.d - 1)),
ends AS (SELECT employee_sk, d FROM days x WHERE NOT EXISTS (
           SELECT 1 FROM days y WHERE y.employee_sk = x.employee_sk AND y.d = x.d + 1)),
spells AS (SELECT f.employee_sk, f.d, min(e.d) - f.d + 1 AS n FROM firsts f
           JOIN ends e ON e.employee_sk = f.employee_sk AND e.d >= f.d GROUP BY f.employee_sk, f.d)
SELECT employee_sk, count(*) AS spells, CAST(sum(n) AS BIGINT) AS sick_days, count(*) * count(*) * sum(n) AS bradford_factor
FROM spells GROUP BY employee_sk"""

UNEXPLAINED_ABSENCE_REPORT = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _FACT_ATTENDANCE, _FACT_REQUEST, _LEAVE_DAYS) + """,
expected AS (SELECT DISTINCT e.employee_sk, c.date, c.date_sk FROM employees e JOIN dim_calendar c
             ON c.date_sk <> 0 AND c.is_weekend = 0 AND c.date >= e.hire_date
             AND c.date <= least(coalesce(e.separation_date, DATE '2025-06-30'), DATE '2025-06-30')),
judged AS (SELECT *, EXISTS (SELECT 1 FROM fact_attendance f WHERE f.employee_sk = x.employee_sk AND f.date_sk = x.date_sk) AS att,
             EXISTS (SELECT 1 FROM leave_days l WHERE l.employee_sk = x.employee_sk AND l.leave_date = x.date) AS away
           FROM expected x)
SELECT employee_sk, year(date) * 100 + month(date) AS year_month, count(*) AS expected_days,
  count(*) FILTER (att) AS attended_days, count(*) FILTER (NOT att AND away) AS leave_days,
  count(*) FILTER (NOT att AND NOT away) AS unexplained_days
FROM judged GROUP BY ALL"""

OVERTIME_REPORT = _with(_DIM_EMPLOYEE, _DIM_CALENDAR, _SHIFTS, _FACT_SHIFTS) + """
SELECT e.department, c.year * 100 + c.month AS year_month, count(*) AS long_shifts,
  count(DISTINCT f.employee_sk) AS employees, CAST(sum(f.hours_worked - 10) AS DECIMAL(15,2)) AS overtime_hours
FROM fact_attendance f JOIN dim_calendar c ON f.date_sk = c.date_sk
LEFT JOIN dim_employee e ON f.employee_sk = e.employee_sk
WHERE f.date_sk > 0 AND f.hours_worked > 10
GROUP BY e.department, c.year * 100 + c.month"""

MANAGER_SPAN_OF_CONTROL = """
SELECT manager_id, count(*) AS direct_reports,
  CASE WHEN count(*) < 3 THEN 'below' WHEN count(*) > 10 THEN 'above' ELSE 'within' END AS span_band
FROM (SELECT DISTINCT employee_id, manager_id FROM reporting_lines
      WHERE manager_id IS NOT NULL AND manager_id <> employee_id)
GROUP BY manager_id"""

# -- stays, reviews before surveys, common managers --------------------------------

ATTRITION_SURVIVAL = _EMP.rstrip() + """,
people AS (
  SELECT department, coalesce(separation_date < DATE '2025-06-30', false) AS gone,
         date_diff('day', hire_date, CASE WHEN gone THEN separation_date ELSE DATE '2025-06-30' END) AS stay
  FROM dim_employee WHERE employee_sk <> 0 AND hire_date <= DATE '2025-06-30'
    AND (separation_date IS NULL OR separation_date >= hire_date)),
days AS (SELECT DISTINCT stay AS t FROM people WHERE gone),
company AS (SELECT t, count(*) AS n, count(*) FILTER (gone AND stay = t) AS d FROM days JOIN people ON stay >= t GROUP BY t),
own AS (
  SELECT g.department, c.t, c.n, c.d, count(p.stay) AS n_own, count(p.stay) FILTER (p.gone AND p.stay = c.t) AS d_own
  FROM (SELECT DISTINCT department FROM people) g CROSS JOIN company c
  LEFT JOIN people p ON p.department IS NOT DISTINCT FROM g.department AND p.stay >= c.t GROUP BY ALL),
curve AS (
  SELECT *, product(CASE WHEN n_own = 0 THEN 1 ELSE 1 - d_own / n_own END) OVER (PARTITION BY department ORDER BY t) AS share,
         n_own / n AS p FROM own),
tests AS (
  SELECT department, coalesce(min(share) FILTER (t <= 365), 1) AS stay_1_year, coalesce(min(share) FILTER (t <= 1825), 1) AS stay_5_years,
         min(t) FILTER (share <= 0.5 + 1e-9) AS median_days, sum(d * p) AS e,
         sum(CASE WHEN n = 1 THEN 0 ELSE d * p * (1 - p) * (n - d) / (n - 1) END) AS v
  FROM curve GROUP BY department)
SELECT g.department, g.employees, g.leavers, coalesce(stay_1_year, 1), coalesce(stay_5_years, 1), median_days,
       CASE WHEN v > 1e-9 THEN (g.leavers - e) ** 2 / v END AS chi_square
FROM (SELECT department, count(*) AS employees, count(*) FILTER (gone) AS leavers FROM people GROUP BY department) g
LEFT JOIN tests ON tests.department IS NOT DISTINCT FROM g.department"""

SURVEY_WITH_LAST_REVIEW = """
SELECT s.line_no, s.employee_id, s.survey_date, s.satisfaction_score, r.review_date AS last_review_date,
       r.score AS last_score, CAST(date_diff('day', r.review_date, s.survey_date) AS INTEGER) AS days_since_review
FROM survey_responses s ASOF LEFT JOIN (
  SELECT employee_id, review_date, max(overall_score) AS score FROM performance_reviews
  WHERE overall_score IS NOT NULL AND NOT isnan(overall_score) AND review_date IS NOT NULL GROUP BY 1, 2) r
ON s.employee_id = r.employee_id AND s.survey_date >= r.review_date"""

DEPARTMENT_COMMON_MANAGER = _WALK + """,
listed AS (SELECT employee_id, department FROM staff WHERE employee_id <> 0
           QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY line_no) = 1),
above AS (SELECT employee_id, ancestor_id FROM pairs WHERE employee_id <> ancestor_id),
reports AS (SELECT ancestor_id, count(*) AS reports FROM above GROUP BY ancestor_id),
covers AS (SELECT * FROM above UNION SELECT ancestor_id, ancestor_id FROM reports),
covered AS (SELECT l.department, c.ancestor_id, count(*) AS covered FROM covers c JOIN listed l USING (employee_id) GROUP BY ALL),
best AS (
  SELECT department, ancestor_id, covered, row_number() OVER (PARTITION BY department ORDER BY covered DESC, reports, ancestor_id) AS place
  FROM covered JOIN reports USING (ancestor_id))
SELECT g.department, g.employees, b.ancestor_id AS manager_id, coalesce(b.covered, 0) AS covered
FROM (SELECT department, count(*) AS employees FROM listed GROUP BY department) g
LEFT JOIN best b ON b.department IS NOT DISTINCT FROM g.department AND b.place = 1"""
