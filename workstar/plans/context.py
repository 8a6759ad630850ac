"""Per-run context: raw extracts and the warehouse tables built from them.

Tables are built lazily the first time a job asks for them and shared by the
jobs of one run.  Dimensions are materialised once, as Parquet in a new
folder under the shared checkpoint folder: every fact lookup and report then
scans the small stored dimension (with column pruning and size statistics
for the join planner) instead of re-running its deduplication and key
numbering, and a lost executor re-reads it instead of recomputing it.

Stored dimensions are reused by later jobs of the same Spark application
while their source extract is unchanged (same path, size and modification
time) and the as-of date is the same.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.config import AS_OF, SEED
from workstar.operators import dimensions as dims
from workstar.operators import facts
from workstar.operators.shifts import whole_shifts
from workstar.session import job_folder
from workstar.sources.extracts import extract_path, read_extract

# Stored dimensions of this Python process: (application, table, as-of, source signature) -> folder.
_STORED: dict[tuple, str] = {}


class HRWarehouse:
    """Extracts of one folder and the warehouse tables built from them, as of a date."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=AS_OF, seed: int = SEED,
                 materialize: bool = True, source_format: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.seed = seed
        self.materialize = materialize
        self.source_format = source_format
        self._extracts: dict[str, DataFrame] = {}

    def _signature(self, extract: str) -> tuple:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(extract_path(self.data_dir, extract, self.source_format))
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(path)
        return (str(path), summary.getLength(), summary.getFileCount(),
                fs.getFileStatus(path).getModificationTime())

    def _exists(self, folder: str) -> bool:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(path)

    def _stored(self, build, name: str, extract: str) -> DataFrame:
        if not self.materialize:
            return build()
        key = (self.spark.sparkContext.applicationId, name, str(self.as_of), self._signature(extract))
        path = _STORED.get(key)
        if path is not None and not self._exists(path):
            path = None
        if path is None:
            path = job_folder(self.spark, name)
            build().write.parquet(path)
            _STORED[key] = path
        return self.spark.read.parquet(path)

    def extract(self, name: str) -> DataFrame:
        if name not in self._extracts:
            self._extracts[name] = read_extract(self.spark, self.data_dir, name, self.source_format)
        return self._extracts[name]

    # dimensions
    @cached_property
    def dim_employee(self) -> DataFrame:
        return self._stored(lambda: dims.dim_employee(self.extract("staff"), self.as_of), "dim_employee", "staff")

    @cached_property
    def dim_department(self) -> DataFrame:
        return self._stored(lambda: dims.dim_department(self.extract("departments")), "dim_department", "departments")

    @cached_property
    def dim_manager(self) -> DataFrame:
        return self._stored(lambda: dims.dim_manager(self.extract("managers")), "dim_manager", "managers")

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return self._stored(lambda: dims.dim_calendar(self.extract("calendar_days")), "dim_calendar", "calendar_days")

    @cached_property
    def dim_course(self) -> DataFrame:
        return self._stored(lambda: dims.dim_course(self.extract("training_events")), "dim_course", "training_events")

    # facts
    @cached_property
    def attendance_flagged(self) -> DataFrame:
        return facts.attendance_flagged(self.extract("attendance"), self.dim_employee, self.dim_calendar)

    @cached_property
    def fact_attendance(self) -> DataFrame:
        return facts.fact_attendance(self.extract("attendance"), self.dim_employee, self.dim_calendar)

    @cached_property
    def attendance_hours(self) -> DataFrame:
        return facts.attendance_hours(self.extract("attendance"), self.dim_employee, self.dim_calendar)

    @cached_property
    def shift_hours(self) -> DataFrame:
        """Like ``attendance_hours``, with resent punches once and overnight shifts put right."""
        return facts.attendance_hours(whole_shifts(self.extract("attendance")), self.dim_employee, self.dim_calendar)

    @cached_property
    def request_flagged(self) -> DataFrame:
        return facts.request_flagged(self.extract("leave_requests"), self.dim_employee,
                                     self.dim_calendar, self.as_of)

    @cached_property
    def fact_request(self) -> DataFrame:
        return facts.fact_request(self.extract("leave_requests"), self.dim_employee,
                                  self.dim_calendar, self.as_of)

    @cached_property
    def fact_survey(self) -> DataFrame:
        return facts.fact_survey(self.extract("survey_responses"), self.dim_employee, self.dim_calendar)

    @cached_property
    def fact_training(self) -> DataFrame:
        return facts.fact_training(self.extract("training_events"), self.dim_employee, self.dim_course)

    @cached_property
    def fact_pto(self) -> DataFrame:
        return facts.fact_pto(self.extract("daily_leave"), self.dim_employee, self.dim_calendar)

    @cached_property
    def fact_performance(self) -> DataFrame:
        return facts.fact_performance(self.extract("performance_reviews"), self.dim_employee,
                                      self.dim_calendar)

    def employees(self) -> DataFrame:
        """Real members of the employee dimension (unknown member excluded)."""
        return self.dim_employee.filter(F.col("employee_sk") != 0)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
