"""workstar: an HR star-schema warehouse and workforce analytics built on Spark.

Raw HR extracts (staff, attendance, leave, survey, training, reviews,
reporting lines, access users) are turned into deduplicated dimensions with
reproducible surrogate keys and cleaned fact tables, and workforce metrics,
data-quality reports, reporting hierarchies and role-restricted views are
computed on top.  Everything is a DataFrame / Spark SQL operation so the same
code runs on a laptop and on a cluster.

Layout:
  functions/  column-level rules (date parsing, keys, hours, seeded draws)
  operators/  DataFrame-level building blocks (numbering, lookups, builders,
              metrics, checks, hierarchy, security, models)
  sources/    extract readers, CSV/JDBC connectors, catalog and refresh
  streaming/  Structured Streaming jobs over clock and leave feeds
  plans/      ready-to-run jobs taking (spark, data_dir)
"""

from workstar.config import AS_OF, SEED

__all__ = ["AS_OF", "SEED"]
