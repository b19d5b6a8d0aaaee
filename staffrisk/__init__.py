"""Workforce attrition analytics on Spark.

From raw HR exports (staff master, job assignments, performance reviews, payroll
schedules, timekeeping leave and separations) the library builds a clean
employee-year panel, leakage-safe features, a boosted-tree resignation model with
an F1.5 decision threshold, and the reports HR uses to act on the scores.

Sub-packages:

* ``sources``   - declared schemas, readers and table writers (upserts, CSV lists)
* ``functions`` - column expressions shared by many jobs (code normalisation,
  calendar instants, hashing, F-beta) and distributed ordering helpers
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - whole jobs of the form ``job(spark, data_dir) -> DataFrame``
* ``streaming`` - Structured Streaming ingestion and running totals
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
