"""Scalar SQL expression builders.

Each takes column names or Spark SQL and returns Spark SQL for use in ``selectExpr``, ``where``,
``expr`` or ``spark.sql``. All expressions run in the JVM and none depends on the session time zone.
"""
