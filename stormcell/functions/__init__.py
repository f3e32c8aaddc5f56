"""Row-level Spark SQL expression builders.

Each function takes SQL expression strings and returns one, for use in ``selectExpr``,
``where``, ``F.expr`` or a SQL statement. All expressions run in the JVM and are independent of the
session time zone and ANSI mode.
"""
