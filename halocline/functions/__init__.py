"""Scalar expression builders that take and return Spark SQL expression strings.

They can be nested and used wherever Spark accepts an expression: ``selectExpr``, ``where``,
``F.expr`` and ``spark.sql``. All use only built-in functions. They return strings rather than ``Column``
objects because jobs apply them to every column of wide tables, and building a ``Column`` tree requires
one JVM call per node.
"""
