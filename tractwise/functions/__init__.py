"""Scalar functions, all evaluated inside the JVM.

Each takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` and
``pyspark.sql.functions.expr``. The jobs project hundreds of derived columns, and an expression
string needs one Py4J call per column, whereas building a ``Column`` tree needs dozens.
"""
