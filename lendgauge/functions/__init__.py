"""Spark SQL expression builders.

Each takes and returns SQL strings, so the results are composable, work in `selectExpr`, `where` and `F.expr`,
and run in the JVM.
"""
