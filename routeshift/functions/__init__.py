"""Row-level Spark SQL expression builders.

Every function takes column names (or any Spark SQL expression) and returns a Spark SQL expression for use in
``selectExpr``, ``where`` or ``expr``. They use only built-in functions, so they run inside generated JVM code.
"""
