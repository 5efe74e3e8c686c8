"""Row-level functions composed from built-in Spark expressions.

Each takes and returns Spark SQL expression strings, for use in `selectExpr`, `where`, `expr` or
`spark.sql`. A feature table with hundreds of columns therefore needs only one JVM call, and rows
never leave the JVM. Values and names from data or user input are escaped with `sql.literal` and
`sql.identifier`.
"""
