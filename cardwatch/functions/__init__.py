"""Column expressions: lenient casts, text parsing, calendar parts, distances and keys.

Every function here returns a `pyspark.sql.Column` built from built-in Spark
expressions, so it runs inside whole-stage code generation on the executors.
"""
