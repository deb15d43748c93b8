"""Column-level helpers: parsing, time-zone arithmetic, rounding and calendar terms.

All of them return ``pyspark.sql.Column`` expressions built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""
