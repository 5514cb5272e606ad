"""Column-level building blocks: text cleaning, money conversion and date keys.

Every function takes and returns a ``pyspark.sql.Column`` built from Spark's
built-in expressions, so it stays inside whole-stage code generation.
"""
