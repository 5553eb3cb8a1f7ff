"""Predefined queries over a folder of tables, each a function of ``(spark, folder)``.

They call the operators, jobs and consumers with fixed parameters and name the columns to match the
tables. Intermediate output goes to a temporary folder under ``spark.checkpoint.dir``. Each module
has a companion ``_sql`` module that defines the exact expected results in DuckDB SQL for the tests.
"""
