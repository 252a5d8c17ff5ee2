"""The named jobs.

Every job is a function ``job(spark, tables, **params) -> DataFrame`` where
``tables`` is the folder holding the stored Parquet tables.  Jobs are lazy:
they return a DataFrame plan and run nothing until an action.
"""
