"""Batch jobs, grouped by domain. Each job reads tables, applies operators and returns a DataFrame.

Every job is called as `job(spark, data_dir, lake_dir=None, **options)`; see `Lake` for the two
directories. Jobs that modify tables publish their changes before returning.
"""
