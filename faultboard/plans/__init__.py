"""Batch jobs, grouped by subject area.

Each job takes ``(spark, tables)``, where ``tables`` is the location of the plant tables, and
returns its result as a DataFrame. Jobs that write data also accept ``output``; if it is omitted,
they write to a scratch directory that exists for the lifetime of the Spark application.
"""
