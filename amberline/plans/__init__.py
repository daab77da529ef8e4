"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that reads the input tables and returns its result. Jobs
that write output take an ``output_dir``; if it is omitted, they write to a scratch directory that
lasts until the application ends.
"""
