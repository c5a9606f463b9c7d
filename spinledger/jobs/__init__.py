"""Batch jobs that write tables.

Each job takes ``(spark, source, output)``, validates its inputs against the declared schemas, is
safe to rerun after a failure and returns rows read back from its output.
"""
