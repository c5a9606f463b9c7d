"""Business reports. Each report takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory of Parquet tables or a ``Store``. Unless a report says otherwise, strings
are compared exactly, nulls form their own group, and rows are not deduplicated.
"""
