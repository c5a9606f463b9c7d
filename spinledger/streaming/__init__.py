"""Structured Streaming jobs that incrementally update a result table as files arrive.

Each job takes ``(spark, source, output)``, processes any new files and returns the result table.
When called again with the same ``output``, it resumes from its checkpoint. ``files_per_batch``
limits the size of a micro-batch, and ``every="1 minute"`` sets a processing-time trigger that keeps
the job running instead of returning once it has caught up.

No job sets a watermark: records can arrive months late, and none may be dropped.
"""
