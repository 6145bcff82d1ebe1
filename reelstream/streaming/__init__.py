"""Structured Streaming jobs over the activity and prediction topics.

Every job reads a topic from its earliest record, keeps its progress in a
checkpoint folder and writes idempotently (Spark's file sink, or keyed-table
loads labelled by micro-batch id), so a restart neither repeats nor loses
output. ``trigger`` is a keyword dict for ``DataStreamWriter.trigger``, for
example ``{"processingTime": "5 seconds"}`` in production or
``{"availableNow": True}`` for a bounded catch-up run.
"""
