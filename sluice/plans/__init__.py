"""Queries over the topic dumps, each a function of ``(spark, base)`` returning a DataFrame.

``base`` is the folder holding the tables ``facility_messages``,
``facility_assessments``, ``consumed_records`` and ``offset_commits``, each
stored as ``<base>/<name>.parquet``.
"""
