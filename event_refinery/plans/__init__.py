"""Predefined reports and one-off job runs. Each takes a Spark session and a dataset folder.

The folder is treated as read-only and contains the tables described by
:class:`~event_refinery.sources.dataset.Dataset`. Plans write any output to a new workspace under
``spark.checkpoint.dir``.
"""
