"""Prepare a text corpus for training language models: score, deduplicate, decontaminate, count and pack it.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow these conventions;
see each operator's docstring for details:

- Null text is treated as an empty string. Rows with a null ``doc_id`` cannot be reported on and are dropped.
- Texts are never truncated. Task memory scales only with the longest text.
- Rows sharing a ``doc_id`` are one document, never duplicates of each other. They should have the same text; if
  they do not, the result for that ID applies to all of them.
- Other columns are ignored regardless of name. Functions that return documents pass them through unchanged.

Operators scan their input more than once, so it should be a materialized table rather than an expensive query.
Spark handles partitioning, shuffles and joins; within a task, NumPy processes text in batches of about 1 MB.
Intermediate tables are written to new directories under ``spark.checkpoint.dir``, so losing an executor only
requires rerunning its tasks.
"""
