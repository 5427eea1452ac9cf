"""Batch and streaming Spark jobs for crawled recipe data.

Subpackages: ``functions`` (column-level pieces), ``sources`` (readers,
strict JSON-lines scanning, sinks), ``operators`` (DataFrame transforms and
reports), ``plans`` (named queries and the end-to-end jobs) and ``streaming``
(the jobs run continuously over a landing feed).
"""
