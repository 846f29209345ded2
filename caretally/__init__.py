"""Hospital performance indicators, record reconciliation and exception worklists on Apache Spark.

Every job is a function that takes a Spark session and the directory containing the source tables. Jobs live in
``plans`` (batch), ``streaming`` and ``models``, and are built from ``functions`` (column expressions),
``operators`` (DataFrame transformations), ``sources`` and ``sinks``.
"""

from caretally.settings import Settings

__all__ = ["Settings"]
