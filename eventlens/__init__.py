"""eventlens: keyed event analytics on Spark.

Operators are plain functions from DataFrame to DataFrame (``operators``),
built on column helpers (``functions``), fed by sources and sinks
(``sources``), assembled into ready jobs over the event tables (``plans``)
and into streaming forms (``streaming``).
"""

__version__ = "0.1.0"
