"""qualcube: data-quality and KPI analytics on layered (Bronze, Silver, Gold) tables, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``qualcube.operators``), the column
expressions they are made of (``qualcube.functions``), readers and writers (``qualcube.sources``),
the citizen service-request pipeline built from them (``qualcube.plans``) and its streaming
variant (``qualcube.streaming``). Nothing here triggers a Spark action except the sinks and the
explicitly documented size checks on small dimension tables.
"""

__version__ = "0.1.0"
