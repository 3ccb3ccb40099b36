"""fleetlens: fleet-health analytics on Apache Spark.

Profiling, drift monitoring, feature preparation, model training and
scoring, rule-based service advice and sensor health readings, written as
DataFrame-in, DataFrame-out operators (``fleetlens.operators``), reusable
column expressions (``fleetlens.functions``), readers and writers
(``fleetlens.sources``), whole jobs over named tables (``fleetlens.plans``)
and Structured Streaming jobs (``fleetlens.streaming``).
"""

__version__ = "0.1.0"
