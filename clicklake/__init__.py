"""clicklake: a PySpark clickstream lakehouse.

JSON events arrive on a queue, land in a bronze table partitioned by ingest
hour, are validated, late-filed and deduplicated into silver by event hour,
then joined to user and product dimensions to build the gold fact tables that
back the revenue, funnel, customer, product, channel, device, geography and
session reports.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst can prune columns, push filters into the Parquet scans
and plan partial aggregation.  Only the modules in ``sources`` and ``plans``
touch storage, and the ``streaming`` package holds the Structured Streaming
jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
