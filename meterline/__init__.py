"""meterline: trip-record ELT and analytics on Spark.

Monthly trip files are read, conformed and deduplicated, loaded incrementally
(append, insert-only merge, upsert, high-water mark, window replacement), modelled
as a star schema with revenue marts, and checked for quality -- all as DataFrame
and Spark SQL jobs that partition and shuffle the work across a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
