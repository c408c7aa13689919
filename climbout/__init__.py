"""Air-traffic recovery analytics on Spark.

Transforms long-format aviation statistics into a validated star schema and compares every period to
a fixed baseline year. Each package under ``climbout.plans`` has a ``jobs`` module whose functions take
``(spark, data_dir)``; its sibling modules implement the same logic as DataFrame transformations.
"""

__version__ = "0.2.0"
