"""starflow: music-service activity analytics on Spark.

Turns a song catalog and activity logs into a star schema (three load
profiles: keyed, warehouse, lake), query-shaped lookup tables, and usage,
catalog-quality and recommendation reports. Every function is a Spark
DataFrame transformation; reading and writing happen at the edges.
"""

__version__ = "0.1.0"
