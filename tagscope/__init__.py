"""tagscope: tag-based profiling of IP addresses on Spark.

The library turns a table of ``(ipid, tagid, tagweight, dt)`` observations
into per-address tag profiles, scores public addresses against a points
table, mines pairwise association rules between tags (or between any
subject/item pairs), checks data quality, and delivers the results as JSON
documents or bulk search-index actions.  Every step is a DataFrame
transform, so Catalyst plans the whole job and nothing passes through the
Spark driver.
"""

__version__ = "0.1.0"
