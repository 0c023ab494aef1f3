"""Offer and customer analytics on Spark.

Layers raw loyalty-programme data (members, offer events, the offer catalog and
terminal exports) into bronze, silver and gold Parquet tables, and computes
marketing metrics over them with Spark DataFrame expressions.
"""

__version__ = "0.1.0"
