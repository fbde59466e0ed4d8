"""stratus: weather observation pipelines on Apache Spark.

Polls a table of location keys, keeps the raw JSON responses, flattens them
into validated typed rows with lineage, and computes hourly and rolling
three-day means, in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
