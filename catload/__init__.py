"""Load semi-structured product-catalogue records into analytics-ready tables.

See the README for the modules. Everything here builds Spark DataFrame, SQL
and Structured Streaming plans; the caller owns the SparkSession.
"""
