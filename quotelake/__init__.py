"""quotelake: stock-quote data pipelines and market reports on Apache Spark.

Daily bars and intraday ticks are collected from a quote service, carried on
message topics, landed as dated CSV files, loaded into a keyed bar table and
reported on. Every step is a DataFrame function, so the same code serves
batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
