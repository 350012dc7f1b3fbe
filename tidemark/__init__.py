"""Order and payment event analytics on Spark.

Raw topic messages land in an append-only raw table, are parsed and checked
into typed events, and feed revenue, payment and volume aggregates, a full
status history (slowly changing dimension type 2) and metric queries.
"""

__version__ = "0.1.0"
