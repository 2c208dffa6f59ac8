"""recoflow: subscription analytics and service recommendation on Spark.

From a log of clients starting and ending services, recoflow derives active
subscriptions, measures how far apart services are by the clients they share,
clusters services (and 2-D points) with an exact distributed DBSCAN, builds
versioned cluster-weight vectors and a Markov transition matrix, and ranks the
nearest services for every client at once. Every job is a function from
DataFrames to DataFrames; the ``plans`` package wires them to Parquet tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
