"""Explicit schemas of the tables the jobs read.

Ids are text (UUIDs compared exactly), times are UTC timestamps, and model
weights are maps from cluster id to weight.
"""

from pyspark.sql import types as T

CLUSTER_MAP = T.MapType(T.IntegerType(), T.DoubleType(), True)

HISTORY = T.StructType([
    T.StructField("client", T.StringType(), True),
    T.StructField("service", T.StringType(), True),
    T.StructField("update_type", T.StringType(), True),
    T.StructField("update_time", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

SERVICE = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("code", T.StringType(), True),
])

SERVICE_VECTOR = T.StructType([
    T.StructField("service", T.StringType(), True),
    T.StructField("clusters", CLUSTER_MAP, True),
    T.StructField("update_date", T.TimestampType(), True),
])

CLIENT_VECTOR = T.StructType([
    T.StructField("client", T.StringType(), True),
    T.StructField("clusters", CLUSTER_MAP, True),
    T.StructField("update_date", T.TimestampType(), True),
])

MARKOV = T.StructType([
    T.StructField("cluster", T.IntegerType(), True),
    T.StructField("value", CLUSTER_MAP, True),
    T.StructField("update_date", T.TimestampType(), True),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType(), True),
    T.StructField("p1", T.DoubleType(), True),
    T.StructField("p2", T.DoubleType(), True),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

POINTS_CSV = T.StructType([
    T.StructField("P1", T.DoubleType(), True),
    T.StructField("P2", T.DoubleType(), True),
])

BY_NAME = {
    "history": HISTORY,
    "service": SERVICE,
    "service_vector": SERVICE_VECTOR,
    "client_vector": CLIENT_VECTOR,
    "markov": MARKOV,
    "points": POINTS,
    "requests": REQUESTS,
}

PAIR_STATE = T.StructType([
    T.StructField("client", T.StringType(), True),
    T.StructField("service", T.StringType(), True),
    T.StructField("last_start", T.TimestampType(), True),
    T.StructField("last_end", T.TimestampType(), True),
])

# Active clients that two services share; those of a service with itself are all its active clients.
SERVICE_OVERLAPS = T.StructType([
    T.StructField("service", T.StringType(), True),
    T.StructField("other", T.StringType(), True),
    T.StructField("shared", T.LongType(), True),
])

CLEAN_EVENTS = T.StructType([
    T.StructField("client", T.StringType(), True),
    T.StructField("service", T.StringType(), True),
    T.StructField("update_type", T.StringType(), True),
    T.StructField("update_time", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("copies", T.LongType(), True),
])

RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("client", T.StringType(), True),
    T.StructField("response", T.StringType(), True),
])
