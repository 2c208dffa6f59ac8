"""Structured Streaming jobs over the event log and the request stream.

Each job reads a folder of Parquet files as a stream, checkpoints its
progress in a folder it is given, and writes every micro-batch to a folder
named by the batch id with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it. Readers fold the batch
folders into the result.
"""
