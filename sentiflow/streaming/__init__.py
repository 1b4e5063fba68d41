"""Structured Streaming jobs over the message log and the offset commits.

Every job takes a streaming DataFrame (a file stream of the log here; a Kafka
source in production has the same columns), writes to folders it is given and
checkpoints each query, so a restart resumes without loss or duplicates.
"""
