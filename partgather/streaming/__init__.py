"""Standing jobs on Structured Streaming.

Per-key state lives in Spark's state store, written to the query's
checkpoint together with the source offsets, so a stopped job resumes
without losing or repeating input. Sinks are parquet folders appended by
the same commit, which makes their output exactly-once.
"""
