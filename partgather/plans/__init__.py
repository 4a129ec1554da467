"""Named jobs over a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily. Jobs whose
purpose is to keep a table also write it, under the session's checkpoint
folder, and return the table read back.
"""
