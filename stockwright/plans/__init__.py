"""Batch planning jobs.

Every job takes a SparkSession and a ``source`` (a directory of Parquet tables or a ``Tables`` object)
and returns a DataFrame. Jobs that write output also take an ``output_dir``. If it is omitted, they
write to a new subdirectory of the session's shared checkpoint directory and log the path.
"""
