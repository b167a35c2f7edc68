"""Streaming jobs that process the source tables incrementally as new files arrive.

Each job monitors ``<data_dir>/<table>.parquet``, processes the files added since its last run, and
returns its stored table. Rerun it with the same ``state_dir`` to resume.

Rows can arrive weeks late and duplicates months apart, and all must be processed. No job therefore
sets a watermark, and without one Spark's state store would grow unbounded. State is kept in Parquet
tables instead, and each batch reads only the partitions it can affect.
"""
