"""Whole jobs. Each public job has the form ``job(spark, data_dir) -> DataFrame``,
where ``data_dir`` holds the source tables as ``<name>.parquet``."""
