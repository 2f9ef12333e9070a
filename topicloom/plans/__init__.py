"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` - the folder
holding the feed tables as ``<name>.parquet`` - plus keyword parameters, and
returns a DataFrame."""
