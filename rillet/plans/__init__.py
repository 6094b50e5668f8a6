"""The named jobs. Each is a function ``(spark, data_dir) -> DataFrame`` that
reads its tables from ``data_dir`` and returns the job's result."""
