"""Jobs: each reads the service's tables from a folder and returns (and where the job says so,
writes) its result. Every job takes ``(spark, tables_dir)``."""
