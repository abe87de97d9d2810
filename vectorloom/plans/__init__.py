"""Jobs over the raw tables of a data folder; each takes ``(spark, data_dir)``."""
