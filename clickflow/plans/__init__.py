"""Complete jobs over stored tables: each takes ``(spark, base_dir)``, where
``base_dir`` holds the Parquet tables, and returns its result DataFrame."""
