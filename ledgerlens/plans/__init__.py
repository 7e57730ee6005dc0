"""End-to-end jobs and the query catalog: each query takes (spark, data_dir)."""
