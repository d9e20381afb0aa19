"""Composed jobs: each public ``name(spark, data_dir)`` reads its tables and returns a result."""
