"""Batch queries and jobs.

Each module has two layers: DataFrame transformations, and entry points that take `(spark, data_dir)`, read the Parquet
tables in that directory and apply the transformations. Entry points that write output also take an `output_dir`. A
sibling `*_sql` module provides reference queries in plain DuckDB SQL, which the tests compare results against.
"""
