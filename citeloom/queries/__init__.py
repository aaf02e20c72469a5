"""Predefined queries that run each job against a folder of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Its input tables are declared in
`citeloom.sources.tables`. Queries that write output use a new scratch folder and return the data
read back from it. Each ``*_SQL`` constant is the DuckDB SQL equivalent of the query below it.
"""
