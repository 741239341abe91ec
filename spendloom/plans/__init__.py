"""Reports over the landing area, the source records and the published table.

Each report has a DataFrame transformation and a ``(spark, tables_dir)`` entry point that reads its inputs from a
directory of Parquet tables. The matching ``*_sql`` module holds the equivalent DuckDB SQL used by the tests.
"""
