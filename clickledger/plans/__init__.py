"""Predefined queries over a directory of tables, each a function taking ``(spark, data_dir)``.

Most queries have a matching ``*_SQL`` constant with the equivalent DuckDB SQL.
The tests compare their results.
"""
