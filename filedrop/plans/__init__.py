"""End-to-end job runs over a directory of tables, each a function of ``(spark, data_dir)``.

A plan reads the tables, restores the file trees it needs into a sandbox, runs the actual job and
reports the resulting state on disk. Each module has a companion ``*_sql`` module that computes the
expected results from the tables alone in DuckDB SQL; the tests compare the two.
"""
