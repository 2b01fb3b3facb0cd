"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries compose sources, operators and jobs with default settings. Those that run a job write its
tables to a new directory under `spark.checkpoint.dir` and read the result from there.

Queries with an exact, deterministic result have a matching `<QUERY>_SQL` constant: a reference
implementation in DuckDB SQL over the same tables. The tests compare the two.
"""
