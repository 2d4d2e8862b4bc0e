"""Built-in queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that wrap a job write its output to a new temporary directory under `spark.checkpoint.dir`,
which lasts until the application ends. To keep the output, run the job from `termatlas.plans` or
the command line with an explicit output path.

Queries that can be expressed in plain SQL are paired with a constant holding the equivalent DuckDB
SQL, over views named after the input tables. The tests validate each query against its SQL.
"""
