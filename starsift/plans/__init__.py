"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A query that runs a job writes the job's output to a scratch directory and returns the job's result.
Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""

# The latest year in the review dataset, held out for model evaluation.
HOLDOUT_YEAR = 2023
