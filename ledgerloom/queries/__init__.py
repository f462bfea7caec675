"""Job entry points, each taking a SparkSession and a directory of Parquet input tables.

Queries that also write output take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Monetary amounts are summed as decimals and returned as doubles.

`sql/` contains equivalent DuckDB SQL for most of the queries; see `sql_definitions`.
"""
