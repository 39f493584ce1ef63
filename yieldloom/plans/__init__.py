"""Named queries over the plant's tables.

Every query is a function `(spark, data_dir) -> DataFrame`, where `data_dir` holds one `<table>.parquet` per
table. Queries that write tables use a new directory under `spark.checkpoint.dir`. To set the output
directory, call the underlying job directly.

Each `<topic>_sql` module defines the expected results of the `<topic>` queries as single-node DuckDB SQL.
The tests compare the Spark results against these reference queries.
"""
