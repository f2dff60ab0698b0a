"""Jobs over the stored tables: each takes (spark, folder) and returns its result DataFrame.

`folder` holds one Parquet file per table (`<folder>/<table>.parquet`). Jobs that keep
state or write tables do so below the shared work folder named by `spark.checkpoint.dir`.
"""
