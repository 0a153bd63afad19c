"""Jobs: each reads the tables of a data folder and returns its result.

Every job takes `(spark, data_dir)`, where `data_dir` holds one Parquet file
per table, plus optional parameters with the documented defaults.
"""
