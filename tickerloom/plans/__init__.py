"""Batch jobs.

Every job takes a SparkSession and `data_dir`, the directory of input tables, and returns its result as a DataFrame.
Jobs that write output take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
