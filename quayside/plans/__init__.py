"""Predefined jobs. Each takes a SparkSession and the source locations, and returns a DataFrame.

``locations`` is a directory containing ``<source>.parquet`` for each source, or a mapping from source
name to location. Jobs that write tables use ``output_dir``, which defaults to a temporary
directory that exists for the lifetime of the application.
"""
