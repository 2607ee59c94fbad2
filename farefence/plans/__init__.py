"""Runnable batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns its result as a
DataFrame. Jobs that publish files also take ``output_dir``, which defaults to a new
directory under the shared working directory.
"""
