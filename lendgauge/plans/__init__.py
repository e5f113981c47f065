"""Batch jobs that write their results.

Each public job takes (spark, data_dir, output_dir), writes named tables to its own subdirectory of `output_dir`,
and returns its main result. A stage's `run` function does the same for existing DataFrames.
"""
