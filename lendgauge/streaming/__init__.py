"""Incremental monitoring jobs over file streams.

Each job processes the files added since its last run, stops, and returns its current result; rerun it with the same
output directory to resume. No job uses a watermark, because loans are loaded and outcomes are reported months late
and every row must be included. Results are independent of arrival order and batching.
"""
