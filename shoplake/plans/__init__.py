"""Whole jobs and reports.

``layers`` holds the layer jobs, which take explicit input and output
locations.  ``raw_reports``, ``silver_reports``, ``gold_reports``,
``landing_reports`` and ``jobs`` run them over a folder of tables, one
function per report, each taking ``(spark, root)``.
"""
