"""Daily sales-line validation on Spark.

Builds the daily sales fact from raw till lines, reconciles it per item with the legacy warehouse, stores item
differences, daily summaries and run status, and reports on them, in batch or as streams. Start with
:mod:`tallyhall.plans.daily` (the range job), :mod:`tallyhall.jobs` (every job with default parameters) or the command
line in :mod:`tallyhall.cli`.
"""
