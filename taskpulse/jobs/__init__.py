"""Entry points: one function per report or job, each taking (spark, source, ...).

`source` is the folder holding the raw extract, one Parquet dataset per table.
"""
