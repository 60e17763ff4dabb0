"""taskpulse: task-tracking analytics on Spark.

Audits a raw task-tracking extract, builds a one-row-per-task analytical dataset with
a recalculated overdue label, reports completion and timeliness KPIs, derives
point-in-time features and trains a gradient-boosted model that flags tasks at risk of
finishing late.  Every step is a DataFrame or MLlib job.
"""

__version__ = "0.1.0"
