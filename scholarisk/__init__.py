"""Student dropout-risk analytics on Spark.

Turns rosters, attendance sheets, exam marks, generic score sheets and fee
records into per-student features, rule-based and model-based risk scores,
reports and an alert outbox.  Every job is a DataFrame plan keyed by
``roll_no`` so that it partitions across a cluster.
"""

__version__ = "0.1.0"
