"""roadpulse: Spark-native traffic-incident analytics.

The package cleans raw incident exports, keeps a current-state and version
history of every incident, derives time, location and historical-risk
features, ranks hotspots, trains road-closure and clearance-time models with
Spark ML, scores batches or streams of new events, turns the scores into
response recommendations, finds similar past incidents and grades the
predictions against recorded feedback.

Every operator is DataFrame in, DataFrame out.  Jobs that need materialised
intermediate tables write them under the session's checkpoint directory
(``spark.checkpoint.dir``), see :mod:`roadpulse.session`.
"""

__version__ = "0.1.0"
