"""plantpulse: predictive-maintenance analytics for industrial sensor telemetry on Spark.

The library turns a raw archive (or live stream) of sensor messages into clean
readings, event-time KPIs, lag/slope features, anomaly scores from a random
forest, graded alerts and maintained machine/threshold tables.  Every operator
is a DataFrame -> DataFrame function, shared by batch jobs and Structured
Streaming queries; the jobs in :mod:`plantpulse.plans` compose them.
"""

__version__ = "0.1.0"
