"""flowlens: Spark-native analytics for anomaly detection in medical-device network traffic.

The package lands flow records from a message topic, profiles and prepares research
flow tables, trains and applies reconstruction-error and isolation-forest detectors,
stores scored points, and answers monitoring and forensic queries over them.  Every
operator is a DataFrame-to-DataFrame function (or a pyspark.ml stage) so the same
code serves batch tables and Structured Streaming queries.
"""

__all__ = ["schemas"]
