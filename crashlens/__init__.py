"""crashlens: road-incident analytics as Spark DataFrame jobs.

Curation of raw incident exports, severity reports, hotspots, statistical
tests, association rules, forecasts, risk scoring and live event streams,
all expressed with the DataFrame, Spark SQL, MLlib and Structured Streaming
APIs.
"""

__version__ = "0.1.0"
