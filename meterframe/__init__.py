"""Interval electricity-meter data processing on Spark.

Reads interval meter data files in parallel, computes daily consumption per
meter, validates and reshapes the readings, and loads them into a readings
table by batch or stream, all as DataFrame jobs.
"""

__version__ = "0.1.0"
