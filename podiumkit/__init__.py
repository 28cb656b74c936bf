"""Batch and streaming analytics of athlete biographies and Games results on Spark.

Raw text tables are parsed into typed columns with built-in expressions,
malformed rows are quarantined, results are joined to athletes, and reports
on medal points, podium rates and physique are published in layers.
"""

__version__ = "0.1.0"
