"""Stored queries run as Spark SQL or on a relational database."""
