"""Riskloom: diabetes risk screening on Spark, from data ingestion to model monitoring."""

__version__ = "0.1.0"
