"""Runnable jobs: each takes a SparkSession and the folder of source tables."""
