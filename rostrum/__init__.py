"""Spark jobs that train and evaluate podium classifiers from motor racing source tables."""

__version__ = "0.1.0"
