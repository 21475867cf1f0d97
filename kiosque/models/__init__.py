"""Spark ML models trained on the articles."""
