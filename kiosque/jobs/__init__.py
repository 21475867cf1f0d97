"""Batch jobs that modify stored data: crawls, ingests and exports."""
