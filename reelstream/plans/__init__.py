"""Batch jobs. Each job has a DataFrame-level function and a runner that reads a data folder."""
