"""Batch jobs that compose operators into pipelines, reading from and writing to paths and named tables."""
