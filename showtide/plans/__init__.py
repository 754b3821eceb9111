"""Batch jobs that chain operators and models, and read and write workspace stages."""
