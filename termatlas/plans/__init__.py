"""Batch jobs that chain operators to transform source data and publish the results."""
