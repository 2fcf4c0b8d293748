"""Batch jobs that orchestrate sources, operators and models and publish the results."""
