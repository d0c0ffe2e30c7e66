"""Batch jobs that combine operators and sinks to build and maintain stored tables."""
