"""Batch jobs that compose operators, write output tables and log a summary."""
