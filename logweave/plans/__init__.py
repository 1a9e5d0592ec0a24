"""Batch jobs, one module per data domain."""
