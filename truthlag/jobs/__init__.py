"""Batch jobs that write to sinks and tables and are safe to rerun."""
