"""Batch jobs that write multiple outputs or persist state between runs."""
