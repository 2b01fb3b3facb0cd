"""Batch and streaming sources for records and trips."""
