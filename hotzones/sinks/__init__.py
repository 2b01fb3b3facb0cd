"""Idempotent sinks that stay consistent after partial failures and retries."""
