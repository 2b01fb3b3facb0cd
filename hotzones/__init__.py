"""Find hot sensors in sharded streams and busy zones in pickup data with Apache Spark."""

__version__ = "0.1.0"
