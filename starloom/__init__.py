"""PySpark jobs that turn nested API responses into a validated, incrementally loaded star schema."""

__version__ = "0.1.0"
