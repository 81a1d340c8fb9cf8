"""Data quality: the pre-load quality gate, integrity audits, profiling and monitoring."""
