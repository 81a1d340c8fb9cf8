"""Exceptions raised when a job rejects its input. Each is raised before the affected table is modified."""


class LoadError(Exception):
    """Base class for errors caused by rejected input."""


class EmptyExtractError(LoadError):
    """Raised when an extract returns no records, so there is nothing to land."""


class MissingBatchError(LoadError):
    """Raised when the landing folder has no batch for the requested run date."""


class MissingTableError(LoadError):
    """Raised when a required table is missing from the data directory."""


class QualityCheckError(LoadError):
    """Raised when a batch fails data quality checks; ``checks`` lists the failed check names."""

    def __init__(self, checks: list[str]):
        super().__init__(f"failed checks: {', '.join(checks)}")
        self.checks = checks


class DuplicateKeyError(LoadError):
    """Raised when a batch contains duplicate keys, which would make a merge ambiguous."""
