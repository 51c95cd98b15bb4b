"""Exceptions that require action from the job operator."""


class WelltallyError(RuntimeError):
    """A job stopped on purpose; the message says what to put right."""


class MissingInputError(WelltallyError):
    """Raised when a folder, table, run or rows expected from an upstream stage are missing."""


class UnmanagedFolderError(WelltallyError):
    """Raised when a job would overwrite files that it did not write."""
