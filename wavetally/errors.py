"""Custom exceptions raised by the library."""


class WavetallyError(Exception):
    """Base class for the library's exceptions."""


class InputError(WavetallyError):
    """An input file or table does not have the structure that a job requires."""


class IncompleteTableError(WavetallyError):
    """A stored table is missing, partially written or stale from an earlier build."""


class SetupError(WavetallyError):
    """The Spark session is missing configuration that a job requires."""
