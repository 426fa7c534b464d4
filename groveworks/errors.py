"""Exceptions for expected job failures."""


class GroveworksError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingInputError(GroveworksError):
    """An input path does not exist."""


class InvalidInputError(GroveworksError):
    """An input exists but is invalid, for example because a column is missing."""


class RegistryError(GroveworksError):
    """An experiment, version, alias or model is not in the registry."""


class TooManyRowsError(GroveworksError):
    """A summary that must fit in a single process has too many rows."""
