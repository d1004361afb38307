"""Exceptions for errors that the user can fix, each raised with an actionable message."""


class QuakelightError(Exception):
    """Base class for all Quakelight errors."""


class InputError(QuakelightError):
    """An input is missing or does not match the declared schema."""


class MissingClassError(QuakelightError):
    """The samples do not contain both classes, so a model cannot be trained."""


class ModelError(QuakelightError):
    """A directory does not contain a complete model of the expected type."""


class ConflictError(QuakelightError):
    """A concurrent writer has committed to the same location."""
