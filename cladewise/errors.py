"""Exceptions for errors that the user can fix."""


class InputError(ValueError):
    """Raised when a job has invalid parameters or a missing input."""


def require(condition: bool, message: str) -> None:
    """Raise :class:`InputError` with ``message`` unless ``condition`` holds."""
    if not condition:
        raise InputError(message)
