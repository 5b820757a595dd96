"""Errors that the user can fix. The CLI reports them without a stack trace."""


class EbblineError(Exception):
    """Base class for all errors that the library raises intentionally."""


class SetupError(EbblineError):
    """The session or the configuration prevents the job from running."""


class MissingInputError(EbblineError, FileNotFoundError):
    """A required file, folder or published table does not exist."""


class InvalidInputError(EbblineError, ValueError):
    """An input exists but is invalid."""


class NotConvergedError(EbblineError):
    """An iterative step reached its iteration limit. Partial results are never returned."""
