"""Custom exceptions raised by jobs."""


class FieldOpsError(Exception):
    """Base class for all errors raised by this package."""


class SetupError(FieldOpsError):
    """A job's session or folder configuration is invalid."""


class MissingInputError(FieldOpsError):
    """A required table or model does not exist."""


class MissingColumnsError(FieldOpsError):
    """An input is missing required columns. The message lists all of them."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = missing


class TooManyValuesError(FieldOpsError):
    """Data that must fit in a single process, such as a model's vocabulary, exceeds its size limit."""


class NoTrainingRowsError(FieldOpsError):
    """The training set is empty."""


class NotConvergedError(FieldOpsError):
    """An iterative fit reached its iteration limit without converging."""


class StageFailedError(FieldOpsError):
    """A refresh stage failed, and all later stages were skipped."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
