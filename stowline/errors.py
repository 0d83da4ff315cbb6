"""Exceptions raised by Stowline jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 5


class StowlineError(Exception):
    """Base class for errors that jobs raise explicitly."""


class TableExistsError(StowlineError):
    """The target table of a create-only write already exists."""


class TableNotFoundError(StowlineError):
    """The requested table or version does not exist in the store."""


class SchemaMismatchError(StowlineError):
    """The schema of the appended rows does not match the target table."""


class ConcurrentWriteError(StowlineError):
    """Another writer committed a version first; this writer committed nothing."""


class VerificationError(StowlineError):
    """The data read back after a write does not match the expected data."""


class EmptyStagingError(StowlineError):
    """A staging table has no rows, so a refresh would wipe the target."""


class MalformedCsvError(StowlineError):
    """A CSV file cannot be read without dropping or misparsing lines."""


class CheckpointMismatchError(StowlineError):
    """A stream's checkpoint does not match its store, so resuming would drop or duplicate lines."""


class ConvergenceError(StowlineError):
    """A model did not converge within its iteration limit."""


class IngestError(StowlineError):
    """A CSV ingest failed; ``step`` is ``read``, ``type``, ``write`` or ``verify``."""

    def __init__(self, table: str, step: str, cause: Exception):
        super().__init__(f"ingest of {table} stopped at the {step} step: {cause}")
        self.step = step


class DataQualityError(StowlineError):
    """Rows failed a data quality check. ``offenders`` holds all of them and the message shows a sample."""

    stage = "load"

    def __init__(self, invalid_df: DataFrame):
        self.offenders = invalid_df
        self.count = invalid_df.count()
        examples = "".join(
            f"\n  {row.asDict()}" for row in invalid_df.take(MAX_ERROR_EXAMPLES)
        )
        super().__init__(
            f"{self.stage} failed on {self.count} rows, such as:{examples}"
        )


class UnparseableLinesError(DataQualityError):
    """Raised in strict mode when export lines contain unparseable numbers."""

    stage = "staging"


class RejectedLinesError(DataQualityError):
    """Raised in strict mode when staged lines do not conform to the target."""

    stage = "screening"


class ConstraintViolationError(DataQualityError):
    """Tables about to be loaded violate a key, null, length or range constraint."""

    stage = "validation"
