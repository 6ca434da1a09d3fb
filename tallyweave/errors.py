"""Job exceptions and helpers for reporting which step failed."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("tallyweave")


class JobError(Exception):
    """Base class for errors with a user-facing message."""


class SettingError(JobError):
    """A setting or argument is missing or invalid."""


class MissingInput(JobError):
    """Required input files are missing."""


class SchemaMismatch(JobError):
    """A file or a write does not match the declared schema."""


class TooManyColumns(JobError):
    """The data would exceed a table's column limit."""


class WriteConflict(JobError):
    """A concurrent writer modified the table during this write."""


class ReplacedFile(JobError):
    """A redelivered file would retract lines that a stored table can no longer roll back."""


class FailedCheck(JobError):
    """A result failed a data quality check that downstream consumers rely on."""


class StepFailed(JobError):
    """A named step of a job failed; subsequent steps did not run."""

    def __init__(self, name: str, cause: Exception):
        super().__init__(f"step '{name}' failed: {cause}")
        self.name = name


@contextmanager
def step(name: str) -> Iterator[None]:
    """Run a block as a named step, wrapping any error in a ``StepFailed`` that names it."""
    log.info("step '%s' started", name)
    try:
        yield
    except StepFailed:
        raise
    except Exception as cause:
        raise StepFailed(name, cause) from cause


class Stages:
    """Fail-fast step runner for a job with concurrent branches."""

    def __init__(self) -> None:
        self._failure: StepFailed | None = None

    @contextmanager
    def run(self, name: str) -> Iterator[None]:
        """Run a block as a ``step``, or re-raise the error if any branch has already failed."""
        if self._failure:
            raise self._failure
        try:
            with step(name):
                yield
        except StepFailed as failure:
            self._failure = failure
            raise
