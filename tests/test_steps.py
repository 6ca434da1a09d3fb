"""Tests for error handling in named steps and concurrent actions."""

from threading import Event

import pytest

from tallyweave.errors import Stages, StepFailed, step
from tallyweave.session import run_concurrently


def test_failure_reports_innermost_step():
    with pytest.raises(StepFailed, match="step 'inner' failed: disk full"):
        with step("outer"), step("inner"):
            raise OSError("disk full")


def test_branch_failure_lets_running_stage_finish_and_skips_remaining_stages(spark):
    stages = Stages()
    started = Event()
    failed = Event()
    completed_stages = []

    def run_healthy_branch() -> None:
        for name in ("first", "second"):
            with stages.run(name):
                started.set()
                failed.wait(60)
                completed_stages.append(name)

    def run_failing_branch() -> None:
        started.wait(60)
        try:
            with stages.run("broken"):
                raise OSError("disk full")
        finally:
            failed.set()

    with pytest.raises(StepFailed, match="'broken'"):
        run_concurrently(spark, run_healthy_branch, run_failing_branch)
    assert completed_stages == ["first"]
