"""Exceptions that a job raises after completing as much work as possible."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame

MAX_REPORTED_FINDINGS = 50


class JobFailure(RuntimeError):
    """Base class for findings that should fail the job and trigger a scheduler alert."""

    heading = "Job failed"

    @classmethod
    def of(
        cls, messages_df: DataFrame, total_count: int, findings_location: str
    ) -> Self:
        """Build an error from the first few ordered messages, pointing to the full list if truncated."""
        messages = [row[0] for row in messages_df.take(MAX_REPORTED_FINDINGS)]
        if total_count > len(messages):
            messages.append(
                f"and {total_count - len(messages)} more, all in {findings_location}"
            )
        return cls(f"{cls.heading} ({total_count}): " + "; ".join(messages))


class WriterBusyError(JobFailure):
    """Timed out waiting for another job to finish writing to a table."""


class SlaBreach(JobFailure):
    """Batches are past their SLA deadline and still have missing inputs."""

    heading = "SLA breach"


class UnmappedJobs(JobFailure):
    """Manifest jobs cannot be launched because they have no scheduler id."""

    heading = "Jobs without a scheduler id"


class LaunchFailedError(JobFailure):
    """Ready batches failed to launch. No trigger is recorded, so the next run retries them."""

    heading = "Failed launches"


class UnusableIdMaps(JobFailure):
    """Id maps are not JSON objects with integer values."""

    heading = "Bundles with an unusable id map"


class UnreadableFiles(JobFailure):
    """Landed files have an unknown extension, no text or malformed content."""

    heading = "Unreadable files"


class FailedLoads(JobFailure):
    """Loads were recorded as failed."""

    heading = "Failed loads"


def raise_failures(failures: Sequence[JobFailure]) -> None:
    """Raise the first failure, if any, with the others attached as exception notes."""
    if failures:
        first, *others = failures
        for other in others:
            first.add_note(str(other))
        raise first
