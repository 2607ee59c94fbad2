"""Inject a job failure after a change is written but before it is committed."""

from contextlib import AbstractContextManager
from unittest import mock

from farefence.sources.partitioned import PartitionedTable


class Stopped(Exception):
    """Raised to simulate a job failure in tests."""


def fail_before_commit(table: PartitionedTable) -> AbstractContextManager:
    """Return a context manager that makes every change to ``table`` fail just before commit."""
    return mock.patch.object(table, "_commit", side_effect=Stopped)
