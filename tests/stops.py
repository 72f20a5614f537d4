"""Inject crashes at a job's two critical points: just before and just after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from corpus_stats.sources import filesystem


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def _inject_crash(number: int, committed: bool) -> Iterator[None]:
    original_publish = filesystem.publish_small_file
    commit_counter = count(1)

    def publish_with_crash(*args: object) -> None:
        should_crash = next(commit_counter) == number
        if committed or not should_crash:
            original_publish(*args)
        if should_crash:
            raise SimulatedCrash

    with patch.object(filesystem, "publish_small_file", publish_with_crash):
        yield


def crash_before_commit(number: int = 1):
    """Crash the nth upsert after it writes its data but before it writes its manifest."""
    return _inject_crash(number, committed=False)


def crash_after_commit(number: int = 1):
    """Crash the nth upsert after it writes its manifest but before it returns to the caller."""
    return _inject_crash(number, committed=True)
