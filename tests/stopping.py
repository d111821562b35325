"""Fault injection helpers that simulate a crash immediately before or after a commit."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from paydown.sources.filesystem import Location


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def stop_before_commit() -> AbstractContextManager:
    """Fail a job after it writes its rows but before it writes the commit marker."""
    return patch.object(Location, "write_text", side_effect=Stopped)


def stop_after_commit() -> AbstractContextManager:
    """Fail a job immediately after it writes its rows and the commit marker."""
    original_write_text = Location.write_text

    def write_then_raise(location: Location, text: str) -> None:
        original_write_text(location, text)
        raise Stopped

    return patch.object(Location, "write_text", write_then_raise)
