"""Fault injection helpers for crashing a running job and inspecting the files it leaves on disk."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tokenwharf.sources.storage import Location, ScratchSpace


class SimulatedCrash(BaseException):
    """A simulated process crash. Extends `BaseException` so retry handlers do not catch it."""


@contextmanager
def killed_at(
    owner: type, method: str, call: int = 1, last_act: Callable | None = None
) -> Iterator[None]:
    """Inject a crash on the given call to a method and assert that the block raises it.

    The optional `last_act` callback runs just before the crash. Scratch space cleanup is disabled.
    """
    original, calls = getattr(owner, method), []

    def inject_crash(*args, **kwargs):
        calls.append(args)
        if len(calls) < call:
            return original(*args, **kwargs)
        if last_act and len(calls) == call:
            last_act(*args, **kwargs)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, inject_crash)
        patch.setattr(ScratchSpace, "remove", lambda scratch: None)
        yield


def list_data_files(location: Location) -> set[str]:
    """Return the relative paths of all Parquet files under `location`.

    Spark never reuses file names, so comparing listings detects rewrites.
    """
    return {
        str(file.relative_to(location.path))
        for file in Path(location.path).rglob("*.parquet")
    }
