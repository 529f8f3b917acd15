"""A distributed lock that needs only a shared folder and uses heartbeats to recover from a crashed holder."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from threading import Event, Thread

from tokenwharf.sources.storage import Location, generate_unique_name

HEARTBEAT_TIMEOUT_SECONDS = 60.0

_HEARTBEATS_PER_TIMEOUT = 12
_POLL_SECONDS = 0.2
_RELEASED_MARKER = "over"


@contextmanager
def own_turn(
    folder: Location, silence_seconds: float = HEARTBEAT_TIMEOUT_SECONDS
) -> Iterator[None]:
    """Hold the lock in `folder` for the block, after waiting for all earlier leases to be released or expire.

    The holder writes heartbeats. If it writes none for `silence_seconds`, measured on the waiting job's clock, its
    lease expires; so a job must never pause for that long and then resume.
    """
    holder_id = generate_unique_name("holder")
    for lease_dir in (folder / str(number) for number in count()):
        if lease_dir.claim("holder.json", holder_id):
            break
        _wait_for_release(lease_dir, silence_seconds)
    done = Event()
    heartbeat_thread = Thread(
        target=_send_heartbeats,
        args=(lease_dir, done, silence_seconds / _HEARTBEATS_PER_TIMEOUT),
        daemon=True,
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        done.set()
        heartbeat_thread.join()
        (lease_dir / _RELEASED_MARKER).create()


def _send_heartbeats(turn: Location, done: Event, pause_seconds: float) -> None:
    while not done.wait(pause_seconds):
        (turn / generate_unique_name("alive")).create()


def _wait_for_release(turn: Location, silence_seconds: float) -> None:
    previous_count = 0
    last_heartbeat = time.monotonic()
    while not (turn / _RELEASED_MARKER).exists():
        if (entry_count := len(turn.children())) > previous_count:
            previous_count = entry_count
            last_heartbeat = time.monotonic()
        elif time.monotonic() - last_heartbeat > silence_seconds:
            return
        time.sleep(_POLL_SECONDS)
