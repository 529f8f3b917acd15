"""Tests that the lock is exclusive and can be reacquired after its holder fails or dies."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tokenwharf.sources.storage import Location
from tokenwharf.sources.turns import HEARTBEAT_TIMEOUT_SECONDS, own_turn


def test_active_holder_keeps_lock_beyond_heartbeat_timeout(spark, tmp_path):
    events = []

    def hold_lock(job_id):
        with own_turn(Location(spark, tmp_path), silence_seconds=2):
            events.append(job_id)
            time.sleep(3)
            events.append(job_id)

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(hold_lock, range(3)))
    assert events[::2] == events[1::2] and len(events) == 6


def test_lock_is_released_immediately_on_exception(spark, tmp_path):
    lock_dir = Location(spark, tmp_path)
    start_time = time.monotonic()
    with pytest.raises(OSError), own_turn(lock_dir):
        raise OSError("disk full")
    with own_turn(lock_dir):
        assert time.monotonic() - start_time < HEARTBEAT_TIMEOUT_SECONDS / 2


def test_stale_lock_is_acquired_after_heartbeat_timeout(spark, tmp_path):
    lock_dir = Location(spark, tmp_path)
    (lock_dir / "0").claim("holder.json", "dead")
    start_time = time.monotonic()
    with own_turn(lock_dir, silence_seconds=1):
        assert time.monotonic() - start_time > 1
