"""The run lock: takeovers, renewals and commits of displaced runs."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from tidemark.operators import control, guard
from tidemark.operators.guard import ConcurrentRunError, lock_folder, run_lock
from tidemark.sources import fs


def test_of_many_takeovers_of_a_dead_run_one_wins(spark, workdir):
    fs.write_text(spark, f"{lock_folder(workdir)}/7", json.dumps({"app": "gone", "host": "h", "at": 0}))  # made-up dead run
    together = Barrier(6)

    def take(_):
        together.wait()
        try:
            with run_lock(spark, workdir) as held:
                time.sleep(2)
                held.check()
                return held.number
        except ConcurrentRunError:
            return None

    with ThreadPoolExecutor(6) as pool:
        got = list(pool.map(take, range(6)))
    assert sorted(n for n in got if n) == [8]


def test_a_live_run_keeps_its_lock_through_a_failed_renewal(spark, workdir, monkeypatch):
    write, calls = fs.write_text, []

    def flaky(session, path, text, overwrite=True):
        if path.endswith(".beat"):
            calls.append(path)
            if len(calls) == 1:
                raise OSError("made-up storage fault")
        write(session, path, text, overwrite)

    monkeypatch.setattr(guard.fs, "write_text", flaky)
    with run_lock(spark, workdir, heartbeat_seconds=0.2):
        time.sleep(2)
        assert len(calls) > 2
        with pytest.raises(ConcurrentRunError):
            with run_lock(spark, workdir, stale_after_seconds=1.5):
                pass


def test_two_runs_cannot_store_the_same_mark_number(spark, workdir):
    control.record(spark, workdir, [("a", "2024-01-01T00:00:00Z", 1, "batch")])
    with pytest.raises(control.SequenceTaken):
        control.record(spark, workdir, [("a", "2024-02-01T00:00:00Z", 1, "batch")])
    assert control.lookup(spark, workdir, ["a"])["a"].mark_micros == 1_704_067_200_000_000
