"""A run lock per silver root, so two loads never write the same batches or marks.

Batch numbers and mark sequence numbers are allocated from the control table
at the start of a load, so two loads of one silver root at once would overwrite
or double each other's output. Every run therefore claims the next number under
``<silver>/_locks``: a file created only if it does not exist, so of two runs
that want the same number one wins. The run with the highest number holds the
root until it writes ``<number>.end``.

The holder renews its lock by a heartbeat file as long as its process lives,
however long the load takes; a renewal that fails is tried again. A run whose
process died leaves its lock behind, and the next run claims the number after it
once no heartbeat has come for ``stale_after_seconds``, or at once with
``break_lock``. The number is also a fence: every commit first calls
:meth:`RunLock.check`, which fails in a run that a later one has displaced.
"""

from __future__ import annotations

import json
import os
import socket
import threading
import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidemark.sources import fs

LOCK_FOLDER = "_locks"
HEARTBEAT_SECONDS = 30
DEFAULT_STALE_AFTER_SECONDS = 20 * HEARTBEAT_SECONDS


class ConcurrentRunError(RuntimeError):
    """Another load holds the silver root."""


class DisplacedRunError(ConcurrentRunError):
    """A later run has taken the silver root over from this one."""


def lock_folder(silver: str) -> str:
    return f"{silver.rstrip('/')}/{LOCK_FOLDER}"


def _newest(names: list[str]) -> int:
    return max((int(n) for n in names if n.isdigit()), default=0)


def _read(spark: SparkSession, path: str) -> dict:
    try:
        return json.loads(fs.read_text(spark, path))
    except ValueError:  # a heartbeat that is just being written
        return {"at": time.time()}


@dataclass(frozen=True)
class RunLock:
    """The claim of one run on a silver root."""

    spark: SparkSession
    silver: str
    number: int

    def check(self) -> None:
        """Fail if a later run has taken over; to be called before every commit."""
        newest = _newest(fs.list_names(self.spark, lock_folder(self.silver)))
        if newest != self.number:
            raise DisplacedRunError(f"{self.silver}: run {newest} has taken over from run {self.number}")


def unfenced() -> None:
    """The check of a load that runs without a lock."""


def _claim(spark: SparkSession, silver: str, stale_after_seconds: float, break_lock: bool) -> RunLock:
    folder = lock_folder(silver)
    names = fs.list_names(spark, folder)
    newest = _newest(names)
    if newest and f"{newest}.end" not in names and not break_lock:
        held = _read(spark, f"{folder}/{newest}")
        seen = _read(spark, f"{folder}/{newest}.beat") if f"{newest}.beat" in names else held
        if time.time() - float(seen["at"]) < stale_after_seconds:
            raise ConcurrentRunError(f"{silver} is being loaded by application {held.get('app')} on {held.get('host')}")
    holder = {"app": spark.sparkContext.applicationId, "host": socket.gethostname(), "pid": os.getpid(), "at": time.time()}
    if not fs.create_new(spark, f"{folder}/{newest + 1}", json.dumps(holder)):
        raise ConcurrentRunError(f"{silver}: another run has just taken the lock")
    return RunLock(spark, silver, newest + 1)


@contextmanager
def run_lock(
    spark: SparkSession,
    silver: str,
    stale_after_seconds: float = DEFAULT_STALE_AFTER_SECONDS,
    break_lock: bool = False,
    heartbeat_seconds: float = HEARTBEAT_SECONDS,
):
    """Hold the run lock of ``silver`` for the duration of the block."""
    lock = _claim(spark, silver, stale_after_seconds, break_lock)
    own = f"{lock_folder(silver)}/{lock.number}"
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(heartbeat_seconds):
            try:
                fs.write_text(spark, f"{own}.beat", json.dumps({"at": time.time()}))
            except Exception:
                continue  # storage may be back at the next beat; check() tells if it came too late

    heart = threading.Thread(target=renew, name="tidemark-run-lock", daemon=True)
    heart.start()
    try:
        yield lock
    finally:
        ended.set()
        heart.join()
        fs.write_text(spark, f"{own}.end", json.dumps({"at": time.time()}))
        if fs.exists(spark, f"{own}.beat"):
            fs.delete(spark, f"{own}.beat")
