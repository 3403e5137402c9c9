"""A file-based lease that prevents concurrent runs, even across machines."""

import random
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from payledger.sources.files import Folder

LEASE_SECONDS = 120.0


class RunInProgress(RuntimeError):
    """Another run holds the lease."""


class LeaseLost(RuntimeError):
    """The lease was not renewed in time, so another run may have acquired it."""


@contextmanager
def exclusive(
    spark: SparkSession, folder: str, wait: bool = False
) -> Iterator[Callable[[], None]]:
    """Acquire the lease in `folder`. If it is held, `wait` for it or raise `RunInProgress`.

    A heartbeat thread renews the lease file, so the lease of a killed run expires after
    `LEASE_SECONDS`. Yields a check to call before committing anything, which raises `LeaseLost`
    if a renewal failed or was too late, for example after a long process pause.
    """
    lease_dir = Folder(spark, folder)
    while not (lease_file := _try_acquire_lease(lease_dir)):
        if not wait:
            raise RunInProgress(f"another run holds the lease in {folder}")
        time.sleep(random.uniform(0.1, 1))
    stop_event, errors, renewed_at = threading.Event(), [], time.monotonic()

    def renew_lease() -> None:
        nonlocal renewed_at
        try:
            while not stop_event.wait(LEASE_SECONDS / 4):
                started_at = time.monotonic()
                lease_dir.touch(lease_file)
                check_lease()
                renewed_at = started_at
        except Exception as exc:
            errors.append(exc)

    def check_lease() -> None:
        if errors:
            raise LeaseLost(f"the lease in {folder} could not be renewed") from errors[
                0
            ]
        if time.monotonic() - renewed_at >= LEASE_SECONDS:
            raise LeaseLost(f"the lease in {folder} expired before it was renewed")

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield check_lease
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_dir.withdraw(lease_file)


def _try_acquire_lease(lease_dir: Folder) -> str | None:
    # Create the lease file before listing the others, so two runs can never both acquire the lease.
    lease_file = lease_dir.create()
    mtimes = lease_dir.modified_times()
    now = mtimes.pop(lease_file)
    if all(now - renewed_at >= LEASE_SECONDS for renewed_at in mtimes.values()):
        return lease_file
    lease_dir.withdraw(lease_file)
    return None
