"""Running independent Spark jobs at the same time.

Writes of different tables do not depend on each other; submitting them from
separate driver threads lets their tasks share the cluster instead of
waiting for one another, which matters when each job alone has few tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_all(tasks: Sequence[Callable[[], T]], max_jobs: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Run ``tasks`` concurrently and return their results in order; the
    first failure is raised once all have finished."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
