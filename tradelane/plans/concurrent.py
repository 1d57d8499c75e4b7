"""Run independent Spark writes of one job as concurrent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(*actions: Callable[[], None]) -> None:
    """Run ``actions`` from separate threads so their Spark jobs share the cluster; re-raise failures.

    Writes of small outputs are dominated by per-job overhead (planning,
    sampling, commit), which overlaps when the jobs run side by side.
    """
    if len(actions) == 1:
        actions[0]()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()
