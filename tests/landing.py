"""Test helper: land feed records as several Parquet files in arrival order."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq


def land_feed(source: str, folder: str, parts: int, first: int = 0, last: int | None = None) -> list[str]:
    """Write files ``first..last-1`` of ``parts`` equal slices of the feed, oldest records first.

    File modification times follow arrival order, which is the order a file
    stream source takes them in.
    """
    table = pq.read_table(source).sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    written = []
    for i in range(first, parts if last is None else last):
        path = os.path.join(folder, f"feed-{i:04d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        written.append(path)
        time.sleep(0.02)
    return written
