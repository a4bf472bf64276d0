"""Dealing rows to enough tasks for the work they take.

Pages of one site compress very well, so a file split of common size holds hundreds of
thousands of them.  Reading it takes a moment, but parsing it would keep one task busy for a
long time while other cores wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Pages that a task parses in a few seconds.
PAGES_PER_TASK = 2000


def spread_pages(pages: DataFrame, key: str, per_task: int | None = None) -> DataFrame:
    """``pages`` in partitions of about ``per_task`` rows (``PAGES_PER_TASK`` by default), dealt by ``key``; a small table stays as it is."""
    parts = -(-pages.count() // (per_task or PAGES_PER_TASK))
    return pages.repartition(parts, key) if parts > 1 else pages
