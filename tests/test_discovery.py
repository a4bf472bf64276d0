"""Discovery, capping and page matching against a plain Python walk of the links."""

from __future__ import annotations

import re
from collections import defaultdict

from orderlake.functions.text import ORDER_UUID_PATTERN
from orderlake.operators import discovery
from orderlake.plans import capture
from orderlake.sources import tables
from tests.conftest import assert_same_rows


def test_discovery_chain_brute_force(spark, sf001):
    links = capture.extract_order_links(spark, sf001).collect()
    windows = {r["run_id"]: r for r in capture.resolve_date_window(spark, sf001).collect()}
    pages = defaultdict(set)
    for r in tables.list_pages(spark, sf001).collect():
        pages[r["run_id"]].add(r["page_num"])
    by_run = defaultdict(list)
    for r in links:
        by_run[r["run_id"]].append((r["page_num"], r["link_pos"], r["href"]))
    pattern = re.compile(ORDER_UUID_PATTERN)
    exp_uuids, exp_cap, exp_counts = [], [], []
    for run, rows in by_run.items():
        seen = {}
        for page, pos, href in sorted(rows):
            m = pattern.search(href)
            if m and m.group(1) not in seen:
                seen[m.group(1)] = (page, pos, len(seen) + 1)
        cap = windows[run]["cap"]
        for u, (page, pos, rank) in seen.items():
            exp_uuids.append((run, u, page, pos, rank))
            if rank <= cap:
                exp_cap.append((run, u, rank))
        total = 0
        for page in sorted(pages[run]):
            new = sum(1 for p, _, _ in seen.values() if p == page)
            if total >= cap:
                break
            total += new
            exp_counts.append((run, page, new, total))
    assert_same_rows([tuple(r) for r in capture.distinct_order_uuids(spark, sf001).collect()],
                     exp_uuids)
    assert_same_rows([tuple(r) for r in capture.cap_orders(spark, sf001).collect()], exp_cap)
    assert_same_rows([tuple(r) for r in capture.page_link_counts(spark, sf001).collect()],
                     exp_counts)

    detail = defaultdict(list)
    for r in tables.detail_pages(spark, sf001).collect():
        detail[(r["run_id"], r["order_uuid"])].append(r)
    exp_match = []
    for run, u, rank in exp_cap:
        caps = detail.get((run, u), [])
        if not caps:
            exp_match.append((run, u, rank, None, "missing"))
            continue
        best = max(caps, key=lambda r: (r["captured_at"], r["capture_id"]))
        exp_match.append((run, u, rank, best["capture_id"],
                          "failed" if best["html"] is None else "ok"))
    assert_same_rows([tuple(r) for r in capture.match_detail_pages(spark, sf001).collect()],
                     exp_match)


def test_order_numbers_agree_with_list_pages(spark, sf001):
    """The heading's number matches the link text '#<number>' of the same UUID on list pages."""
    listed = {}
    for r in tables.list_pages(spark, sf001).collect():
        for uuid, num in re.findall(r"/orders/([0-9a-f-]{36})\">#(\d+)<", r["html"] or ""):
            listed[uuid] = num
    got = capture.extract_order_id(spark, sf001).collect()
    compared = agree = 0
    for r in got:
        if r["order_uuid"] in listed and r["order_id"] is not None:
            compared += 1
            agree += r["order_id"].lstrip("0") == listed[r["order_uuid"]].lstrip("0")
    assert compared > 100
    assert agree / compared > 0.97


def test_window_gaps_brute_force(spark, sf001):
    w = capture.resolve_date_window(spark, sf001).collect()
    import datetime as dt
    covered = set()
    for r in w:
        d = r["window_start"]
        while d <= r["window_end"]:
            covered.add(d)
            d += dt.timedelta(days=1)
    lo, hi = min(r["window_start"] for r in w), max(r["window_end"] for r in w)
    gaps, d, start = [], lo, None
    while d <= hi + dt.timedelta(days=1):
        if d not in covered and d <= hi:
            start = start or d
        elif start:
            end = d - dt.timedelta(days=1)
            gaps.append((start, end, (end - start).days + 1))
            start = None
        d += dt.timedelta(days=1)
    got = discovery.window_coverage_gaps(capture.resolve_date_window(spark, sf001)).collect()
    assert_same_rows([tuple(r) for r in got], gaps)
