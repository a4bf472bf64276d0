"""Reading order and list pages: rendered pages with known contents.

Every page, name, phone number and address below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gc
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import html_facts, spreading
from orderlake.functions.html_facts import detail_facts, order_links
from orderlake.operators import discovery, extraction

PAGE = """<body>
<h1>Order #00042</h1> <h2> Sam Example </h2>
<a href="tel:+12025550101">Call</a> <p>Contact: sam@example.com </p>
<span>Customer ID</span><span>10000001</span>
<div class="order-item-row"><h3>Tea</h3><i class="brand">by Acme</i><i class="category">Drinks</i>
  <i class="weight">1 g</i><i class="unit-price">$1,010.50</i><i class="qty">2</i><i class="total">$2,021.00</i></div>
<div class="order-item-row"><h3>Mug</h3></div>
<div class="order-item-row"><i class="total">$9.00</i></div>
</body>"""

VARIANTS = {
    101: PAGE,
    102: "<body><h1>Order details</h1><div data-test-id='dc-name'>\n Ana </div>"
         "<a hidden href='tel:999'>x</a><a href='tel:'>y</a><p>Call (202) 555-0199</p>"
         "<a style='display: none' href='mailto:old@example.com'>o</a>"
         "<a href='mailto:new@example.com?subject=Hi'>m</a></body>",
    103: "<body><h1>Order #7</h1><span hidden>Customer ID</span>"
         "<span data-test-id='customer-id-value'>55555555</span></body>",
    104: "<body><h1>Order #8</h1><p><span>Customer ID</span>: 1234567890123</p>"
         "<div class='order-items'><div data-testid='order-item'><strong>Pen</strong>"
         "<span class='qty'>3</span><span class='total-price'>$4.50</span></div></div></body>",
    105: "<body><h1>Order #9</h1><script>var s='help@desk.example (800) 555-0100';</script>"
         "<p>Customer ID</p><p>77777777</p><div class='OrderItemCard'><h4>Cup",
    106: "<body><h1>Order #10</h1><div class='order-item'><h3>Big</h3>"
         "<i class='unit-price'>$123,456,789.00</i></div>"
         "<div class='order-item'><h3>Ok</h3><i class='price'>$12 each</i></div></body>",
}


def test_detail_facts_of_sample_page():
    f = detail_facts(PAGE, "Customer ID", "customer-id-value")
    assert "Order #00042" in f["heading"]
    assert f["tel_href"] == "tel:+12025550101" and f["mailto_href"] is None
    assert f["label_found"] and f["label_sibling_text"] == "10000001"
    assert [i["item_pos"] for i in f["items"]] == [1, 2, 3]


def _parsed(spark):
    rows = [(cid, 1, f"uuid-{cid}", dt.datetime(2026, 4, 1), html) for cid, html in VARIANTS.items()]
    rows.append((200, 1, "uuid-200", dt.datetime(2026, 4, 1), None))
    df = spark.createDataFrame(rows, schemas.DETAIL_PAGES)
    return {r["capture_id"]: r for r in extraction.parsed_captures(df).collect()}


def test_parsed_captures(spark):
    got = _parsed(spark)
    assert 200 not in got  # a failed load yields no parsed record
    p = got[101]
    assert (p["order_id"], p["customer_id"], p["customer_name"], p["phone"], p["email"]) == \
        ("00042", "10000001", "Sam Example", "+12025550101", "sam@example.com")
    items = [(i["product_name"], i["brand"], i["category"], i["weight"], i["unit_price"],
              i["qty"], i["item_total"]) for i in p["items"]]
    assert items == [("Tea", "Acme", "Drinks", "1 g", Decimal("1010.50"), 2, Decimal("2021.00")),
                     ("Mug", None, "", None, Decimal("0.00"), 1, Decimal("0.00"))]
    q = got[102]
    assert q["order_id"] is None and q["customer_name"] == "Ana"
    assert q["phone"] == "(202) 555-0199"
    assert q["email"] == "new@example.com?subject=Hi"
    assert q["customer_id"] is None
    assert got[103]["customer_id"] is None  # the label is hidden
    r = got[104]
    assert r["customer_id"] == "123456789012"  # the pattern keeps 12 digits
    # The wrapper is an item row too; it repeats its first item.
    assert [(i["item_pos"], i["product_name"], i["qty"], i["unit_price"]) for i in r["items"]] == \
        [(1, "Pen", 3, Decimal("4.50")), (2, "Pen", 3, Decimal("4.50"))]
    s = got[105]
    assert s["email"] == "help@desk.example" and s["phone"] == "(800) 555-0100"
    assert s["customer_id"] == "77777777"
    assert [i["product_name"] for i in s["items"]] == ["Cup"]
    t = got[106]
    assert [i["product_name"] for i in t["items"]] == ["Ok"]
    assert [i["product_name"] for i in t["rejected_items"]] == ["Big"]


def test_list_page_discovery(spark):
    a, b, c, d, e = [f"{n}0000000-0000-4000-8000-00000000000{n}" for n in range(1, 6)]
    pages = [
        (1, 7, 1, f"<a href='/orders/{a}'>#1</a><a href='https://x.test/orders/{b}?q=1'>#2</a>"
                  f"<a href='/orders/{a}/receipt'>r</a><a href='/orders/new'>n</a>"
                  f"<a href='/orders/{a.upper()[:-1]}F'>u</a><a>no href</a>"),
        (2, 7, 2, f"<a href='/orders/{b}'>#2</a><a href='/orders/{c}'>#3</a>"
                  f"<a href='/orders/{d}'>#4</a>"),
        (3, 7, 3, f"<a href='/orders/{e}'>#5</a>"),
        (4, 7, 4, None),
    ]
    lp = spark.createDataFrame([(p, r, n, dt.datetime(2026, 4, 1), h) for p, r, n, h in pages],
                               schemas.LIST_PAGES)
    links = discovery.extract_order_links(lp)
    assert links.filter("page_id = 1").count() == 5
    uuids = discovery.distinct_order_uuids(links)
    ranks = {r["order_uuid"]: r["discovery_rank"] for r in uuids.collect()}
    assert ranks == {a: 1, b: 2, c: 3, d: 4, e: 5}
    runs = spark.createDataFrame([(7, dt.datetime(2026, 4, 8), None, None, None, 3)],
                                 schemas.INGEST_RUNS)
    windows = discovery.resolve_date_window(runs)
    capped = {r["order_uuid"] for r in discovery.cap_orders(uuids, windows).collect()}
    assert capped == {a, b, c}
    counts = [tuple(r) for r in discovery.page_link_counts(lp, uuids, windows)
              .orderBy("page_num").collect()]
    assert counts == [(7, 1, 2, 2), (7, 2, 2, 4)]


def test_order_links_of_cut_page():
    assert order_links("<a href='/orders/x'>1</a><a href='/orders/y") == ["/orders/x"]
    assert order_links("<a href='/orders/a&amp;b'>1</a>") == ["/orders/a&b"]
    assert order_links(None) is None


def test_malformed_pages_fail_no_task(spark):
    junk = ["<", "<<>><div", "</p></p>", "<a href=\"/orders/", "\x00�<h1>#1"] * 3
    rows = [(i, 1, "u", dt.datetime(2026, 1, 1), h) for i, h in enumerate(junk)]
    df = spark.createDataFrame(rows, schemas.DETAIL_PAGES)
    assert extraction.parsed_captures(df).count() == len(junk)
    assert discovery.extract_order_links(
        spark.createDataFrame([(i, 1, 1, dt.datetime(2026, 1, 1), h) for i, h in enumerate(junk)],
                              schemas.LIST_PAGES)).select(F.count("*")).first()[0] >= 0


def test_saved_page_files(spark, scratch):
    import os

    from orderlake.sources.pages import saved_detail_pages

    uuid = "12345678-90ab-4cde-8f01-23456789abcd"
    with open(os.path.join(scratch, f"{uuid}.html"), "w") as fh:
        fh.write(PAGE)
    open(os.path.join(scratch, "abcdefab-cdef-4abc-8def-abcdefabcdef.html"), "w").close()
    df = saved_detail_pages(spark, scratch, run_id=5)
    rows = {r["order_uuid"]: r for r in df.collect()}
    assert rows[uuid]["html"] == PAGE and rows[uuid]["run_id"] == 5
    # A zero-length file yields no row; matching then reports that page as missing.
    assert "abcdefab-cdef-4abc-8def-abcdefabcdef" not in rows
    parsed = extraction.parsed_captures(df).collect()
    assert [p["order_id"] for p in parsed] == ["00042"]


def test_densely_stored_pages_are_parsed_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(spreading, "PAGES_PER_TASK", 10)
    now = dt.datetime(2024, 1, 1)
    rows = [(k, 1, f"uuid-{k}", now, PAGE if k % 9 else None) for k in range(200)]
    spark.createDataFrame(rows, schemas.DETAIL_PAGES).coalesce(1).write.parquet(f"{scratch}/pages")
    pages = spark.read.parquet(f"{scratch}/pages")
    facts = extraction.page_facts(pages)
    assert pages.rdd.getNumPartitions() == 1 and facts.rdd.getNumPartitions() == 20
    assert {r["capture_id"] for r in facts.where("heading = 'Order #00042'").collect()} == {r[0] for r in rows if r[4]}


def test_pages_are_read_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "html": ["<a href='/orders/x'>1</a>"] * 1000})
    found = list(html_facts.link_batches([batch], ["page_id"]))
    assert max(b.num_rows for b in found) <= html_facts.PAGES_AT_ONCE
    assert [i for b in found for i in b["page_id"].to_pylist()] == list(range(1000))


def test_plain_tags_read_like_any_others(monkeypatch):
    odd = PAGE + "<script>if (a<b) x='</p><h1>#1</h1>'</script><P CLASS=x>a<br/>b</P ><a href=\"/orders/1?a=1&amp;b=2\" href=\"/orders/2\">c</a><p id=\"\">d<textarea><b></textarea>"
    pages = [PAGE, odd, odd[:-30], PAGE.replace("<", " <").upper()]
    read = lambda: [(detail_facts(p, "Customer ID", "customer-id-value"), order_links(p)) for p in pages]
    fast = read()
    for rule in ("parse_starttag", "parse_endtag"):
        monkeypatch.delattr(html_facts._TreeBuilder, rule)
    assert fast == read()


def test_pages_are_freed_without_garbage_collection():
    gc.collect()
    gc.disable()
    try:
        detail_facts(PAGE, "Customer ID", "customer-id-value")
        order_links(PAGE)
        assert not [o for o in gc.get_objects() if isinstance(o, html_facts.Element)]
    finally:
        gc.enable()
