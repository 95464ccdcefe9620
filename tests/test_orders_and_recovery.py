"""Linked order tables, recovered rejects and products bought together, against plain Python."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from conftest import data_dir
from fixtures import AS_OF, master, raw_of, row
from ordermend.operators import baskets as B
from ordermend.operators import cleanup as CL
from ordermend.operators import diagnostics as D
from ordermend.operators.recovery import recover_rejects
from ordermend.operators.reports import valid_sales
from ordermend.plans import cleanup_jobs as J
from ordermend.plans.runtime import read_master
from ordermend.sources.store import TableStore


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_linked_tables(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path))
    orders = J.normalize_export(spark, folder, store=store)
    result = J.cleanup_result(spark, folder)
    groups, lost = defaultdict(list), {r["order_id"]: r["lost_lines"] for r in D.partially_rejected_orders(result.stage).collect()}
    for r in sorted(result.clean.collect(), key=lambda r: r["src_row"]):
        groups[r["order_id"]].append(r)
    common = lambda rows, field: Counter(r[field] for r in rows).most_common(1)[0][0]  # equally common ones keep their order
    want = {(o, *[common(rows, f) for f in ("customer_email", "status", "ordered_at", "country")], len(rows), sum(r["quantity"] for r in rows),
             sum(r["line_total"] for r in rows), lost.get(o, 0)) for o, rows in groups.items()}
    assert set(map(tuple, orders.collect())) == want
    customers, lines = store.read("sales_customers"), store.read("sales_order_lines")
    assert lines.join(orders, "order_id").count() == lines.count() == result.clean.count()
    assert orders.join(customers, "customer_email").count() == orders.count() and customers.count() == len({w[1] for w in want})


def test_recovered_rejects_by_hand(spark):
    """Made-up lines, of which each repair wins back one."""
    day = {"order_date": "2024-05-05 10:00:00"}
    rows = [
        row(1), row(2, sku="OLD", product_name=" DESK lamp"), row(3, sku="OLD", product_name="Other"), row(4, sku="OLD", product_name=None),
        row(5, country="Utopia"), row(6, customer_email="two@example.com"), row(7, customer_email="two@example.com", country="Spain"),
        row(8, customer_email="two@example.com", country=None), row(9, **day), row(10, order_id=None, **day), row(11, order_id=None, quantity="9"),
        row(12, order_id="O5", country="Utopia", sku="OLD"), row(13, order_id="O5", country="Utopia"), row(14, order_id="", quantity="0", country=None),
        row(15, customer_email="c@example.com"), row(16, customer_email="c@example.com", order_id=None, quantity="7")]
    stage = CL.cleanup(raw_of(spark, rows), master(spark), AS_OF).stage
    got = {r["src_row"]: r for r in recover_rejects(stage, master(spark), AS_OF).collect()}
    # Row 11 has the time of many orders, row 13 repeats row 5 exactly.
    assert sorted(got) == [2, 5, 10, 12, 16]
    assert (got[2]["sku"], got[2]["product_name"], got[2]["reason"]) == ("SKU-1", "Desk lamp", "SKU not in product master")
    assert (got[5]["country"], got[10]["order_id"], got[16]["order_id"]) == ("Poland", "O9", "O15")


def test_recovered_rejects_of_an_export(spark, folder):
    """Every row again in plain Python."""
    stage, products = J.cleanup_result(spark, folder).stage, read_master(spark, folder)
    rows, known = stage.collect(), products.df.collect()
    by_sku, by_name, countries, orders = {p["sku"]: p for p in known}, defaultdict(set), defaultdict(set), defaultdict(set)
    for p in known:
        by_name[p["product_name"].strip(" ").lower()].add(p["sku"])
    for r in rows:
        if r["email_final"] is not None:
            countries[r["email_final"]].add(r["country_n"])
            if r["ordered_at"] and r["order_id"]:
                orders[r["email_final"], r["ordered_at"]].add(r["order_id"])
    only = lambda values: next(iter(values)) if len(values := values - {None}) == 1 else None
    want = {}
    for r in rows:
        if r["reason"] in ("SKU not in product master", "country not recognized", "order id missing"):
            name = r["product_name"]
            sku = r["sku"] if r["sku"] in by_sku else only(by_name[name.strip(" ").lower()]) if name is not None else None
            country = r["country_n"] or only(countries[r["email_final"]])
            order = r["order_id"] if r["order_id"] is not None else only(orders[r["email_final"], r["ordered_at"]])
            fine = r["qty_n"] and r["price_n"] is not None and r["status_n"] in ("new", "paid", "shipped", "delivered", "cancelled") and r["email_final"]
            if sku and country and order is not None and fine and r["qty_n"] * r["price_n"] < 10 ** 10:
                want[r["src_row"]] = (sku, country, order, r["reason"])
    got = {r["src_row"]: (r["sku"], r["country"], r["order_id"], r["reason"]) for r in recover_rejects(stage, products).collect()}
    assert got == want and len(got) > 0


def test_bought_together(spark, folder):
    valid = valid_sales(J.cleanup_result(spark, folder).clean)
    baskets = defaultdict(set)
    for r in valid.where("order_id <> ''").select("order_id", "sku").collect():
        baskets[r["order_id"]].add(r["sku"])
    alone = Counter(s for skus in baskets.values() for s in skus)
    pairs = Counter(p for skus in baskets.values() for p in combinations(sorted(skus), 2))
    got = {tuple(r)[:5]: r["lift"] for r in B.bought_together(valid).collect()}
    assert got.keys() == {(a, b, n, alone[a], alone[b]) for (a, b), n in pairs.items()}
    assert all(lift == pytest.approx(n * len(baskets) / (a * b)) for (_, _, n, a, b), lift in got.items())
