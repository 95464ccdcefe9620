"""Suggestions, linked customers, column rules and price levels, against plain comparisons of all pairs."""

import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import data_dir
from fixtures import  row
from ordermend.functions import rules
from ordermend.operators import diagnostics as D
from ordermend.operators import matching as M
from ordermend.operators import reports as R
from ordermend.plans.cleanup_jobs import cleanup_result
from ordermend.plans.runtime import read_master, read_raw


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(value, standards):
    at = {s: distance(value.strip(" ").lower(), s.strip(" ").lower()) for s in standards}
    best = [s for s in standards if at[s] == min(at.values())]
    return min(best), min(at.values()), len(best)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggested_mappings(spark, folder):
    raw, master = read_raw(spark, data_dir(folder)), read_master(spark, data_dir(folder))
    standards = {"status": rules.STATUSES, "country": rules.COUNTRIES, "sku": [r["sku"] for r in master.df.collect()]}
    want = {(r[0], r[1]): (r[2], *nearest(r[1], standards[r[0]])) for r in D.unmapped_values(raw).collect() if (r[1] or "").strip(" ")}
    want |= {("sku", r[0]): (r[1], *nearest(r[0], standards["sku"])) for r in D.unknown_skus(raw, master).collect() if (r[0] or "").strip(" ")}
    got = M.suggest_mappings(raw, master).collect()
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def test_nearest_values_of_any_length(spark):
    """Made-up texts around the length at which the index ends, in several blocks."""
    standards = ["", "a", "ab", "é", "x" * 22, "x" * 24, "x" * 25, "y" * 300, "Same", "same"]
    values = ["b", "abc", "x" * 21, "x" * 23, "x" * 26, "y" * 298, "SAME ", "zzzz", "e", "y" * 20_000]
    table = lambda texts, name: spark.createDataFrame([("c", t) for t in texts], f"column_name string, {name} string")
    got = {r["raw_value"]: (r["suggestion"], r["distance"], r["candidates"]) for r in
           M.nearest_values(table(values, "raw_value"), table(standards, "standard"), blocks=3).collect()}
    far = ("y" * 300, 19_700, 1)
    assert got == {v: nearest(v, standards) if len(v) < 1000 else far for v in values}


def plain_people(lines):
    names, orders = defaultdict(set), defaultdict(set)
    for email, name, order in lines:
        orders[email].add(order)
        if name:
            names[email].add(unicodedata.normalize("NFC", name).lower())
    person = {e: e for e in orders}

    def root(e):
        while person[e] != e:
            e = person[e]
        return e

    emails = sorted(orders)
    for i, a in enumerate(emails):
        for b in emails[i + 1:]:
            if abs(len(a) - len(b)) <= 1 and names[a] & names[b] and distance(a, b) == 1:
                person[root(a)] = root(b)
    groups = defaultdict(list)
    for e in emails:
        groups[root(e)].append(e)
    return {(e, min(own, key=lambda x: (-len(orders[x]), x)), len(own)) for own in groups.values() for e in own}


def test_linked_customers(spark):
    """Made-up customers: chains, substitutions, insertions, names in other forms of Unicode, none at all."""
    lines = [("ann@x.pl", "Ann", "1"), ("anne@x.pl", "ANN", "2"), ("anne@x.pl", "Ann", "3"), ("annie@x.pl", "ann", "4"), ("ann@x.pl", "Bo", "5"),
             ("bo@x.pl", "Bo", "1"), ("bo@y.pl", "Cy", "1"), ("zoe@x.pl", "Zoé", "1"), ("zoo@x.pl", "Zoé", "2"), ("a", None, "1"), ("b", None, "1"),
             ("c", "", "1"), ("d", "", "1"), ("aab", "Q", "1"), ("ab", "Q", "1"), ("b", "Q", "1"), ("ba", "Q", "1"), ("é", "Q", "1"), ("😀", "Q", "1")]
    got = M.linked_customers(spark.createDataFrame(lines, "customer_email string, customer_name string, order_id string")).collect()
    assert len(got) == len({r[0] for r in lines}) and set(map(tuple, got)) == plain_people(lines)


@pytest.fixture(scope="module")
def valid(spark):
    return R.valid_sales(cleanup_result(spark, data_dir("odd")).clean)


def test_linked_customers_of_an_export(valid):
    lines = [tuple(r) for r in valid.select("customer_email", "customer_name", "order_id").collect()]
    assert set(map(tuple, M.linked_customers(valid).collect())) == plain_people(lines)


def percent(part, whole):
    return (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP) if whole else None
