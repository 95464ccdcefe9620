"""Every column of the reports over clean lines, against plain Python. All sales are made up."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ordermend.operators import reports as R

SCHEMA = ("src_row long, order_id string, ordered_at timestamp_ntz, status string, customer_email string, customer_name string, "
          "country string, sku string, product_name string, category string, quantity int, unit_price decimal(10,2), line_total decimal(12,2)")
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]


def made_sales():
    draw = random.Random(2)
    rows = []
    for n in range(400):
        order = draw.randint(1, 150)
        product, quantity = draw.randint(1, 12), draw.randint(1, 4)
        price = Decimal(draw.choice([0, 5, 10, 10, 33])) + Decimal(draw.choice(["0.00", "0.05"]))
        rows.append((n, f"O{order}", datetime(2024, 1, 1) + timedelta(hours=draw.randint(0, 5000)), draw.choice(["paid", "new", "cancelled"]),
                     f"c{min(order, 40) if draw.random() < 0.9 else n}@example.com", draw.choice([None, "Ann", "Bo"]), draw.choice(["Spain", "Poland", "Ukraine"]),
                     f"S{product}", f"Product {product}", f"Category {product % 3}", quantity, price, quantity * price))
    return rows + [(900, "", datetime(2030, 1, 1), "paid", "free@example.com", None, "Czechia", "S99", "Gift", "Gifts", 1, Decimal("0.00"), Decimal("0.00"))]


SALES = [dict(zip(COLUMNS, row)) for row in made_sales()]
VALID = [s for s in SALES if s["status"] != "cancelled"]


def rounded(numerator, denominator, digits=2):
    return (Decimal(numerator) / Decimal(denominator)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP) if denominator else None


def grouped(*names):
    groups = defaultdict(list)
    for sale in VALID:
        groups[tuple(sale[n] for n in names)].append(sale)
    return groups.items()


def total(sales, name="line_total"):
    return sum(s[name] for s in sales)


def distinct(sales, name):
    return len({s[name] for s in sales})


@pytest.fixture(scope="module")
def valid(spark):
    return R.valid_sales(spark.createDataFrame(made_sales(), SCHEMA).repartition(3))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_valid_sales(valid):
    assert rows(valid) == {tuple(s.values()) for s in VALID}


def test_category_sales(valid):
    assert rows(R.category_sales(valid)) == {
        (*key, total(s), total(s, "quantity"), distinct(s, "order_id"), rounded(100 * total(s), total(VALID))) for key, s in grouped("category")}


def test_product_ranking(valid):
    in_category = defaultdict(list)
    for (category, _, _), s in grouped("category", "sku", "product_name"):
        in_category[category].append(total(s))
    want = set()
    for key, s in grouped("category", "sku", "product_name"):
        others = in_category[key[0]]
        want.add((*key, total(s, "quantity"), total(s), 1 + len({r for r in others if r > total(s)}), rounded(100 * total(s), sum(others))))
    assert rows(R.product_ranking(valid)) == want


def test_country_sales(valid):
    assert rows(R.country_sales(valid)) == {
        (*key, distinct(s, "customer_email"), distinct(s, "order_id"), total(s), rounded(total(s), distinct(s, "order_id")),
         rounded(100 * total(s), total(VALID))) for key, s in grouped("country")}


def summary():
    for (email,), s in grouped("customer_email"):
        orders, dates = distinct(s, "order_id"), [x["ordered_at"].date() for x in s]
        segment = "1 one-time" if orders == 1 else "2 repeat (2-5 orders)" if orders <= 5 else "3 loyal (6+ orders)"
        yield (email, max((x["customer_name"] for x in s if x["customer_name"]), default=None), max(x["country"] for x in s), orders, total(s),
               min(dates), max(dates), segment)


def test_customer_summary_and_segments(valid):
    people = set(summary())
    assert {p[-1] for p in people} == {"1 one-time", "2 repeat (2-5 orders)", "3 loyal (6+ orders)"}
    assert rows(R.customer_summary(valid)) == people
    want = set()
    for segment in {p[-1] for p in people}:
        own = [p for p in people if p[-1] == segment]
        revenue = sum(p[4] for p in own)
        want.add((segment, len(own), sum(p[3] for p in own), revenue, rounded(100 * len(own), len(people)), rounded(100 * revenue, total(VALID))))
    assert rows(R.customer_segments(R.customer_summary(valid))) == want


def test_monthly_kpis(valid):
    months = sorted((date(y, m, 1), [s for s in VALID if (s["ordered_at"].year, s["ordered_at"].month) == (y, m)])
                    for y, m in {(s["ordered_at"].year, s["ordered_at"].month) for s in VALID})
    want, before = set(), None
    for month, s in months:
        growth = rounded(100 * (total(s) - before), before, 1) if before is not None else None
        want.add((month, total(s), distinct(s, "order_id"), total(s, "quantity"), distinct(s, "customer_email"), rounded(total(s), distinct(s, "order_id")), growth))
        before = total(s)
    assert rows(R.monthly_kpis(valid)) == want


def test_estimates_are_close(valid):
    """Revenue is exact; distinct counts are within five standard deviations."""
    exact = {r["country"]: r for r in R.country_sales(valid).collect()}
    for r in R.approx_country_customers(valid).collect():
        assert r["revenue"] == exact[r["country"]]["revenue"]
        for name in ("customers", "orders"):
            assert abs(r[f"approx_{name}"] - exact[r["country"]][name]) <= max(1, 0.05 * exact[r["country"]][name])
