"""Retention, quantity, revenue and format reports against plain Python, and merging a delivery."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median_low

import pytest

from conftest import data_dir
from ordermend.functions import rules
from ordermend.operators import diagnostics as D
from ordermend.operators import reports as R
from ordermend.plans import cleanup_jobs as J
from ordermend.plans import delivery_jobs


def percent(part, whole):
    return (100 * Decimal(part) / Decimal(whole)).quantize(Decimal("0.01"), ROUND_HALF_UP) if whole else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cleaned(request, spark):
    result = J.cleanup_result(spark, data_dir(request.param))
    valid = R.valid_sales(result.clean)
    return result.stage, valid, valid.collect()


def test_customer_retention(cleaned):
    _, valid, lines = cleaned
    first, seen, revenue = {}, defaultdict(set), Counter()
    number = lambda r: r["ordered_at"].year * 12 + r["ordered_at"].month
    for r in lines:
        first[r["customer_email"]] = min(number(r), first.get(r["customer_email"], 10 ** 6))
    for r in lines:
        cohort = first[r["customer_email"]]
        seen[cohort, number(r) - cohort].add(r["customer_email"])
        revenue[cohort, number(r) - cohort] += r["line_total"]
    wanted = {(*k, len(v), revenue[k], percent(len(v), len(seen[k[0], 0]))) for k, v in seen.items()}
    got = [(r["cohort"].year * 12 + r["cohort"].month, *r[1:]) for r in R.customer_retention(valid).collect()]
    assert len(got) == len(wanted) and set(got) == wanted


@pytest.mark.parametrize("factor", [3, 100])
def test_implausible_quantities(cleaned, factor):
    _, valid, lines = cleaned
    quantities, months = defaultdict(list), Counter()
    for r in lines:
        quantities[r["sku"]].append(r["quantity"])
        months[r["ordered_at"].strftime("%Y-%m")] += r["line_total"]
    typical = {sku: median_low(q) for sku, q in quantities.items()}
    wanted = Counter(
        (r["src_row"], r["order_id"], r["sku"], r["quantity"], typical[r["sku"]], r["line_total"],
         percent(r["line_total"], months[r["ordered_at"].strftime("%Y-%m")]))
        for r in lines if r["quantity"] > factor * typical[r["sku"]])
    assert Counter(map(tuple, D.implausible_quantities(valid, factor).collect())) == wanted


def test_revenue_bridge(cleaned):
    stage, _, lines = cleaned
    steps = {r["step"]: r[1:] for r in D.revenue_bridge(stage).collect()}
    total = steps.pop("raw export")
    assert total == tuple(map(sum, zip(*steps.values()))) and total[0] == stage.count()
    assert steps["reported revenue"] == (len(lines), 0, sum(r["line_total"] for r in lines))
    empty = D.revenue_bridge(stage.limit(0)).collect()
    assert [tuple(r) for r in empty] == [("raw export", 0, 0, Decimal("0.00"))]


def test_profile_text_formats(spark):
    raw = J.read_raw(spark, data_dir("odd"))
    groups = defaultdict(list)
    for r in raw.collect():
        for name in rules.EXPORT_COLUMNS:
            text = r[name]
            shape = text and re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]", "9", text)))
            groups[name, shape].append((r["src_row"], text))
    wanted = {(*k, len(v), *min(v, key=lambda x: (x[0], x[1] or ""))) for k, v in groups.items()}
    got = list(map(tuple, D.profile_text_formats(raw).collect()))
    assert len(got) == len(wanted) and set(got) == wanted


def test_merged_delivery_replaces_the_named_tables(spark):
    folder = data_dir("sf0.001")
    J.cleanup_export(spark, folder)
    alone = spark.table("sales_lines").count()
    months = delivery_jobs.merge_delivery(spark, folder).collect()
    merged = spark.table("sales_lines")
    assert merged.count() > alone
    assert merged.count() + spark.table("rejects").count() == (
        J.read_raw(spark, folder).count() + delivery_jobs.load_export_files(spark, folder).count())
    assert sum(r["revenue_after"] for r in months) == sum(r["line_total"] for r in R.valid_sales(merged).collect())
    assert all(r["revenue_change"] == r["revenue_after"] - r["revenue_before"] for r in months)
    assert spark.table("monthly_kpis").count() == len([r for r in months if r["orders_after"]])
