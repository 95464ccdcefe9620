"""Merged distinct counts against counting the lines again. All sales are made up."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from ordermend.sources.sales_cube import SalesCube, with_all_periods

SCHEMA = "order_id string, customer_email string, ordered_at timestamp_ntz, country string, quantity int, line_total decimal(12,2)"


def made_lines(n, seed, start):
    draw = random.Random(seed)
    return [(draw.choice(["", f"O{draw.randint(0, n)}"]), f"c{draw.randint(0, n // 8)}", start + timedelta(days=draw.randint(0, 200)),
             draw.choice(["Spain", "Poland", "Ukraine"]), draw.randint(1, 3), Decimal(draw.randint(0, 999)) / 100) for _ in range(n)]


def counted(lines):
    return (sum(r[5] for r in lines), sum(r[4] for r in lines), len({r[0] for r in lines}), len({r[1] for r in lines}))


def test_any_selection_equals_counting_again(spark, tmp_path):
    cube = SalesCube(spark, str(tmp_path))
    lines = made_lines(900, 1, datetime(2024, 1, 1))
    late = [("O1", "new@example.com", datetime(2024, 2, 3), "Spain", 1, Decimal("5.00"))]
    cube.add(spark.createDataFrame(lines, SCHEMA), 0)
    untouched = {r["bucket"]: r["attempt"] for r in cube.ledger.entries("sets")}
    cube.add(spark.createDataFrame(late, SCHEMA), 1)
    cube.add(spark.createDataFrame(late, SCHEMA), 1)  # a repeated batch
    assert [r["bucket"] for r in cube.ledger.entries("sets") if r["batch_id"] == 1] == [2024 * 12 + 2] and len(untouched) >= 7
    lines += late
    assert tuple(cube.totals().first()) == counted(lines)
    some = lambda cells: cells.where("month BETWEEN '2024-02-01' AND '2024-04-01' AND country <> 'Poland'")
    assert tuple(cube.totals(select=some).first()) == counted([r for r in lines if 2 <= r[2].month <= 4 and r[3] != "Poland"])
    starts = {"month": lambda d: date(d.year, d.month, 1), "quarter": lambda d: date(d.year, (d.month - 1) // 3 * 3 + 1, 1), "year": lambda d: date(d.year, 1, 1), "all": lambda d: None}
    groups = {}
    for r in lines:
        for period, start in starts.items():
            for area in (r[3], "all"):
                groups.setdefault((period, start(r[2]), area), []).append(r)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube.totals(["period", "period_start", "area"], with_all_periods).collect()}
    assert got == {key: counted(own) for key, own in groups.items()}


def test_no_lines(spark, tmp_path):
    cube = SalesCube(spark, str(tmp_path))
    cube.add(spark.createDataFrame([], SCHEMA), 0)
    assert cube.totals(["country"]).collect() == []
