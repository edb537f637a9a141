"""Price breaks are found in the month they happen; steady drift has none."""

import datetime as dt

import numpy as np

from supplyscope.operators.prices import material_price_breaks, segments
from tests.tables import D, make, order


def priced(material, prices, first=2023 * 12):
    rows = []
    for k, price in enumerate(prices):
        if price:
            day = dt.date((first + k) // 12, (first + k) % 12 + 1, 3)
            # The median of three orders is the middle price; a repeated row counts once.
            rows += [order(f"{material}{k}{n}", material_name=material, order_date=day, unit_price=p) for n, p in enumerate((price, price * 0.5, price * 50))]
            rows.append(rows[-1])
    return rows


def test_breaks_and_drift(spark):
    drift = [100 * 1.01**k for k in range(30)]
    jump = drift[:14] + [2 * p for p in drift[14:]]
    gap = [*jump[:5], None, None, *jump[7:]]
    po = make(spark, "purchase_orders", priced("drift", drift) + priced("jump", jump) + priced("gap", gap) + priced("brief", drift[:11]) + [order("x", material_name="none", unit_price=0.0)])
    found = {}
    for r in material_price_breaks(po).orderBy("material_name", "from_month").collect():
        found.setdefault(r.material_name, []).append(r)
    yearly = 100 * (1.01**12 - 1)
    assert set(found) == {"drift", "jump", "gap"}
    (steady,) = found["drift"]
    assert (steady.from_month, steady.to_month, steady.n_months, steady.is_break) == (D(2023, 1, 1), D(2025, 6, 1), 30, False)
    assert all(abs(r.yearly_change_pct - yearly) < 1e-6 for rows in found.values() for r in rows)
    assert [(r.from_month, r.n_months, r.is_break) for r in found["jump"]] == [(D(2023, 1, 1), 14, False), (D(2024, 3, 1), 16, True)]
    assert [(r.from_month, r.n_months, r.is_break) for r in found["gap"]] == [(D(2023, 1, 1), 12, False), (D(2024, 3, 1), 16, True)]


def plain_segments(x, y):
    def error(a, b):
        return float(np.sum((np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b]) - y[a:b]) ** 2))

    def cut(a, b):
        n = b - a
        if n < 12:
            return [(a, b)]
        both, k = min((error(a, k) + error(k, b), k) for k in range(a + 6, b - 5))
        one = error(a, b)
        return cut(a, k) + cut(k, b) if one - both > 24 * both / (n - 4) and one / n > 0.0001 else [(a, b)]

    return cut(0, len(x))


def test_segments_equal_plain_least_squares():
    rng = np.random.default_rng(2)
    several = 0
    for _ in range(60):
        x = np.sort(rng.choice(60, rng.integers(12, 45), replace=False)).astype(float)
        y = 4 + np.cumsum(rng.random(len(x)) < 0.08) * rng.normal(0, 0.4) + rng.normal(0, 0.03, len(x))
        assert segments(x, y) == plain_segments(x, y)
        several += len(segments(x, y)) > 1
    assert several > 15
