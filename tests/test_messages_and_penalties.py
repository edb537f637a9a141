"""Messages linked to late deliveries, and contract penalties, worked out by hand and by plain loops."""

import datetime as dt
import random

from supplyscope.operators.engagement import contract_delay_penalties, late_delivery_messages
from tests.tables import D, make, order


def test_message_links_equal_a_plain_search(spark):
    rng = random.Random(4)

    def day():
        return D(2025, 1, 1) + dt.timedelta(days=rng.randrange(60))

    orders = [order(f"P{k:03}", f"S{rng.randrange(4)}", expected=rng.choice([day(), None]), actual=rng.choice([day(), None])) for k in range(200)]
    messages = [dict(comm_id=f"C{k}", supplier_id=f"S{rng.randrange(6)}", comm_date=rng.choice([day(), day(), None])) for k in range(200)]
    expected = set()
    for m in messages:
        late = [
            (-o["actual_delivery"].toordinal(), -(o["actual_delivery"] - o["expected_delivery"]).days, o["po_id"], o)
            for o in orders
            if o["supplier_id"] == m["supplier_id"] and o["expected_delivery"] and o["actual_delivery"] and m["comm_date"]
            and o["expected_delivery"] < o["actual_delivery"] <= m["comm_date"]
        ]
        link = (None,) * 4
        if late:
            _, delay, po_id, o = min(late, key=lambda x: x[:3])
            link = (po_id, o["actual_delivery"], -delay, (m["comm_date"] - o["actual_delivery"]).days)
        expected.add((m["comm_id"], m["supplier_id"], m["comm_date"], *link))
    found = late_delivery_messages(make(spark, "communications", messages + messages[:9]), make(spark, "purchase_orders", orders + orders[:50])).collect()
    assert len(found) == 200 and {tuple(r) for r in found} == expected
    assert sum(r.po_id is not None for r in found) > 50


def test_penalties(spark):
    def contract(name, clause, days=10, supplier="S1", start=D(2025, 1, 1), end=D(2025, 12, 31)):
        return dict(contract_id=name, supplier_id=supplier, start_date=start, end_date=end, sla_lead_time_days=days, penalty_clause=clause)

    terms = [
        contract("weekly", "1.5% of order value per week of delay"),
        contract("daily", "Up to 2% PER DAY OF DELAY", days=24),
        contract("words", "Credit note for each rejected batch", days=1),
        contract("no rate", "per week of delay 3%", days=1),
        contract("old", "90% per day of delay", end=D(2025, 1, 31), start=D(2024, 1, 1)),
        contract("other", "3% per day of delay", supplier="S2", days=None),
    ]
    day = D(2025, 3, 1)
    orders = [order(name, "S1", day, actual=day + dt.timedelta(days=lead)) for name, lead in (("two weeks", 24), ("on time", 10), ("a month", 40))]
    orders += [order("no price", "S1", day, actual=day + dt.timedelta(days=11), unit_price=None), order("open", "S1", day, status="Pending"), order("S2's", "S2", day, actual=D(2025, 12, 1))]
    found = {r.po_id: r for r in contract_delay_penalties(make(spark, "purchase_orders", orders + orders[:2]), make(spark, "contracts", terms + terms[:1])).collect()}
    assert set(found) == {"two weeks", "a month", "no price"}
    two, month, bare = found["two weeks"], found["a month"], found["no price"]
    assert (two.contract_id, two.days_over, round(two.penalty_pct, 9), round(two.penalty, 9)) == ("weekly", 14, 3.0, 30.0)
    # 30 days at 1.5 % a week are 6.4 %, 16 days at 2 % a day are 32 %.
    assert (month.contract_id, month.days_over, round(month.penalty_pct, 9)) == ("daily", 16, 32.0)
    assert (bare.days_over, bare.penalty) == (1, None)
