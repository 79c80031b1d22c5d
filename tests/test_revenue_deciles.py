"""Revenue deciles on hand-built rows: uneven group sizes, ties and the walk-in account."""

import datetime as dt

from tillpoint.plans import sales

SCHEMA = (
    "purchase_id long, member_id long, product_id long, purchased_at timestamp_ntz, recorded_at timestamp_ntz, "
    "online_order boolean, status string, brand string, product_line string, product_class string, "
    "product_size string, list_price double, standard_cost double"
)


def test_deciles_split_23_members_and_leave_out_walk_in(spark):
    at = dt.datetime(2025, 3, 1)
    # Member m spends m dollars, except members 22 and 23 who tie at 22 dollars.
    spend = {m: float(m) for m in range(1, 22)} | {22: 22.0, 23: 22.0}
    rows = [(m, m, 1, at, at, True, "Approved", "b", None, None, None, v, None) for m, v in spend.items()]
    rows.append((99, 1000000, 1, at, at, True, "Approved", "b", None, None, None, 5000.0, None))
    got = sorted(sales.revenue_concentration_deciles(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [r.n_members for r in got] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    # Decile 1: the two 22-dollar members and member 21; decile 10: members 1 and 2.
    assert got[0].revenue_cents == 6500 and got[-1].revenue_cents == 300
    total = sum(spend.values()) * 100
    assert abs(got[0].revenue_share - 6500 / total) < 1e-12
    assert abs(got[-1].cumulative_share - 1.0) < 1e-12
