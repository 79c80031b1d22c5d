"""Time from registration to first purchase, on hand-built rows with edge cases."""

import datetime as dt

from tillpoint.plans import membership

PURCHASES = (
    "purchase_id long, member_id long, product_id long, purchased_at timestamp_ntz, recorded_at timestamp_ntz, "
    "online_order boolean, status string, brand string, product_line string, product_class string, "
    "product_size string, list_price double, standard_cost double"
)


def _buy(pid, member, at, status="Approved", recorded=None):
    return (pid, member, 1, at, recorded or at, True, status, "b", None, None, None, 10.0, None)


def test_delays_per_registration_month(spark):
    jan = dt.datetime(2025, 1, 10, 8)
    members = spark.createDataFrame(
        [(1, jan), (2, jan + dt.timedelta(days=5)), (3, jan + dt.timedelta(days=6)), (4, dt.datetime(2025, 2, 1))],
        "member_id long, created_at timestamp_ntz",
    )
    purchases = spark.createDataFrame(
        [
            _buy(1, 1, jan + dt.timedelta(days=3, hours=20)),
            _buy(2, 1, jan + dt.timedelta(days=40)),
            # Member 2 bought two days before registering.
            _buy(3, 2, jan + dt.timedelta(days=3)),
            # Member 3's only purchase was cancelled in its later version.
            _buy(4, 3, jan + dt.timedelta(days=7)),
            _buy(4, 3, jan + dt.timedelta(days=7), status="Cancelled", recorded=jan + dt.timedelta(days=9)),
        ],
        PURCHASES,
    )
    got = {r.registration_month: r for r in membership.time_to_first_purchase(members, purchases).collect()}
    january = got[dt.date(2025, 1, 1)]
    assert (january.n_members, january.n_buyers, january.n_bought_before_registration) == (3, 2, 1)
    # Delays in calendar days: 4 (10 Jan 08:00 to 14 Jan 04:00) and -2.
    assert january.median_days_to_first == 1.0 and january.avg_days_to_first == 1.0
    february = got[dt.date(2025, 2, 1)]
    assert (february.n_members, february.n_buyers, february.median_days_to_first) == (1, 0, None)
