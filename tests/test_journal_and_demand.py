"""The revenue journal as rows arrive, demand forecasts, and anonymous members, against loops over the rows."""

import datetime as dt
import math

import pytest

from tillpoint import jobs
from tillpoint.operators.catalog import open_database, quote
from tillpoint.plans import anonymous, journal
from tillpoint.sources.tables import read_table
from test_persons import _current_approved

PURCHASE = "purchase_id long, recorded_at timestamp_ntz, purchased_at timestamp_ntz, status string, list_price double"


def test_booked_entries_stay(spark):
    """A correction that arrives later adds an entry in its own month and touches no other."""
    at = lambda month, day=1: dt.datetime(2026, month, day)
    first = [(1, at(1), at(1), "Approved", 10.0), (1, at(1), at(1), "Approved", 10.0), (2, at(1), at(1), "Cancelled", 5.0)]
    later = [(1, at(2), at(1), "approved ", 8.0), (1, at(3), at(1), "Cancelled", 8.0), (2, at(3), at(2), "Approved", 5.0)]
    table = f"{quote(open_database(spark, 'journal'))}.revenue"
    post = lambda rows: sorted(map(tuple, journal.post_journal(spark, spark.createDataFrame(rows, PURCHASE), table).collect()))
    month = lambda number: dt.date(2026, number, 1)
    booked = post(first)
    assert booked == [(1, at(1), month(1), month(1), 1000)]
    assert post(first) == booked
    added = [(1, at(2), month(1), month(2), -200), (1, at(3), month(1), month(3), -800), (2, at(3), month(1), month(3), 500)]
    assert post(first + later) == sorted(booked + added)
    assert post(first + later) == sorted(booked + added)
    # A version between the two that are booked is out of date: revenue stays what the newest version says.
    assert post([*first, *later, (1, at(2, 9), at(1), "Approved", 99.0)]) == sorted(booked + added)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_forecasts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    purchases = read_table(spark, data_dir, "purchases").collect()
    newest = max(p.purchased_at for p in purchases).date()
    monday = lambda day: day - dt.timedelta(days=day.weekday())
    last = monday(newest + dt.timedelta(days=1)) - dt.timedelta(days=7)
    sold = {}
    for p in _current_approved(purchases):
        week = monday(p.purchased_at.date())
        if week <= last:
            weeks = sold.setdefault(p.product_id, {})
            weeks[week] = weeks.get(week, 0) + 1
    want = {}
    for product, weeks in sold.items():
        n = (last - min(weeks)).days // 7 + 1
        series = [weeks.get(min(weeks) + dt.timedelta(days=7 * i), 0) for i in range(n)]
        fits = []
        for tenths in range(1, 10):
            forecast, squares = series[0], 0
            for count in series[1:]:
                squares += (count - forecast) ** 2
                forecast += tenths / 10 * (count - forecast)
            if n > 1:
                fits.append((squares / (n - 1), forecast))
        if fits:
            error, forecast = next(f for f in fits if f[0] - min(fits)[0] <= 1e-6)
            want[product] = n, last + dt.timedelta(days=7), forecast, math.sqrt(error)
    got = {r.product_id: tuple(r)[1:] for r in jobs.forecast_product_demand(spark, data_dir).collect()}
    assert got.keys() == want.keys() and want
    for product, row in want.items():
        assert got[product][:2] == row[:2] and got[product][2:] == pytest.approx(row[2:])


def test_published_members_hide_among_others(spark, sf_small):
    members = anonymous.described_members(read_table(spark, sf_small, "members"))
    anonymous.check_group_sizes(members)
    assert members.count() == members.select("member_id").distinct().count() > 0
    with pytest.raises(RuntimeError, match="fewer than"):
        anonymous.check_group_sizes(members.limit(3))
    known = anonymous.with_pseudonyms(members)
    assert known.select("pseudonym").distinct().count() == known.count()
    bought = anonymous.published_purchases(read_table(spark, sf_small, "purchases"), known)
    assert not {"member_id", "purchase_id", "purchased_at"} & set(bought.columns)
    groups = jobs.publish_anonymous_sales(spark, sf_small).agg({"n_purchases": "sum"}).first()[0]
    assert bought.count() == groups
