"""Refunds pair one to one with charges that are equal but for the sign of their money."""

from __future__ import annotations

from collections import Counter

from meterlake.operators.refunds import MONEY, match_refunds, standing_trips
from meterlake.sources.schema import RAW_COLUMNS, RAW_SCHEMA

NAN = float("nan")


def trip(total, vendor=1, **values):
    """A raw trip made up for the test; money columns that are not given are 0."""
    row = dict.fromkeys(RAW_COLUMNS) | dict.fromkeys(MONEY, 0.0) | {"VendorID": vendor, "total_amount": total} | values
    return tuple(row[c] for c in RAW_COLUMNS)


def test_pairs_and_standing_trips(spark):
    rows = [
        trip(10.0), trip(10.0), trip(10.0), trip(-10.0, extra=-0.0), trip(-10.0),  # two of three charges are reversed
        trip(7.0, 2), trip(-7.0, 2), trip(-7.0, 2),  # a refund too many
        trip(5.0, 3, extra=1.0), trip(-5.0, 3, extra=1.0),  # the extra is not refunded, so they don't match
        trip(4.0, 4, extra=NAN), trip(-4.0, 4, extra=NAN),
        trip(0.0, 5), trip(None, 5), trip(NAN, 5),
    ]
    trips = spark.createDataFrame(rows, RAW_SCHEMA)
    found = Counter((r.VendorID, r.total_amount, r.refunds, r.charges, r.reversed) for r in match_refunds(trips).collect())
    assert found == Counter([(1, 10.0, 2, 3, 2), (2, 7.0, 2, 1, 1), (3, 5.0, 1, 0, 0), (4, 4.0, 1, 1, 1)])
    left = Counter((r.VendorID, str(r.total_amount), r.extra) for r in standing_trips(trips).collect())
    assert left == Counter([
        (1, "10.0", 0.0), (2, "-7.0", 0.0), (3, "5.0", 1.0), (3, "-5.0", 1.0), (5, "0.0", 0.0), (5, "None", 0.0), (5, "nan", 0.0),
    ])
