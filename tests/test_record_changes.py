"""Numbering the copies of landed records."""

import datetime as dt

from vialflow.operators import audit
from vialflow.plans.entities import DISTRIBUTION_CENTERS, LANDED_FILE, LANDED_TS


def landed_centers(spark):
    """Copies made up for the test: one record in every second row, others a few times."""
    start = dt.datetime(2024, 1, 1)
    rows = [("DC1" if k % 2 else f"DC{k % 7}", None if k % 5 == 0 else f"name {k % 3}", "FR", "EU", str(k % 4),
             f"file{k % 6}", start + dt.timedelta(minutes=7 * (k % 40))) for k in range(200)]
    names = ", ".join(f"{c} string" for c in DISTRIBUTION_CENTERS.column_names)
    return spark.createDataFrame(rows, f"{names}, {LANDED_FILE} string, {LANDED_TS} timestamp")


def test_often_repeated_records_have_the_same_changes(spark, monkeypatch):
    landed = landed_centers(spark)
    plain = sorted(map(tuple, audit.record_changes(landed, DISTRIBUTION_CENTERS).collect()), key=repr)
    assert len(plain) > 100
    for copies, records in ((10, 1), (10, 1000), (0, 1000)):
        monkeypatch.setattr(audit, "MANY_COPIES", copies)
        monkeypatch.setattr(audit, "MOST_SENT", records)
        assert sorted(map(tuple, audit.record_changes(landed, DISTRIBUTION_CENTERS).collect()), key=repr) == plain
