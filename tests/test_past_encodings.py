"""Encodings from earlier listings only, against a row-by-row count.  All rows are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from rentsignal.operators.past_encodings import point_in_time

SCHEMA = "row_id int, manager_id string, received_at timestamp, label double, block string"


def by_hand(rows: list[tuple]) -> dict[int, tuple]:
    found = {}
    for row_id, manager, time, _, _ in rows:
        past: dict = {}
        for _, other, earlier, label, _ in rows:
            if earlier is None and time is not None or None not in (earlier, time) and earlier < time:
                past.setdefault(other, []).append(label)
        means = [sum(x) / len(x) for x in past.values()]
        own = past.get(manager)
        score = sum(own) / len(own) if own else sum(means) / len(means) if means else None
        found[row_id] = (len(own or []), score, bool(own))
    return found


@pytest.mark.parametrize("rows_per_block", [7, 100_000])
def test_rows_see_only_earlier_rows(spark, rows_per_block):
    draw = random.Random(2)
    start = datetime(2025, 1, 1)
    rows = []
    for i in range(400):
        # One manager has a third of the rows; many rows share a time.
        manager = draw.choice(["hot", None, *"abcdefghijklmnopqrst"]) if i % 3 else "hot"
        rows.append((i, manager, start + timedelta(hours=draw.randrange(60)), float(draw.randrange(3)), "x"))
    rows.append((400, "a", None, 2.0, "x"))
    df = spark.createDataFrame(rows, SCHEMA).drop("block").repartition(5)
    got = {r["row_id"]: r for r in point_in_time(df, {"manager": "manager_id"}, rows_per_block=rows_per_block).collect()}
    want = by_hand(rows)
    assert got.keys() == want.keys()
    for row_id, (seen, score, own) in want.items():
        r = got[row_id]
        assert r["manager_seen"] == seen and (r["manager_code"] == -1) != own
        assert r["manager_score"] == (None if score is None else pytest.approx(score, abs=1e-12))


def test_later_labels_change_nothing(spark):
    rows = [(i, "ab"[i % 2], datetime(2025, 1, 1 + i), float(i % 3), "x") for i in range(20)]
    changed = [(*r[:3], 2.0 - r[3], "x") if r[0] >= 10 else r for r in rows]
    first, second = (
        {r["row_id"]: tuple(r) for r in point_in_time(spark.createDataFrame(x, SCHEMA).drop("block"), {"manager": "manager_id"}).drop("label").where("row_id <= 10").collect()}
        for x in (rows, changed)
    )
    assert first == second


def test_no_rows(spark):
    assert point_in_time(spark.createDataFrame([], SCHEMA).drop("block"), {"manager": "manager_id"}).count() == 0
