"""Spatial join, consecutive pairs and the jobs on them against plain loops; positions are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kestrel.functions.columns import hour_start
from kestrel.operators.consecutive import consecutive_pairs
from kestrel.operators.spatial import join_within
from kestrel.plans.network import cell_neighbour_load_balance, cloned_sim_suspects


def km(a, b):
    (la, lo), (lb, ob) = ((math.radians(x), math.radians(y)) for x, y in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - ob) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def positions():
    """Towns at the equator, at both poles and across 180 degrees."""
    rng = random.Random(2)
    towns = [(0.0, 0.0), (45.3, 22.2), (89.99, 10.0), (-89.995, 0.0), (12.0, 179.995), (-60.0, -179.99)]
    found = []
    for lat, lon in towns:
        for _ in range(40):
            a = max(-90.0, min(90.0, lat + rng.gauss(0, 0.01)))
            b = lon + rng.gauss(0, 0.01) / max(0.001, math.cos(math.radians(a)))
            found.append((a, (b + 180) % 360 - 180))
    return found + [(90.0, 5.0), (90.0, -100.0), (45.3, 180.0), (45.3, -180.0)]


@pytest.mark.parametrize("block_rows", [3, 2000])
def test_join_within_equals_all_pairs(spark, block_rows):
    places = positions()
    left = spark.createDataFrame([(i, *p) for i, p in enumerate(places)] + [(-1, None, 3.0)], "a int, lat double, lon double")
    right = left.withColumnsRenamed({"a": "b", "lat": "other_lat", "lon": "other_lon"})
    out = join_within(left, right, 2.0, block_rows).select("a", "b").collect()
    expected = {(i, j) for i, p in enumerate(places) for j, q in enumerate(places) if km(p, q) <= 2}
    assert len(out) == len(expected) and {tuple(r) for r in out} == expected


def test_neighbour_load_with_shared_masts(spark):
    rng = random.Random(4)
    rows = [(i, "5G", *rng.choice(positions()[:80]), rng.choice([None, 0, 100, 250]), rng.choice([None, 0, 40, 300])) for i in range(200)]
    rows.append((999, "4G", 10.0, 10.0, 100, 50))
    cells = spark.createDataFrame(rows, "cell_id bigint, technology string, lat double, lon double, capacity_kbps bigint, busy_kbps bigint")
    out = {r.cell_id: r for r in cell_neighbour_load_balance(cells).collect()}
    assert len(out) == len(rows)
    for i, _, lat, lon, capacity, busy in rows:
        near = [r for r in rows if r[0] != i and km((lat, lon), r[2:4]) <= 2]
        measured = [r for r in near if r[4] and r[5] is not None]
        load = busy / capacity if capacity and busy is not None else None
        around = sum(r[5] for r in measured) / sum(r[4] for r in measured) if measured else None
        gap = None if load is None or around is None else load - around
        assert tuple(out[i])[1:] == pytest.approx((load, len(near), around, gap))
    assert cell_neighbour_load_balance(cells.limit(0)).collect() == []


def test_consecutive_pairs_equal_a_scan(spark):
    """One key holds half of the rows, with gaps of many hours and equal timestamps."""
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.randint(0, 400) * 600, i) for i in range(600)] + [(9, 0, 1000)]
    df = spark.createDataFrame(rows, "k int, s int, id int").withColumn(
        "ts", F.expr("timestamp_ntz'2025-03-01 00:00:00' + make_dt_interval(0, 0, 0, s)"))
    pairs = consecutive_pairs(df, "k", ["ts", "id"], hour_start("ts")).select("before.id", "after.id", "after.s").collect()
    expected = set()
    for key in {r[0] for r in rows}:
        own = sorted((r[1:] for r in rows if r[0] == key))
        expected |= {(a[1], b[1], b[0]) for a, b in zip(own, own[1:])}
    assert len(pairs) == len(expected) and {tuple(r) for r in pairs} == expected


def test_impossible_journeys(spark):
    """Two places at one instant count; a fast but possible journey and the same place do not."""
    cells = spark.createDataFrame([(1, 45.0, 22.0), (2, 45.0, 23.0), (3, 45.0, 22.0)], "cell_id bigint, lat double, lon double")
    seconds = [(10, 1, 0), (11, 2, 0), (12, 3, 1000), (13, 7, 1001), (14, 1, 1001), (15, 2, 1200)]
    usage = spark.createDataFrame([(r, 5, c, s) for r, c, s in seconds], "record_id bigint, subscriber_id bigint, cell_id bigint, s int")
    usage = usage.withColumn("event_ts", F.expr("timestamp_ntz'2025-03-01 00:00:00' + make_dt_interval(0, 0, 0, s)"))
    out = sorted((r.prev_record_id, r.record_id, r.from_cell_id, r.to_cell_id, round(r.gap_s)) for r in cloned_sim_suspects(usage, cells).collect())
    assert out == [(10, 11, 1, 2, 0), (14, 15, 1, 2, 199)]
