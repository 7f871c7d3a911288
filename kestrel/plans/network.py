"""Jobs on where the network's cells stand: load of neighbours, impossible journeys, commuting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import hour_start, safe_ratio, seconds_between
from kestrel.functions.geo import km_between
from kestrel.operators.consecutive import consecutive_pairs
from kestrel.operators.spatial import join_within
from kestrel.plans.usage_ingest import CLEAN_USAGE_SQL


def cell_neighbour_load_balance(cells: DataFrame, km: float = 2.0) -> DataFrame:
    """Busy-hour load of every cell against that of all other cells within ``km``.

    A cell without a reading, a capacity, or with one of 0 has no load and does not count towards its
    neighbours' load, only towards their number. Cells on one mast are first summed up, so the join
    compares positions, not cells; each cell then takes itself out of its own neighbourhood.
    """
    measured = F.col("busy_kbps").isNotNull() & (F.col("capacity_kbps") != 0)
    cells = cells.select("cell_id", "lat", "lon", F.when(measured, F.col("busy_kbps")).alias("busy"),
                         F.when(measured, F.col("capacity_kbps")).alias("capacity"))
    sites = cells.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("site_cells"), F.count("busy").alias("site_measured"),
        F.sum("busy").alias("site_busy"), F.sum("capacity").alias("site_capacity"))
    others = sites.withColumnsRenamed({"lat": "other_lat", "lon": "other_lon"})
    around = join_within(sites.select("lat", "lon"), others, km).groupBy("lat", "lon").agg(
        *[F.sum(f"site_{c}").alias(f"all_{c}") for c in ("cells", "measured", "busy", "capacity")])

    own = cells.join(around, ["lat", "lon"], "left").withColumn("load", safe_ratio(F.col("busy"), F.col("capacity")))
    left = {c: F.col(f"all_{c}") - F.coalesce(F.col(c), F.lit(0)) for c in ("busy", "capacity")}
    n_measured = F.col("all_measured") - F.col("busy").isNotNull().cast("int")
    neighbour_load = F.when(n_measured > 0, safe_ratio(left["busy"], left["capacity"]))
    return own.select("cell_id", "load", F.coalesce(F.col("all_cells") - 1, F.lit(0)).alias("n_neighbours"),
                      neighbour_load.alias("neighbour_load")).withColumn("load_gap", F.col("load") - F.col("neighbour_load"))


def cloned_sim_suspects(usage: DataFrame, cells: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Usage of one subscriber that follows the previous one from farther away than anyone can travel.

    ``usage`` is clean usage. Records without a known cell, such as those made abroad, are left out as
    if they did not exist.
    """
    placed = usage.select("subscriber_id", "event_ts", "record_id", "cell_id").join(
        cells.select("cell_id", "lat", "lon"), "cell_id")
    steps = consecutive_pairs(placed, "subscriber_id", ["event_ts", "record_id"], hour_start("event_ts"))
    steps = steps.select(
        "after.record_id", "subscriber_id", "after.event_ts", F.col("before.record_id").alias("prev_record_id"),
        F.col("before.cell_id").alias("from_cell_id"), F.col("after.cell_id").alias("to_cell_id"),
        km_between("before.lat", "before.lon", "after.lat", "after.lon").alias("km"),
        seconds_between("after.event_ts", "before.event_ts").alias("gap_s"))
    return steps.where(F.col("km") > max_kmh * F.col("gap_s") / 3600)


_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))"""

CELL_NEIGHBOUR_LOAD_BALANCE_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN capacity_kbps <> 0 THEN busy_kbps::DOUBLE / capacity_kbps END AS load FROM network_cells
), around AS (
  SELECT a.cell_id, count(*) AS n,
         sum(b.busy_kbps) FILTER (b.load IS NOT NULL)::DOUBLE / sum(b.capacity_kbps) FILTER (b.load IS NOT NULL) AS load
  FROM c a JOIN c b ON a.cell_id <> b.cell_id AND {_KM} <= 2 GROUP BY a.cell_id
)
SELECT c.cell_id, c.load, coalesce(around.n, 0) AS n_neighbours, around.load AS neighbour_load,
       c.load - around.load AS load_gap
FROM c LEFT JOIN around USING (cell_id)
"""

CLONED_SIM_SUSPECTS_SQL = f"""
WITH placed AS (
  SELECT u.*, lat, lon FROM ({CLEAN_USAGE_SQL}) u JOIN cells USING (cell_id)
), steps AS (
  SELECT *, lag(struct_pack(record_id, cell_id, event_ts, lat, lon)) OVER (
    PARTITION BY subscriber_id ORDER BY event_ts, record_id) AS b FROM placed
), measured AS (
  SELECT a.record_id, subscriber_id, a.event_ts, b.record_id AS prev_record_id, b.cell_id AS from_cell_id,
         a.cell_id AS to_cell_id, {_KM} AS km, epoch_us(a.event_ts) / 1e6 - epoch_us(b.event_ts) / 1e6 AS gap_s
  FROM steps a WHERE b IS NOT NULL
)
SELECT * FROM measured WHERE km > 1000 * gap_s / 3600
"""


def home_and_work_cells(usage: DataFrame, cells: DataFrame) -> DataFrame:
    """(subscriber_id, home_cell, work_cell): the cells with most of a subscriber's records at night and
    in working hours. The smaller id wins a tie. Subscribers without one of the two are left out.
    """
    hour = F.hour("event_ts")
    night, work = (hour >= 20) | (hour < 7), (hour >= 9) & (hour < 17) & (F.weekday("event_ts") < 5)
    seen = usage.where(night | work).groupBy("subscriber_id", "cell_id").agg(
        F.count_if(night).alias("night"), F.count_if(work).alias("work")).join(cells.select("cell_id"), "cell_id", "left_semi")
    most = [F.max(F.when(F.col(c) > 0, F.struct(F.col(c).alias("times"), (-F.col("cell_id")).alias("cell")))).alias(c) for c in ("night", "work")]
    return seen.groupBy("subscriber_id").agg(*most).where("night is not null and work is not null").select(
        "subscriber_id", (-F.col("night.cell")).alias("home_cell"), (-F.col("work.cell")).alias("work_cell"))


def commuter_flows(places: DataFrame, cells: DataFrame) -> DataFrame:
    """Subscribers per home and work region, from :func:`home_and_work_cells`, with their share of the home region."""
    home, work = (cells.select(F.col("cell_id").alias(f"{c}_cell"), F.col("region").alias(f"{c}_region"),
                               F.col("lat").alias(f"{c}_lat"), F.col("lon").alias(f"{c}_lon")) for c in ("home", "work"))
    flows = places.join(home, "home_cell").join(work, "work_cell").groupBy("home_region", "work_region").agg(
        F.count(F.lit(1)).alias("n_subscribers"), F.avg(km_between("home_lat", "home_lon", "work_lat", "work_lon")).alias("mean_km"))
    living = F.sum("n_subscribers").over(Window.partitionBy("home_region"))
    return flows.select("home_region", "work_region", "n_subscribers", (F.col("n_subscribers") / living).alias("share"), "mean_km")


def run_commuter_flows(usage: DataFrame, cells: DataFrame, path: str) -> DataFrame:
    """Write every subscriber's home and work cell to ``path``, which must be new, and return the flows."""
    home_and_work_cells(usage, cells).write.parquet(path)
    return commuter_flows(usage.sparkSession.read.parquet(path), cells)


COMMUTER_FLOWS_SQL = f"""
WITH seen AS (
  SELECT subscriber_id, cell_id, count(*) FILTER (hour(event_ts) >= 20 OR hour(event_ts) < 7) AS night,
         count(*) FILTER (hour(event_ts) BETWEEN 9 AND 16 AND isodow(event_ts) <= 5) AS work
  FROM ({CLEAN_USAGE_SQL}) WHERE cell_id IN (SELECT cell_id FROM cells) GROUP BY ALL
), home AS (
  SELECT * FROM seen WHERE night > 0 QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY night DESC, cell_id) = 1
), office AS (
  SELECT * FROM seen WHERE work > 0 QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY work DESC, cell_id) = 1
)
SELECT a.region AS home_region, b.region AS work_region, count(*) AS n_subscribers,
       count(*) / sum(count(*)) OVER (PARTITION BY a.region) AS share, avg({_KM}) AS mean_km
FROM home JOIN office USING (subscriber_id) JOIN cells a ON a.cell_id = home.cell_id JOIN cells b ON b.cell_id = office.cell_id
GROUP BY a.region, b.region
"""
