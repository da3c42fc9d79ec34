"""Route rankings within groups (origin, carrier, year, month, region) and lookup-joined reports.

Each job totals flights per (group, route) with a partial aggregate before the
shuffle, then keeps the top k of every group with a ranking window that Spark
plans as a window group limit.  Joins with the airport lookup happen after
aggregation, on route-level or code-level rows, and broadcast the lookup only
behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.aggregates import route_delay_totals as totals_of
from aeroagg.operators.aggregates import truncated_average, with_average
from aeroagg.operators.joins import join_lookup
from aeroagg.operators.ranking import merge_top_k, top_k, top_k_per_group
from aeroagg.plans.common import DATA_LINES_SQL, archive_fields, output_root
from aeroagg.sources.sinks import write_tsv_lines
from aeroagg.sources.tables import airports


def _grouped_observations(spark: SparkSession, data_dir: str, groups: dict[str, object]) -> DataFrame:
    f = F.col("f")
    return archive_fields(spark, data_dir).select(
        *[group(f).alias(name) for name, group in groups.items()],
        T.route_of(f).alias("route"),
        T.delay_or_zero(T.field(f, T.POS_ARR_DELAY)).alias("delay"),
    )


def _top_k_within(spark: SparkSession, data_dir: str, groups: dict[str, object], k: int) -> DataFrame:
    obs = _grouped_observations(spark, data_dir, groups)
    keys = list(groups)
    averages = with_average(totals_of(obs, by=(*keys, "route"))).select(*keys, "route", "avg_delay")
    return top_k_per_group(averages, keys, k).select(*keys, "route", "avg_delay", F.col("rnk").cast("int"))


def _origin(f):
    return T.field(f, T.POS_ORIGIN)


def _carrier(f):
    return T.field(f, T.POS_CARRIER)


def _year(f):
    return T.int_or_fail(T.field(f, T.POS_YEAR), "year")


def _month(f):
    return T.int_or_fail(T.field(f, T.POS_MONTH), "month")


def top_k_per_origin(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """For each origin airport, its k outbound routes with the highest average delay."""
    return _top_k_within(spark, data_dir, {"origin": _origin}, k)


def top_k_per_carrier(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """For each carrier, its k routes with the highest average delay over that carrier's flights."""
    return _top_k_within(spark, data_dir, {"carrier": _carrier}, k)


def top_k_per_year(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """For each flight year, the k routes with the highest average delay that year."""
    return _top_k_within(spark, data_dir, {"year": _year}, k)


def top_k_per_month(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """For each calendar month, the k routes with the highest average delay that month."""
    return _top_k_within(spark, data_dir, {"year": _year, "month": _month}, k)


def merge_yearly_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Each year's top k merged, without re-averaging, into the best k (route, year) entries."""
    yearly = top_k_per_year(spark, data_dir, k)
    order = [F.col("avg_delay").desc(), F.col("route").asc(), F.col("year").asc()]
    return merge_top_k(yearly, k=k, order=order, columns=("year", "route", "avg_delay"))


def _per_group_sql(keys: list[str], exprs: list[str]) -> str:
    sel = ", ".join(f"{e} AS {k}" for k, e in zip(keys, exprs))
    part = ", ".join(keys)
    return DATA_LINES_SQL + f"""
SELECT {part}, route, avg_delay, rnk FROM (
  SELECT {part}, route, avg_delay,
         CAST(row_number() OVER (PARTITION BY {part} ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
  FROM (SELECT {sel}, route, CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay
        FROM obs GROUP BY ALL)) WHERE rnk <= 100"""


TOP_K_PER_ORIGIN_SQL = _per_group_sql(["origin"], ["f[17]"])
TOP_K_PER_CARRIER_SQL = _per_group_sql(["carrier"], ["f[9]"])
TOP_K_PER_YEAR_SQL = _per_group_sql(["year"], ["CAST(f[1] AS INTEGER)"])
TOP_K_PER_MONTH_SQL = _per_group_sql(["year", "month"], ["CAST(f[1] AS INTEGER)", "CAST(f[2] AS INTEGER)"])
MERGE_YEARLY_TOP_K_SQL = f"""
SELECT year, route, avg_delay,
       CAST(row_number() OVER (ORDER BY avg_delay DESC, route, year) AS INTEGER) AS rnk
FROM ({TOP_K_PER_YEAR_SQL})
ORDER BY rnk LIMIT 100"""


def top_routes_per_origin_state(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Within each origin region of the airport lookup, the k routes with the highest average delay.

    Routes are totalled first; the lookup then joins one row per route.
    Routes whose origin is not in the lookup, or has no state, form the null group.
    """
    obs = _grouped_observations(spark, data_dir, {"origin": _origin})
    averages = with_average(totals_of(obs, by=("origin", "route"))).select("origin", "route", "avg_delay")
    states = airports(spark, data_dir).select(F.col("code").alias("origin"), F.col("state").alias("origin_state"))
    named = join_lookup(averages, states, "origin", "left")
    return top_k_per_group(named, ["origin_state"], k).select(
        "origin_state", "route", "avg_delay", F.col("rnk").cast("int"))


TOP_ROUTES_PER_ORIGIN_STATE_SQL = DATA_LINES_SQL + """
SELECT * FROM (
  SELECT a.state AS origin_state, t.route, t.avg_delay,
         CAST(row_number() OVER (PARTITION BY a.state ORDER BY t.avg_delay DESC, t.route) AS INTEGER) AS rnk
  FROM (SELECT f[17] AS origin, route, CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay
        FROM obs GROUP BY ALL) t
  LEFT JOIN airports a ON a.code = t.origin) WHERE rnk <= 100"""


def top_delayed_routes_named(spark: SparkSession, data_dir: str, k: int = 100,
                             output_dir: str | None = None) -> DataFrame:
    """The flagship top k with origin and destination airport names and cities, written as a report.

    The lookup joins the k ranked rows only; routes whose airports are not listed
    keep their place with null names.
    """
    f = F.col("f")
    obs = archive_fields(spark, data_dir).select(
        T.route_of(f).alias("route"),
        T.field(f, T.POS_ORIGIN).alias("origin"),
        T.field(f, T.POS_DEST).alias("dest"),
        T.delay_or_zero(T.field(f, T.POS_ARR_DELAY)).alias("delay"),
    )
    totals = obs.groupBy("route").agg(
        F.min("origin").alias("origin"), F.min("dest").alias("dest"),
        F.sum(F.col("delay").cast("bigint")).alias("delay_sum"), F.count(F.lit(1)).alias("flight_count"),
    )
    ranking = top_k(totals.select("route", "origin", "dest", truncated_average().alias("avg_delay")), k=k)
    ap = airports(spark, data_dir)
    o = ap.select(F.col("code").alias("origin"), F.col("name").alias("origin_name"), F.col("city").alias("origin_city"))
    d = ap.select(F.col("code").alias("dest"), F.col("name").alias("dest_name"), F.col("city").alias("dest_city"))
    named = join_lookup(join_lookup(ranking, o, "origin", "left"), d, "dest", "left").select(
        "route", "origin", "dest", "avg_delay", "rnk", "origin_name", "origin_city", "dest_name", "dest_city",
    ).cache()
    write_tsv_lines(named, output_root(spark, output_dir, "top_delayed_routes_named"), named.columns,
                    [F.col("rnk").asc()])
    return named


TOP_DELAYED_ROUTES_NAMED_SQL = DATA_LINES_SQL + """
SELECT t.route, t.origin, t.dest, t.avg_delay, t.rnk, o.name AS origin_name, o.city AS origin_city,
       d.name AS dest_name, d.city AS dest_city
FROM (
  SELECT * FROM (
    SELECT route, origin, dest, avg_delay,
           CAST(row_number() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
    FROM (SELECT route, min(f[17]) AS origin, min(f[18]) AS dest,
                 CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay
          FROM obs GROUP BY route)) WHERE rnk <= 100) t
LEFT JOIN airports o ON o.code = t.origin
LEFT JOIN airports d ON d.code = t.dest"""


def state_pair_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay between regions: flights grouped by the lookup state of both endpoints.

    Flights are totalled per (origin, dest) first, so the lookup joins route-level
    rows; unknown codes and null states fall into null groups and still count.
    """
    obs = _grouped_observations(spark, data_dir, {"origin": _origin, "dest": lambda f: T.field(f, T.POS_DEST)})
    pairs = totals_of(obs, by=("origin", "dest"))
    ap = airports(spark, data_dir)
    o = ap.select(F.col("code").alias("origin"), F.col("state").alias("origin_state"))
    d = ap.select(F.col("code").alias("dest"), F.col("state").alias("dest_state"))
    named = join_lookup(join_lookup(pairs, o, "origin", "left"), d, "dest", "left")
    out = named.groupBy("origin_state", "dest_state").agg(
        F.sum("flight_count").cast("bigint").alias("flight_count"),
        F.sum("delay_sum").cast("bigint").alias("delay_sum"),
    )
    return out.select("origin_state", "dest_state", "flight_count", "delay_sum", truncated_average().alias("avg_delay"))


STATE_PAIR_DELAYS_SQL = DATA_LINES_SQL + """
SELECT o.state AS origin_state, d.state AS dest_state, count(*) AS flight_count,
       CAST(sum(delay) AS BIGINT) AS delay_sum,
       CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay
FROM obs LEFT JOIN airports o ON o.code = obs.f[17] LEFT JOIN airports d ON d.code = obs.f[18]
GROUP BY 1, 2"""


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used in flight lines that the airport lookup does not list, with their line counts.

    Lines are counted per code first; the anti-join then sees one row per code.
    """
    f = F.col("f")
    lines = archive_fields(spark, data_dir, min_fields=None).select(
        T.field(f, T.POS_ORIGIN).alias("o"), T.field(f, T.POS_DEST).alias("d"))
    uses = lines.select(
        F.explode(F.array(
            F.struct(F.col("o").alias("code"), F.lit(1).alias("as_origin"), F.lit(0).alias("as_dest")),
            F.struct(F.col("d").alias("code"), F.lit(0).alias("as_origin"), F.lit(1).alias("as_dest")),
        )).alias("u")
    ).select("u.*").where(F.col("code").isNotNull() & (F.col("code") != ""))
    counts = uses.groupBy("code").agg(
        F.sum("as_origin").cast("bigint").alias("as_origin"), F.sum("as_dest").cast("bigint").alias("as_dest"))
    known = airports(spark, data_dir).select("code")
    return join_lookup(counts, known, "code", "left_anti").select("code", "as_origin", "as_dest")


UNKNOWN_AIRPORT_CODES_SQL = DATA_LINES_SQL + """
SELECT code, CAST(sum(o) AS BIGINT) AS as_origin, CAST(sum(d) AS BIGINT) AS as_dest FROM (
  SELECT f[17] AS code, 1 AS o, 0 AS d FROM dl UNION ALL SELECT f[18], 0, 1 FROM dl)
WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT code FROM airports)
GROUP BY code"""

