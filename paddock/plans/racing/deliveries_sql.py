"""DuckDB SQL stating what the jobs over delivered versions return, over views named like the tables."""

from __future__ import annotations

from paddock.plans.racing.reference_sql import GOLD_YEAR_SUMMARY, SILVER_ROWS


def _latest(table: str, key: str, until: str) -> str:
    """The latest version of each key among the rows delivered until a day; rows without a key all count."""
    return f"""
  SELECT *, NULL AS url FROM {table} WHERE delivered <= {until}
  QUALIFY {key} IS NULL OR row_number() OVER (PARTITION BY {key} ORDER BY delivered DESC, delivery_id DESC) = 1
"""


def _over_latest(query: str, until: str = "DATE '9999-12-31'") -> str:
    """``query``, which reads race_rows and circuit_rows, over the latest versions."""
    races, circuits = _latest("race_deliveries", "raceId", until), _latest("circuit_deliveries", "circuitId", until)
    return f"WITH race_rows AS ({races}), circuit_rows AS ({circuits}) SELECT * FROM ({query})"


# Ages are counted from the end of 2026.
SILVER_CURRENT = _over_latest(SILVER_ROWS.replace("year(current_date)", "2026"))

GOLD_INCREMENTAL = _over_latest(GOLD_YEAR_SUMMARY)

_TEXTS = ", ".join(
    f"CAST({f} AS VARCHAR) AS {f}" for f in ("conteo", "max_altitude", "min_altitude", "country", "race_type", "near_equator")
)


def _figures(until: str) -> str:
    """Season, figure and value as text; every season has all six figures."""
    return f"""
  SELECT race_year, figure, value FROM (SELECT race_year, {_TEXTS} FROM ({_over_latest(GOLD_YEAR_SUMMARY, until)}))
  UNPIVOT INCLUDE NULLS (value FOR figure IN (conteo, max_altitude, min_altitude, country, race_type, near_equator))
"""


SEASON_RESTATEMENTS = f"""
SELECT race_year, figure, b.value AS value_before, a.value AS value_after
FROM ({_figures("DATE '2025-10-01'")}) b FULL JOIN ({_figures("DATE '9999-12-31'")}) a USING (race_year, figure)
WHERE b.value IS DISTINCT FROM a.value
"""

LATE_RACE_ROWS = """
SELECT r.delivery_id, r.delivered, r.raceId, r.year, max(e.year) AS latest_year,
       CAST(max(e.year) - r.year AS INTEGER) AS seasons_late,
       CAST(r.delivered - min(e.delivered) FILTER (e.year > r.year) AS INTEGER) AS days_late
FROM race_deliveries r JOIN (SELECT DISTINCT delivered, year FROM race_deliveries) e ON e.delivered < r.delivered
GROUP BY r.delivery_id, r.delivered, r.raceId, r.year HAVING max(e.year) > r.year
"""

CIRCUIT_HISTORY = """
WITH days AS (
  SELECT * FROM circuit_deliveries
  QUALIFY row_number() OVER (PARTITION BY circuitId, delivered ORDER BY delivery_id DESC) = 1
), marked AS (
  SELECT *, struct_pack(a := circuitRef, b := name, c := location, d := country, e := lat, f := lng, g := alt) AS v
  FROM days
), periods AS (
  SELECT * FROM marked
  WINDOW w AS (PARTITION BY circuitId ORDER BY delivered)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w
)
SELECT circuitId AS circuit_id, delivered AS valid_from,
       CAST(lead(delivered) OVER (PARTITION BY circuitId ORDER BY delivered) - INTERVAL 1 DAY AS DATE) AS valid_to,
       circuitRef AS circuit_ref, name, location, country, lat AS latitude, lng AS longitude, alt AS altitude
FROM periods
"""

CIRCUIT_AS_DELIVERED = """
SELECT r.delivery_id, r.delivered, r.raceId, r.year, r.circuitId, c.delivery_id AS circuit_delivery_id,
       c.delivered AS circuit_delivered, c.circuitRef, c.location, c.country, c.lat, c.lng, c.alt
FROM race_deliveries r JOIN circuit_deliveries c ON c.circuitId = r.circuitId AND c.delivered <= r.delivered
QUALIFY row_number() OVER (PARTITION BY r.delivery_id ORDER BY c.delivered DESC, c.delivery_id DESC) = 1
"""
