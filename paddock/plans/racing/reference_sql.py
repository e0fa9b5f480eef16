"""Reference SQL (DuckDB dialect) for the racing jobs, used to test them independently.

Each constant states what the job of the same name returns, over the delivered tables
registered as views under their own names (``race_rows``, ``circuit_rows``,
``csv_drops``). DuckDB casts 2.9 to the integer 3 where Spark truncates to 2, so
truncation is written out with ``trunc``; NaN is handled explicitly.
"""

# Circuit rows renamed to bronze names and cleansed as silver does.
_CIRCUITS_KEPT = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude
FROM circuit_rows
WHERE circuitId IS NOT NULL OR circuitRef IS NOT NULL
"""

# Race rows renamed to bronze names and cleansed as silver does.
_RACES_KEPT = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name AS name_race
FROM race_rows
WHERE raceId IS NOT NULL OR circuitId IS NOT NULL
"""

# Silver without its load instant.
SILVER_ROWS = f"""
WITH circuits AS ({_CIRCUITS_KEPT}), races AS ({_RACES_KEPT})
SELECT r.race_id, r.race_year, r.round, r.circuit_id, r.name_race,
       c.circuit_ref, c.name, c.location, c.country, c.latitude, c.longitude, c.altitude,
       CASE WHEN c.altitude < 100 THEN 'Baja' WHEN c.altitude < 200 THEN 'Media'
            WHEN c.altitude >= 200 THEN 'Alta' END AS altitude_category,
       CAST(year(current_date) - r.race_year AS INTEGER) AS years_diferences,
       CASE WHEN isnan(c.latitude) THEN NULL
            ELSE TRY_CAST(trunc(abs(c.latitude - c.latitude)) AS INTEGER) END AS lat_diff,
       CASE WHEN c.circuit_ref IN ('albert_park', 'sepang', 'bahrain')
            THEN 'Internacional' ELSE 'Local' END AS race_type,
       CASE WHEN c.latitude > -10 AND c.latitude < 10
            THEN 'Cerca del ecuador' ELSE 'Lejos del ecuador' END AS near_equator
FROM races r JOIN circuits c ON r.circuit_id = c.circuit_id
WHERE r.race_year > 1978
"""

GOLD_YEAR_SUMMARY = f"""
WITH silver AS ({SILVER_ROWS})
SELECT race_year, count(location) AS conteo, max(altitude) AS max_altitude,
       min(altitude) AS min_altitude, max(country) AS country,
       max(race_type) AS race_type, max(near_equator) AS near_equator
FROM silver GROUP BY race_year ORDER BY race_year DESC
"""

GROUP_COUNT_MULTI_KEY = f"""
WITH silver AS ({SILVER_ROWS})
SELECT country, circuit_ref, count(race_id) AS num_races_1978
FROM silver GROUP BY country, circuit_ref
"""

GROUP_COUNT_NON_NULL = f"""
WITH silver AS ({SILVER_ROWS})
SELECT race_year, count(location) AS conteo FROM silver GROUP BY race_year
"""

GROUP_MIN_MAX = f"""
WITH silver AS ({SILVER_ROWS})
SELECT race_year, max(altitude) AS max_altitude, min(altitude) AS min_altitude
FROM silver GROUP BY race_year
"""

GROUP_STRING_MAX = f"""
WITH silver AS ({SILVER_ROWS})
SELECT race_year, max(country) AS country, max(race_type) AS race_type,
       max(near_equator) AS near_equator
FROM silver GROUP BY race_year
"""

SILVER_REJECTS = f"""
WITH kept AS (SELECT DISTINCT circuit_id FROM ({_CIRCUITS_KEPT}) WHERE circuit_id IS NOT NULL),
tagged AS (
  SELECT r.raceId, r.year, r.circuitId,
         CASE WHEN r.raceId IS NULL AND r.circuitId IS NULL THEN 'no_key'
              WHEN k.circuit_id IS NULL THEN 'no_circuit'
              WHEN r.year IS NULL OR r.year <= 1978 THEN 'season' END AS reason
  FROM race_rows r LEFT JOIN kept k ON r.circuitId = k.circuit_id
)
SELECT * FROM tagged WHERE reason IS NOT NULL
"""

DUPLICATE_CIRCUIT_KEYS = """
WITH versions AS (
  SELECT circuitId, count(*) AS n FROM circuit_rows
  GROUP BY circuitId, circuitRef, name, location, country, lat, lng, alt, url
)
SELECT circuitId, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM versions GROUP BY circuitId HAVING sum(n) > 1
"""

YEARS_SINCE = """
SELECT raceId, year, CAST(year(current_date) - year AS INTEGER) AS years_diferences FROM race_rows
"""

ABS_DIFFERENCE_INT = """
SELECT circuitId, lat, lng,
       CASE WHEN isnan(lat - lng) THEN NULL
            ELSE TRY_CAST(trunc(abs(lat - lng)) AS INTEGER) END AS abs_diff
FROM circuit_rows
"""

LABEL_BY_MEMBERSHIP = """
SELECT circuitId, circuitRef,
       CASE WHEN circuitRef IN ('albert_park', 'sepang', 'bahrain')
            THEN 'Internacional' ELSE 'Local' END AS race_type
FROM circuit_rows
"""

LABEL_BY_OPEN_RANGE = """
SELECT circuitId, lat,
       CASE WHEN lat > -10 AND lat < 10 THEN 'Cerca del ecuador' ELSE 'Lejos del ecuador' END
         AS near_equator
FROM circuit_rows
"""

BUCKET_ALTITUDE = """
SELECT circuitId, alt,
       CASE WHEN alt < 100 THEN 'Baja' WHEN alt < 200 THEN 'Media' WHEN alt >= 200 THEN 'Alta' END
         AS altitude_category
FROM circuit_rows
"""

ADD_COLUMNS = """
SELECT *,
       CASE WHEN alt < 100 THEN 'Baja' WHEN alt < 200 THEN 'Media' WHEN alt >= 200 THEN 'Alta' END
         AS altitude_category,
       CASE WHEN isnan(lat) THEN NULL ELSE TRY_CAST(trunc(abs(lat - lat)) AS INTEGER) END AS lat_diff,
       CASE WHEN circuitRef IN ('albert_park', 'sepang', 'bahrain')
            THEN 'Internacional' ELSE 'Local' END AS race_type,
       CASE WHEN lat > -10 AND lat < 10 THEN 'Cerca del ecuador' ELSE 'Lejos del ecuador' END
         AS near_equator
FROM circuit_rows
"""

SELECT_COLUMNS = """
SELECT circuitId, circuitRef, name, location, country, lat, lng, alt FROM circuit_rows
"""

RENAME_COLUMNS = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude, url
FROM circuit_rows
"""

SELECT_ALIASED = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name FROM race_rows
"""

DROP_ALL_NULL_ROWS = """
SELECT * FROM race_rows
WHERE NOT (raceId IS NULL AND year IS NULL AND round IS NULL AND circuitId IS NULL
           AND name IS NULL AND date IS NULL AND time IS NULL AND url IS NULL)
"""

FILTER_ANY_KEY_PRESENT = """
SELECT * FROM race_rows WHERE raceId IS NOT NULL OR circuitId IS NOT NULL
"""

FILTER_ANY_KEY_PRESENT_CIRCUITS = """
SELECT * FROM circuit_rows
WHERE (circuitId IS NOT NULL OR circuitRef IS NOT NULL)
  AND NOT (circuitRef IS NULL AND name IS NULL AND location IS NULL AND country IS NULL
           AND (lat IS NULL OR isnan(lat)) AND (lng IS NULL OR isnan(lng)) AND alt IS NULL
           AND url IS NULL AND circuitId IS NULL)
"""

FILTER_AFTER_YEAR = """
SELECT * FROM race_rows WHERE year > 1978
"""

INNER_EQUI_JOIN = """
SELECT r.raceId, r.year, r.circuitId, c.circuitRef, c.alt
FROM race_rows r JOIN circuit_rows c ON r.circuitId = c.circuitId
"""

DROP_JOIN_DUPLICATES = """
SELECT r.raceId AS race_id, r.year AS race_year, r.round, r.circuitId AS circuit_id,
       r.name AS name_race, c.circuitRef AS circuit_ref, c.name, c.location, c.country,
       c.lat AS latitude, c.lng AS longitude, c.alt AS altitude
FROM race_rows r JOIN circuit_rows c ON r.circuitId = c.circuitId
"""

TABLE_SCAN = """
SELECT * FROM race_rows
"""

TABLE_OVERWRITE = """
SELECT * FROM circuit_rows
"""

TABLE_OVERWRITE_PARTITIONED = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name
FROM race_rows WHERE year >= 2000
"""

# Fields of each delivered CSV data line, split at commas outside double quotes, with
# the quotes removed and empty or quoted-empty fields null. Field i is f[i].
_DELIVERED_FIELDS = r"""
SELECT file_name, line_no, line,
       list_transform(
         regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
         lambda x: CASE WHEN x = '' OR x = '""' THEN NULL
                   WHEN x LIKE '"%"' THEN x[2:-2] ELSE x END) AS f
FROM csv_drops
WHERE line_no > 1
"""

# A field as a 32-bit integer: optional sign and digits only, in range; else NULL.
_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"
# A field as a double: decimal notation or NaN; else NULL.
_DOUBLE = (
    "CASE WHEN {x} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
    "WHEN regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({x} AS DOUBLE) END"
)
# A field as an ISO date; any other form is NULL.
_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"


def _field(i: int) -> str:
    return f"f[{i}]"


CSV_SCAN_TYPED = f"""
WITH lines AS ({_DELIVERED_FIELDS})
SELECT {_INT.format(x=_field(1))} AS circuitId, {_field(2)} AS circuitRef, {_field(3)} AS name,
       {_field(4)} AS location, {_field(5)} AS country,
       {_DOUBLE.format(x=_field(6))} AS lat, {_DOUBLE.format(x=_field(7))} AS lng,
       {_INT.format(x=_field(8))} AS alt, {_field(9)} AS url
FROM lines WHERE regexp_matches(file_name, '(^|/)circuits[^/]*$')
"""

CSV_SCAN_DATES = f"""
WITH lines AS ({_DELIVERED_FIELDS})
SELECT {_INT.format(x=_field(1))} AS raceId, {_INT.format(x=_field(2))} AS year,
       {_INT.format(x=_field(3))} AS round, {_INT.format(x=_field(4))} AS circuitId,
       {_field(5)} AS name, {_DATE.format(x=_field(6))} AS date, {_field(7)} AS time,
       {_field(8)} AS url
FROM lines WHERE regexp_matches(file_name, '(^|/)races[^/]*$')
"""

BRONZE_KEY_VIOLATIONS = f"""
WITH lines AS ({_DELIVERED_FIELDS})
SELECT file_name, line_no, line FROM lines
WHERE regexp_matches(file_name, '(^|/)(circuits|races)[^/]*$')
  AND ({_INT.format(x=_field(1))}) IS NULL
"""

# Gold after a full refresh from the delivered CSV files.
_CSV_SILVER = f"""
WITH circuits AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, alt AS altitude
  FROM ({CSV_SCAN_TYPED}) WHERE circuitId IS NOT NULL OR circuitRef IS NOT NULL
), races AS (
  SELECT raceId AS race_id, year AS race_year, circuitId AS circuit_id
  FROM ({CSV_SCAN_DATES}) WHERE raceId IS NOT NULL OR circuitId IS NOT NULL
)
SELECT r.race_year, c.location, c.altitude, c.country,
       CASE WHEN c.circuit_ref IN ('albert_park', 'sepang', 'bahrain')
            THEN 'Internacional' ELSE 'Local' END AS race_type,
       CASE WHEN c.latitude > -10 AND c.latitude < 10
            THEN 'Cerca del ecuador' ELSE 'Lejos del ecuador' END AS near_equator
FROM races r JOIN circuits c ON r.circuit_id = c.circuit_id
WHERE r.race_year > 1978
"""

FULL_REFRESH = f"""
WITH silver AS ({_CSV_SILVER})
SELECT race_year, count(location) AS conteo, max(altitude) AS max_altitude,
       min(altitude) AS min_altitude, max(country) AS country,
       max(race_type) AS race_type, max(near_equator) AS near_equator
FROM silver GROUP BY race_year ORDER BY race_year DESC
"""

REFRESH_AFTER_FAILURE = FULL_REFRESH

# Bronze and silver tables without their load instant, which is taken when a job runs.
BRONZE_CIRCUITS = f"""
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude
FROM ({CSV_SCAN_TYPED})
"""

BRONZE_RACES = f"""
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name
FROM ({CSV_SCAN_DATES})
"""

BRONZE_CIRCUITS_TYPED_ROWS = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude
FROM circuit_rows
"""

BRONZE_RACES_TYPED_ROWS = SELECT_ALIASED

SILVER_RACES = SILVER_ROWS

INGESTION_TIMESTAMP = TABLE_SCAN

SEASON_SUMMARY = GOLD_YEAR_SUMMARY

REPEATED_DELIVERED_LINES = """
WITH lines AS (
  SELECT CASE WHEN regexp_matches(file_name, '(^|/)circuits[^/]*$') THEN 'circuits'
              WHEN regexp_matches(file_name, '(^|/)races[^/]*$') THEN 'races' END AS kind,
         file_name, line
  FROM csv_drops WHERE line_no > 1
)
SELECT kind, line, count(DISTINCT file_name) AS files, count(*) AS copies
FROM lines WHERE kind IS NOT NULL
GROUP BY kind, line HAVING count(DISTINCT file_name) > 1
"""

CIRCUIT_VERSIONS_RACED = f"""
WITH repeated AS ({DUPLICATE_CIRCUIT_KEYS}),
raced AS (SELECT circuitId, count(*) AS n FROM race_rows WHERE circuitId IS NOT NULL AND year > 1978 GROUP BY circuitId)
SELECT r.circuitId, r.copies, r.versions, coalesce(x.n, 0) AS race_rows,
       coalesce(x.n, 0) * r.copies AS joined_rows
FROM repeated r LEFT JOIN raced x ON r.circuitId = x.circuitId WHERE r.versions > 1
"""

DELIVERY_SUMMARY = f"""
WITH lines AS ({_DELIVERED_FIELDS}),
typed AS (
  SELECT file_name,
         CASE WHEN regexp_matches(file_name, '(^|/)circuits[^/]*$') THEN 'circuits'
              WHEN regexp_matches(file_name, '(^|/)races[^/]*$') THEN 'races' END AS kind,
         {_INT.format(x=_field(1))} AS k,
         {_INT.format(x=_field(2))} AS season
  FROM lines
)
SELECT f.file_name, CASE WHEN regexp_matches(f.file_name, '(^|/)circuits[^/]*$') THEN 'circuits' ELSE 'races' END AS kind,
       count(t.file_name) AS data_lines, count(*) FILTER (WHERE t.file_name IS NOT NULL AND k IS NULL) AS null_keys,
       min(CASE WHEN t.kind = 'races' THEN season END) AS first_season,
       max(CASE WHEN t.kind = 'races' THEN season END) AS last_season
FROM (SELECT DISTINCT file_name FROM csv_drops) f LEFT JOIN typed t ON f.file_name = t.file_name
WHERE regexp_matches(f.file_name, '(^|/)(circuits|races)[^/]*$') GROUP BY f.file_name
"""

CALENDAR_SPELLS = """
WITH seasons AS (SELECT DISTINCT circuitId, year FROM race_rows WHERE circuitId IS NOT NULL AND year IS NOT NULL),
placed AS (SELECT *, year - row_number() OVER (PARTITION BY circuitId ORDER BY year) AS run FROM seasons),
runs AS (SELECT circuitId, run, min(year) AS first_year, max(year) AS last_year FROM placed GROUP BY circuitId, run)
SELECT circuitId, first_year, last_year,
       (SELECT count(DISTINCT raceId) FROM race_rows r WHERE r.circuitId = runs.circuitId AND r.year BETWEEN first_year AND last_year) AS races,
       first_year - lag(last_year) OVER (PARTITION BY circuitId ORDER BY first_year) - 1 AS years_absent
FROM runs
"""
