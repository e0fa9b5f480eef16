"""Declared schemas of the delivered files and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Delivered circuits CSV, read by position; the header's names are ignored.
CIRCUITS_CSV = T.StructType(
    [
        T.StructField("circuitId", T.IntegerType(), False),
        T.StructField("circuitRef", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("alt", T.IntegerType()),
        T.StructField("url", T.StringType()),
    ]
)

# Delivered races CSV. Dates are ISO only; time of day stays text.
RACES_CSV = T.StructType(
    [
        T.StructField("raceId", T.IntegerType(), False),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("circuitId", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# Reader options that give the declared CSV behaviour: a field that is empty, quoted
# empty or unparseable becomes null, the row survives, dates must be yyyy-MM-dd.
# A quote inside a quoted field is doubled; a backslash is an ordinary character.
CSV_OPTIONS = {"mode": "PERMISSIVE", "dateFormat": "yyyy-MM-dd", "escape": '"'}

# Column names of the stored layers, in their logical order.
BRONZE_CIRCUITS_COLUMNS = [
    "circuit_id", "circuit_ref", "name", "location", "country",
    "latitude", "longitude", "altitude", "ingestion_date",
]
BRONZE_RACES_COLUMNS = ["race_id", "race_year", "round", "circuit_id", "name", "ingestion_date"]
SILVER_COLUMNS = [
    "race_id", "race_year", "round", "circuit_id", "name_race", "ingestion_date",
    "circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude",
    "altitude_category", "years_diferences", "lat_diff", "race_type", "near_equator",
]
GOLD_COLUMNS = [
    "race_year", "conteo", "max_altitude", "min_altitude", "country", "race_type", "near_equator",
]

# The fields of a code-scan report that the severity gate reads.
SCAN_RESULT = T.StructType(
    [
        T.StructField("ruleId", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StructType([T.StructField("text", T.StringType())])),
        T.StructField("properties", T.StructType([T.StructField("severity", T.StringType())])),
    ]
)
SCAN_DOCUMENT_RUNS = T.ArrayType(
    T.StructType([T.StructField("results", T.ArrayType(SCAN_RESULT))])
)
