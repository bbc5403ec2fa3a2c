"""Declared schemas of the landed tables.

Reading with a declared schema avoids inference jobs, keeps types stable
across files and lets Parquet prune the columns a query does not use.
"""

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# One row per flight seen in one feed poll.
FLIGHT_POSITIONS = _schema(
    ("flight_id", S), ("icao_24bit", S), ("latitude", D), ("longitude", D),
    ("heading", I), ("altitude", I), ("ground_speed", L), ("squawk", S),
    ("aircraft_code", S), ("registration", S), ("reported_at", TS),
    ("origin_airport_iata", S), ("destination_airport_iata", S), ("number", S),
    ("airline_iata", S), ("on_ground", I), ("vertical_speed", I), ("callsign", S),
    ("airline_icao", S), ("poll_id", L), ("ingested_at", TS),
)
POSITION_COLUMNS = [f.name for f in FLIGHT_POSITIONS.fields]

# One row per feed request.
FEED_POLLS = _schema(
    ("poll_id", L), ("zone", S), ("bounds", S), ("polled_at", TS),
    ("http_status", I), ("elapsed_ms", L),
)

TRAIL_POINT = _schema(("lat", D), ("lng", D), ("alt", I), ("spd", I), ("ts", TS), ("hd", I))

# One row per fetch of a flight's detail record.
FLIGHT_DETAILS = _schema(
    ("flight_id", S), ("fetched_at", TS), ("aircraft_code", S), ("aircraft_model", S),
    ("registration", S), ("airline_name", S), ("origin_iata", S), ("destination_iata", S),
    ("status_text", S), ("scheduled_departure", TS), ("scheduled_arrival", TS),
    ("real_departure", TS), ("real_arrival", TS), ("estimated_arrival", TS),
    ("trail", T.ArrayType(TRAIL_POINT, True)),
)
DETAIL_COLUMNS = [
    "flight_id", "fetched_at", "aircraft_code", "aircraft_model", "airline_name",
    "origin_iata", "destination_iata", "status_text", "scheduled_departure",
    "scheduled_arrival", "real_departure", "real_arrival", "estimated_arrival",
    "registration", "trail",
]

# One row per fetch of a flight's arrival track; its points are seconds apart.
FLIGHT_TRACKS = _schema(
    ("flight_id", S), ("fetched_at", TS), ("destination_iata", S),
    ("trail", T.ArrayType(TRAIL_POINT, True)),
)

# The feed's airport list: every column is text, coordinates included.
AIRPORTS_RAW = _schema(("name", S), ("iata", S), ("icao", S), ("lat", S), ("lon", S),
                       ("country", S), ("alt", S))

# The feed's airline list, in the feed's own column spelling.
AIRLINES_RAW = _schema(("Name", S), ("Code", S), ("ICAO", S))

AIRLINE_REGISTRY_RAW = _schema(
    ("airline_id", L), ("Name", S), ("Alias", S), ("IATA", S), ("ICAO", S),
    ("Callsign", S), ("Country", S), ("Active", S),
)

COUNTRY_CONTINENT = _schema(("continent", S), ("country", S))
