"""Table schemas of the staging area and the star schema.

Column order matters for staging_events: the JSONPath load fills column i from path i.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    """Build a StructType from 'name type, name type, ...' text."""
    types = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "timestamp_ntz": TimestampNTZType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


STAGING_EVENTS = _schema(
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration bigint, sessionId bigint, song string, status int, "
    "ts bigint, userAgent string, userId bigint"
)

# The typed activity log as delivered: staging columns plus the daily file it arrived in.
LISTEN_EVENTS = StructType(STAGING_EVENTS.fields + [StructField("log_file", StringType(), True)])

STAGING_SONGS = _schema(
    "artist_id string, artist_latitude double, artist_location string, artist_longitude double, "
    "artist_name string, duration double, num_songs int, song_id string, title string, year int"
)

# Columns a song record must carry; a load fails without them.
SONG_REQUIRED = ["song_id", "title", "artist_id", "artist_name"]

DIM_USER = _schema("user_id bigint, first_name string, last_name string, gender string, level string")
DIM_SONG = _schema("song_id string, title string, artist_id string, year int, duration double")
DIM_ARTIST = _schema("artist_id string, name string, location string, latitude double, longitude double")
DIM_TIME = _schema(
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
)
FACT_SONGPLAY = _schema(
    "songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string"
)

# Columns that a row of each table must have; a write without one of them fails.
REQUIRED = {
    "staging_songs": SONG_REQUIRED,
    "dim_user": ["user_id"],
    "dim_song": ["song_id", "title", "artist_id"],
    "dim_artist": ["artist_id", "name"],
    "dim_time": DIM_TIME.names,
    "fact_songplay": ["songplay_id", "start_time", "user_id", "user_agent"],
}

# Storage order of each star table (the key its files are range-partitioned and sorted on).
SORT_KEYS = {
    "dim_user": ["user_id"],
    "dim_song": ["song_id"],
    "dim_artist": ["artist_id"],
    "dim_time": ["start_time"],
    "fact_songplay": ["user_id"],
}

STAR_TABLES = ["dim_user", "dim_song", "dim_artist", "dim_time", "fact_songplay"]
STAGING_TABLES = ["staging_events", "staging_songs"]
ALL_TABLES = STAGING_TABLES + STAR_TABLES

TABLE_SCHEMAS = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "dim_user": DIM_USER,
    "dim_song": DIM_SONG,
    "dim_artist": DIM_ARTIST,
    "dim_time": DIM_TIME,
    "fact_songplay": FACT_SONGPLAY,
}
