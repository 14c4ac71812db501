"""Explicit schemas for the input and warehouse tables. No schema is inferred from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# The 16 fields of a listening export record, in file order.
EXPORT = build_schema(
    end_time=TEXT,
    end_year=INT,
    end_month=INT,
    end_date=INT,
    end_day=TEXT,
    end_hour_utc=INT,
    end_hour_pst=INT,
    artist_name=TEXT,
    track_name=TEXT,
    album_name=TEXT,
    release_year=INT,
    release_country=TEXT,
    album_type=TEXT,
    played_ms=LONG,
    played_min=TEXT,
    played_h=TEXT,
)

# A raw play from the collector: play and listener IDs, the export fields and the arrival time.
PLAY = build_schema(
    *build_schema(play_id=LONG, listener_id=LONG), *EXPORT, received_at=TIME
)

EXPORT_LINE = build_schema(file_id=LONG, line_no=LONG, line_text=TEXT)

ALBUM = build_schema(
    album_id=LONG,
    artist_name=TEXT,
    album_name=TEXT,
    release_date=DATE,
    release_country=TEXT,
    album_type=TEXT,
)

ALBUM_TRACK = build_schema(
    track_id=LONG, album_id=LONG, track_name=TEXT, length_ms=LONG
)

CLEANED = build_schema(*EXPORT, bpm=INT)

FACT = build_schema(
    *(
        field
        for field in CLEANED
        if field.name not in ("end_year", "end_month", "end_date")
    ),
    year=INT,
    month=INT,
)

FACT_WITH_LISTENERS = build_schema(PLAY["listener_id"], *FACT)

TIME_COUNTS = build_schema(
    end_year=INT,
    end_month=INT,
    end_date=INT,
    end_day=TEXT,
    end_hour_utc=INT,
    end_hour_pst=INT,
    number_of_streams=LONG,
    total_time_played_ms=LONG,
    total_time_played_h=DOUBLE,
    average_ms_played=DOUBLE,
    average_min_played=DOUBLE,
)

ALBUM_SUMMARY = build_schema(
    release_year=INT,
    album_type=TEXT,
    album_name=TEXT,
    track_name=TEXT,
    bpm=INT,
    number_of_streams=LONG,
    total_time_played=DOUBLE,
    total_time_played_h=DOUBLE,
    average_ms_played=DOUBLE,
    average_ms_played_min=DOUBLE,
    song_length_min=TEXT,
    avg_percent_song_played=DOUBLE,
)

# The persisted album summary, with the exact sums needed for incremental updates.
STORED_ALBUM_SUMMARY = build_schema(
    *ALBUM_SUMMARY, total_played_ms=LONG, total_heard_ms=LONG
)
