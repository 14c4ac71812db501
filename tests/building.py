"""Helpers for building small test inputs. All artists, titles and listeners are fictional."""

import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger import schemas
from playledger.functions.dates import WEEKDAYS
from playledger.sources.tables import SCHEMAS

HEADER_LINE = ",".join(schemas.EXPORT.names)

_play_ids = count(1_000_000)


def play(at: str | datetime = "2025-04-13 09:05", **overrides: object) -> dict:
    """Build a valid, on-time record of a three-minute play that ends at the given time."""
    ended_at = datetime.fromisoformat(at) if isinstance(at, str) else at
    return {
        "play_id": next(_play_ids),
        "listener_id": 1,
        "end_time": f"{ended_at:%m/%d/%Y %H:%M}",
        "end_year": ended_at.year,
        "end_month": ended_at.month,
        "end_date": ended_at.day,
        "end_day": WEEKDAYS[ended_at.weekday()],
        "end_hour_utc": ended_at.hour,
        "end_hour_pst": (ended_at.hour - 8) % 24,
        "artist_name": "Artist",
        "track_name": "Title",
        "album_name": "Album",
        "release_year": 2024,
        "release_country": "Norland",
        "album_type": "LP",
        "played_ms": 180_000,
        "played_min": "3.00",
        "played_h": "0.05",
        "received_at": ended_at + timedelta(minutes=1),
    } | overrides


def make_plays(**fields: object) -> list[dict]:
    """Build one :func:`play` per row of the zipped list arguments; other values apply to all."""
    list_fields = {
        name: value for name, value in fields.items() if isinstance(value, list)
    }
    return [
        play(**fields | dict(zip(list_fields, row)))
        for row in zip(*list_fields.values(), strict=True)
    ]


def album(
    album_id: int, released: str | None = "2024-01-01", **overrides: object
) -> dict:
    """Build a record for an edition of the album that :func:`play` uses by default."""
    release_date = released and date.fromisoformat(released)
    return play() | {"album_id": album_id, "release_date": release_date} | overrides


def make_export_line(at: str = "2025-04-13 09:05", **overrides: object) -> str:
    """Format a :func:`play` as a CSV export line. Values are written as given, without quoting."""
    fields = play(at, **overrides)
    values = (fields[name] for name in schemas.EXPORT.names)
    return ",".join("" if value is None else str(value) for value in values)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_plays_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw plays."""
    return make_df(spark, schemas.PLAY, rows)


def write_parquet(path: Path, schema: StructType, rows: Iterable[tuple | dict]) -> None:
    """Write rows to a single Parquet file."""
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(folder: Path, **rows: Iterable[tuple | dict]) -> str:
    """Write all five input tables. Tables not given in ``rows`` are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, rows.get(name, []))
    return str(folder)


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of the Parquet files visible to a reader of ``folder``."""
    relative_paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*.parquet")
    )
    return {
        str(path) for path in relative_paths if not path.parts[0].startswith(("_", "."))
    }


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def shuffle_row_counts(executed_df: DataFrame) -> list[int]:
    """Return the row count of each shuffle stage of an already collected DataFrame."""
    plan = executed_df.sparkSession._jvm.PythonSQLUtils.explainString(
        executed_df._jdf.queryExecution(), "formatted"
    )
    return [
        int(float(row_count))
        for row_count in re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)
    ]


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
