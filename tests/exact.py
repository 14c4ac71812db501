"""Reference pandas implementations of the play views, for results that SQL cannot express."""

from functools import cache

import pandas as pd

TRACK_KEY = ["artist_name", "track_name"]


@cache
def raw_plays(data_dir: str) -> pd.DataFrame:
    """Read all plays, parsing valid, well-formed end times into ``ended_at``."""
    plays = pd.read_parquet(f"{data_dir}/plays.parquet")
    is_well_formed = plays.end_time.str.fullmatch(
        r"\d\d/\d\d/\d{4} \d\d:\d\d", na=False
    )
    end_times = plays.end_time.where(is_well_formed)
    return plays.assign(
        ended_at=pd.to_datetime(end_times, format="%m/%d/%Y %H:%M", errors="coerce")
    )


def fact_plays(data_dir: str) -> pd.DataFrame:
    """Return plays over 30 seconds with a non-null end time and year, excluding header rows."""
    plays = raw_plays(data_dir).dropna(subset=["end_time", "end_year"])
    return plays[(plays.end_time != "end_time") & (plays.played_ms > 30_000)]


def timed_plays(data_dir: str) -> pd.DataFrame:
    """Return fact plays with a valid end time."""
    plays = fact_plays(data_dir).dropna(subset=["ended_at"])
    return plays.assign(play_day=plays.ended_at.dt.date)


def track_plays(data_dir: str) -> pd.DataFrame:
    """Return timed plays with a non-null artist and title, adding that pair as ``track``."""
    plays = timed_plays(data_dir).dropna(subset=TRACK_KEY)
    return plays.assign(track=list(zip(plays.artist_name, plays.track_name)))


def transitions(data_dir: str) -> pd.DataFrame:
    """Return plays that follow a different track (``source``) within 30 minutes."""
    plays = track_plays(data_dir).sort_values(["ended_at", "play_id", "received_at"])
    previous = plays.groupby("listener_id")[["track", "ended_at"]].shift()
    is_within_gap = plays.ended_at - previous.ended_at <= pd.Timedelta(minutes=30)
    return plays.assign(source=previous.track)[
        is_within_gap & (plays.track != previous.track)
    ]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive example scores above a negative one."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )
