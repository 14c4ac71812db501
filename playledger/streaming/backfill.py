"""Backfill a streaming job by replaying archived rows through it before it goes live."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    timestamp_diff,
    width_bucket,
)

from playledger.operators.totals import overall
from playledger.session import unsorted_writes
from playledger.sources import files
from playledger.streaming.job import StreamJob

# Limit memory use: each file that a task keeps open has its own buffers.
_MAX_OPEN_FILES = 16


def backfill(
    job: StreamJob,
    archive_df: DataFrame,
    order_cols: Sequence[Column],
    instalments: int,
) -> None:
    """Replay an archive into ``<root>/inbox`` in ``instalments`` chunks, ordered by ``order_cols``.

    A single pass over the archive stages the job's input columns, with one directory per chunk.
    Each directory is then moved into the inbox as a unit, and the job resumes from its checkpoint,
    processes the chunk and stops. The job can then be started on the same inbox for live data.
    """
    spark, input_dir = job.spark, f"{job.root}/inbox"
    files.make_folder(spark, input_dir)
    chunk_col = instalment_number(archive_df, order_cols, instalments).alias(
        "instalment"
    )
    with files.staging_folder(spark, job.root) as staging_dir:
        writer = archive_df.select(*job.input_columns, chunk_col).write.partitionBy(
            "instalment"
        )
        with unsorted_writes(
            archive_df.sparkSession, min(instalments, _MAX_OPEN_FILES)
        ):
            writer.format(job.input_format).mode("append").save(staging_dir)
        for chunk_number in range(1, instalments + 1):
            if files.exists(
                spark, chunk_dir := f"{staging_dir}/instalment={chunk_number}"
            ):
                files.move(spark, chunk_dir, f"{input_dir}/backfill-{uuid.uuid4().hex}")
            job.catch_up(input_dir)


def backfill_plays(job: StreamJob, plays: DataFrame, instalments: int) -> None:
    """Run :func:`backfill` in arrival order, so that late-arriving plays are also replayed late."""
    received = col("received_at")
    micros = timestamp_diff(
        "microsecond", lit("1970-01-01").cast("timestamp_ntz"), received
    )
    backfill(job, plays, [micros, col("play_id")], instalments)


def instalment_number(
    df: DataFrame, order_cols: Sequence[Column], num_buckets: int
) -> Column:
    """Assign each row to one of ``num_buckets`` equal-width buckets, numbered from 1.

    ``order_cols`` are numeric columns from coarse to fine; the first that varies in ``df`` is used.
    """
    bounds = overall(df, array(*(array(F.min(c), F.max(c)) for c in order_cols)))
    buckets = (
        width_bucket(c, bounds[i][0], bounds[i][1], num_buckets)
        for i, c in enumerate(order_cols)
    )
    return least(coalesce(*buckets), lit(num_buckets))
