"""Interleave sources in their target proportions using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into equal blocks. Block j of a source with weight w
is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Assigning every slot to the
released block with the earliest deadline meets all deadlines, so after any number of slots each
source is less than one block from its target share (Baruah et al., 1996).

Scheduling is sequential, but with integer shares the schedule repeats with a period equal to their
sum. Only one period is scheduled, and each block's slot is then computed from it independently.

The period is divided among *streams*. Low-weight sources of nearly equal weight share one stream
round-robin, so the period stays short regardless of the number of sources. Each of a stream's m
members has 1/m of its weight. The stream's turns from j * m to (j + 1) * m - 1 then all lie between
the release and the deadline of a member's block j, so the bound also holds for each member.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    nullif,
    sequence,
    struct,
    transform,
    when,
)

from playledger.functions.columns import zero_if_null, int_div
from playledger.llm.common.documents import (
    select_chosen_rows,
    doc_id,
    let,
    text_hash,
    document_text,
)
from playledger.llm.common.offsets import with_shuffled_offsets
from playledger.operators.lineage import materialize_to_parquet

# Weights that need a longer period are rounded to fit approximately this many slots.
MAX_PERIOD = 4096

# Quotas below this fraction of the total share one stream per log-scale bucket, about 4% wide.
_LOW_WEIGHT_THRESHOLD = 1 / 256
_BUCKETS_PER_DOUBLING = 16

_UNLIMITED = 2**63 - 1


@dataclass(frozen=True)
class Mixture:
    """Target ``weights`` by source and a total character budget (None for unlimited).

    Null and unlisted sources share the weight under the key None.
    """

    weights: Mapping[str | None, float]
    budget_chars: int | None = None

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")
        if not any(self.weights.values()) or len(self.weights) > MAX_PERIOD:
            raise ValueError(
                f"give from 1 to {MAX_PERIOD} sources, not all of weight 0"
            )

    def shares(self) -> list[int]:
        """Return each source's slots per period: exact if possible, and 0 only for zero weight."""
        return _slots_per_period(self.weights.values())

    def quotas(self) -> list[int]:
        """Return each source's character quota: its exact share of the budget, rounded up."""
        if self.budget_chars is None:
            return [_UNLIMITED] * len(self.weights)
        ratios = _normalise_weights(self.weights.values())
        return [
            min(math.ceil(ratio * self.budget_chars), _UNLIMITED) for ratio in ratios
        ]


@dataclass(frozen=True)
class Quotas:
    """A mixture of any number of sources, stored as a ``table`` with one row per ``source``.

    ``supply`` is the number of characters available. ``quota`` is the number to sample, at least 1.
    """

    table: DataFrame


class _Streams(NamedTuple):
    """Each stream's slots per period and source count, plus the rows assigned to the streams.

    Each row has its ``stream``, its source's index in that stream (``member``), and its ``quota``.
    """

    shares: list[int]
    members: list[int]
    rows: DataFrame


def unimax_mixture(docs: DataFrame, share: float = 0.8, fill: bool = False) -> Quotas:
    """Compute the most uniform quotas that sample ``share`` of the corpus without replacement.

    Small sources are used in full and large ones are capped equally (UniMax; Chung et al., 2023).
    Every source gets its own quota; null sources count as one.

    With ``fill``, ``share`` only sets the weights, and the budget is the most that the sources can
    supply at those weights: all quotas scale proportionally until one source is exhausted.
    """
    supply_df = materialize_to_parquet(
        docs.groupBy(_source()).agg(F.sum(_doc_chars()).alias("supply"))
    )
    supply = col("supply")
    total, min_supply = supply_df.agg(
        zero_if_null(F.sum(supply)), zero_if_null(F.min(supply))
    ).first()
    # Any cap up to the minimum supply gives the same uniform weights.
    cap = min_supply if fill else 1
    # Newton's method: split the shortfall among the sources whose supply exceeds the cap. It never
    # overshoots, and each iteration halves either the shortfall or the number of those sources.
    while True:
        quotas = supply_df.withColumn("quota", least(supply, lit(cap)))
        allocated, capped = quotas.agg(
            zero_if_null(F.sum("quota")), count_if(supply > cap)
        ).first()
        shortfall = math.ceil(share * total) - allocated
        if shortfall <= 0 or not capped:
            return Quotas(quotas)
        cap += -(-shortfall // capped)


def schedule_sources(
    docs: DataFrame, mixture: Mixture | Quotas, block_chars: int = 8192, seed: int = 0
) -> DataFrame:
    """Assign each document a slot in the mixture. Sort by ``slot`` and ``position`` to read it.

    ``position`` is the document's character offset within its source. ``block``, ``release``,
    ``deadline`` and ``slot`` describe the block in which it starts; a long document also spans its
    source's next blocks. These are based on ``weight``, the source's fraction of the slots, which
    the schedule may have rounded. A document is ``selected`` if it starts within its source's exact
    quota. An exhausted source leaves its later slots empty. ``source`` is the key in the mixture,
    so it is null for all sources that share the weight under None.

    A document whose source has no weight gets null schedule columns and is not selected. A null or
    empty text counts as one character, and a null id is treated like any other id. Rows are
    deduplicated by id and text, keeping the source that comes first in the mixture. Deadline ties
    also go to the source listed first; :class:`Quotas` streams are ordered by minimum supply.
    Empty input returns no rows. Other columns are ignored.
    """
    assign = _streams_by_quota if isinstance(mixture, Quotas) else _streams_by_weight
    streams = assign(
        docs.select(doc_id(), text_hash(), _source(), _doc_chars().alias("size")),
        mixture,
    )
    shares = streams.shares
    period = sum(shares)
    assignment = when(
        col("stream").isNotNull(), struct("stream", "member", "source", "quota")
    )
    source_key = coalesce(col("member") * len(shares) + col("stream"), lit(-1))
    deduped_df = materialize_to_parquet(
        streams.rows.groupBy("doc_id", "text_hash", "size")
        .agg(F.min(assignment).alias("seat"))
        .select("doc_id", "text_hash", "size", "seat.*")
        .withColumn("lane", source_key)
    )
    share = nullif(get(lit(shares), "stream"), lit(0))
    num_members = get(lit(streams.members), "stream").cast("long")
    position = when(share.isNotNull(), col("position"))
    block = int_div(position, block_chars)
    stream_turn = block * num_members + col("member")
    key_cols = ["doc_id", "text_hash"]
    return (
        with_shuffled_offsets(
            deduped_df, col("size"), "lane", key_cols, "position", seed
        )
        .withColumn("turn", stream_turn % share)
        .join(
            broadcast(_build_period_schedule(docs.sparkSession, shares)),
            ["stream", "turn"],
            "left",
        )
        .select(
            "doc_id",
            "source",
            (share / (period * num_members)).alias("weight"),
            col("size").alias("n_chars"),
            position.alias("position"),
            block.alias("block"),
            _release_slot(block, share, period * num_members).alias("release"),
            _deadline_slot(block, share, period * num_members).alias("deadline"),
            (int_div(stream_turn, share) * period + col("slot")).alias("slot"),
            coalesce(position < col("quota"), lit(False)).alias("selected"),
            "text_hash",
        )
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture | Quotas, block_chars: int = 8192, seed: int = 0
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, in order, with all columns."""
    schedule = schedule_sources(docs, mixture, block_chars, seed)
    return select_chosen_rows(docs, schedule.filter("selected"), "slot", "position")


def _slots_per_period(weights: Iterable[float]) -> list[int]:
    ratios = _normalise_weights(weights)
    period = min(math.lcm(*(ratio.denominator for ratio in ratios)), MAX_PERIOD)
    return [max(round(ratio * period), 1) if ratio else 0 for ratio in ratios]


def _normalise_weights(weights: Iterable[float]) -> list[Fraction]:
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    return [weight / total for weight in exact_weights]


def _streams_by_weight(rows: DataFrame, mixture: Mixture) -> _Streams:
    """Assign rows to streams, with one stream per entry in the mixture's weights."""
    shares = mixture.shares()
    assignment_cols = {
        "member": lit(0),
        "source": get(lit(list(mixture.weights)).cast("array<string>"), "stream"),
        "quota": get(lit(mixture.quotas()), "stream"),
    }
    assigned_df = rows.withColumn("stream", _stream_index(mixture)).withColumns(
        assignment_cols
    )
    return _Streams(shares, [1] * len(shares), assigned_df)


def _streams_by_quota(rows: DataFrame, quotas: Quotas) -> _Streams:
    """Assign rows to streams, one per high-weight source and one per bucket of low-weight sources.

    Collects only one row per stream: at most 256 high-weight sources, and 16 buckets per quota bit.
    """
    total = quotas.table.agg(zero_if_null(F.sum("quota"))).first()[0]
    source_label = concat_ws(" ", lit("source"), "source")
    bucket = floor(log2("quota") * _BUCKETS_PER_DOUBLING).cast("string")
    is_low_weight = col("quota") < total * _LOW_WEIGHT_THRESHOLD
    labelled = quotas.table.withColumn(
        "label", when(is_low_weight, bucket).otherwise(source_label)
    )
    stats = labelled.groupBy("label").agg(
        F.min("supply").alias("low"), F.sum("quota"), F.count("*")
    )
    streams = sorted(stats.collect(), key=lambda row: (row.low, row.label))
    # If there are no sources, use a placeholder stream so that the period is not empty.
    labels, _, weights, member_counts = map(list, zip(*streams or [("", 0, 1, 1)]))

    stream = (array_position(lit(labels), col("label")) - 1).cast("int")
    sources = labelled.select(
        col("source").alias("name"), "quota", stream.alias("stream")
    )
    lookup_df = materialize_to_parquet(
        with_shuffled_offsets(sources, lit(1), "stream", ["name"], "member")
    )
    assigned_df = rows.join(lookup_df, col("source").eqNullSafe(col("name")), "left")
    return _Streams(_slots_per_period(weights), member_counts, assigned_df)


def _build_period_schedule(spark: SparkSession, shares: list[int]) -> DataFrame:
    """Schedule one period earliest-deadline-first, mapping ``stream`` and ``turn`` to ``slot``.

    The result has at most twice ``MAX_PERIOD`` rows, so it is safe to broadcast.
    """
    period = sum(shares)

    def make_state(counts: Column, turns: Column) -> Column:
        return struct(counts.alias("taken"), turns.alias("turns"))

    def fill_slot(acc: Column, slot: Column) -> Column:
        def make_candidate(share: Column, stream: Column) -> Column:
            turn = acc["taken"][stream]
            due = _deadline_slot(turn, share, period).alias("due")
            entry = struct(
                due, stream.alias("stream"), turn.alias("turn"), slot.alias("slot")
            )
            return when(
                (share > 0) & (_release_slot(turn, share, period) <= slot), entry
            )

        def assign_slot(selected: Column) -> Column:
            stream = selected["stream"]
            counts = transform(
                acc["taken"], lambda count, i: count + (i == stream).cast("int")
            )
            return make_state(
                counts, array_append(acc["turns"], selected.dropFields("due"))
            )

        return let(array_min(transform(lit(shares), make_candidate)), assign_slot)

    initial_state = make_state(
        array_repeat(lit(0), len(shares)).cast("array<long>"),
        array().cast("array<struct<stream int, turn long, slot int>>"),
    )
    final_state = aggregate(sequence(lit(0), lit(period - 1)), initial_state, fill_slot)
    return spark.range(1, numPartitions=1).select(inline(final_state["turns"]))


def _release_slot(block: Column, share: Column, period: Column | int) -> Column:
    return int_div(block * period, share)


def _deadline_slot(block: Column, share: Column, period: Column | int) -> Column:
    return int_div((block + 1) * period + share - 1, share)


def _stream_index(mixture: Mixture) -> Column:
    """Return the index of a row's source in the mixture's weights, or null if no weight applies."""
    sources = list(mixture.weights)
    index = array_position(lit(sources).cast("array<string>"), _source()) - 1
    default_index = sources.index(None) if None in sources else None
    return when(index >= 0, index).otherwise(default_index).cast("int")


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _doc_chars() -> Column:
    return greatest(length(document_text()), lit(1)).cast("long")
