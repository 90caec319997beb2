"""Bin packing of document chunks into as few training sequences as possible."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.llm.packing_plan import Batch, plan_packing
from macrolake.llm.workspace import materialize_result
from macrolake.sources.readers import create_literal_df


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing chunks into sequences of up to `capacity` tokens.

    Chunks longer than `small_share * capacity` are rounded up to at most `groups` distinct sizes.
    For row numbering, chunks are salted into about `slices` window partitions of similar size,
    which prevents skew when one length is very common.
    """

    capacity: int = 2048
    groups: int = 512
    small_share: float = 1 / 4
    slices: int = 8192

    def __post_init__(self):
        if min(self.capacity, self.groups, self.slices) < 1:
            raise ValueError(f"Sizes must be positive: {self}")


def pack_pieces(
    chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`; sequences are contiguous from 0.

    `chunks` must have `doc_id`, `piece` and `length`, as produced by `tokenize_and_chunk`. A length
    that is not between 1 and the capacity raises ValueError. Other columns are preserved, and
    duplicate rows are packed separately.

    A single plan covers the whole corpus. It is built from the length histogram, which has at most
    `capacity` rows, and maps the nth chunk of each length to its position.
    """
    df = materialize_result(chunks.drop("sequence_id", "offset")).select(
        F.struct("*").alias("row"), F.col("length").cast("long").alias("length")
    )
    valid_length = F.when(
        F.col("length").between(1, settings.capacity), F.col("length")
    )
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {settings.capacity} tokens long"
        )

    small_length = int(settings.small_share * settings.capacity)
    plan = plan_packing(histogram, settings.capacity, settings.groups, small_length)
    slot_ranges = create_literal_df(
        chunks.sparkSession,
        list(_iter_slot_ranges(plan)),
        "length long, first long, last long, times long, first_sequence long, first_offset long",
    )
    return (
        _number_within_length(df, histogram, settings.slices)
        .join(F.broadcast(slot_ranges), "length")
        .filter("number BETWEEN first AND last")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) div times AS sequence_id",
            "first_offset + (number - first) % times * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its chunks' `doc_ids` and `offsets`."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _iter_slot_ranges(plan: list[Batch]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk numbers and its starting position for each batch and length."""
    assigned_counts, sequence_id = Counter(), 0
    for batch in plan:
        offset = 0
        for length, per_sequence in Counter(batch.lengths).items():
            first = assigned_counts[length]
            assigned_counts[length] += per_sequence * batch.count
            yield length, first, assigned_counts[
                length
            ] - 1, per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += batch.count


def _number_within_length(
    df: DataFrame, histogram: dict[int, int], n_slices: int
) -> DataFrame:
    """Number the chunks of each length from 0, in a deterministic order that mixes documents."""
    total = sum(histogram.values())
    n_salts = [
        (length, math.ceil(n_slices * n / total)) for length, n in histogram.items()
    ]
    n_salts = create_literal_df(df.sparkSession, n_salts, "length long, slices long")
    row_hash = F.xxhash64("row.doc_id", "row.piece")
    salted = df.join(F.broadcast(n_salts), "length").withColumn(
        "slice", F.pmod(row_hash, "slices")
    )
    offsets, running_counts = [], Counter()
    # The collect is bounded: at most `n_slices` rows, plus one per distinct length.
    for length, salt, count in sorted(
        salted.groupBy("length", "slice").count().collect()
    ):
        offsets.append((length, salt, running_counts[length]))
        running_counts[length] += count
    offsets = create_literal_df(
        df.sparkSession, offsets, "length long, slice long, base long"
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy(row_hash)
    )
    return salted.join(F.broadcast(offsets), ["length", "slice"]).select(
        "row", "length", (F.col("base") + row_number - 1).alias("number")
    )
