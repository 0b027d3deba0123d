"""Shared classifier training utilities: fixed-size array aggregation and bounded sampling."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_CLASSES = 256
_BLOCKS = 256
_BLOCK_COLUMNS = "block int, cells binary"


def sum_partition_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into an array of fixed ``shape``, calling ``accumulate`` to add each batch in place.

    Each partition builds a partial array. The partials are split into blocks and summed by block on
    the executors, so the driver collects only one array regardless of the partition count.
    """

    def to_record_batch(blocks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        nonzero_blocks = {
            block_id: cells.tobytes() for block_id, cells in blocks if cells.any()
        }
        columns = [
            pa.array(list(nonzero_blocks), pa.int32()),
            pa.array(list(nonzero_blocks.values()), pa.binary()),
        ]
        return pa.record_batch(columns, ["block", "cells"])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(shape)
        for batch in batches:
            accumulate(partial, batch)
        yield to_record_batch(enumerate(np.array_split(partial.ravel(), _BLOCKS)))

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for block_id, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[block_id] += np.frombuffer(cells.as_buffer())
        yield to_record_batch(sums.items())

    total = np.zeros(shape)
    blocks = np.array_split(total.ravel(), _BLOCKS)
    partials = df.mapInArrow(sum_partition, _BLOCK_COLUMNS).repartition("block")
    for block_id, cells in partials.mapInArrow(sum_blocks, _BLOCK_COLUMNS).collect():
        blocks[block_id][:] = np.frombuffer(cells)
    return total


def balanced_sample(
    labelled: DataFrame, max_rows: int, max_bytes: int, max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Sample distinct ``text`` and ``label`` rows in a pseudorandom order that is independent of partitioning.

    The sample is capped at ``max_rows`` rows and ``max_bytes`` in total, and texts are never truncated. Each of
    the ``max_classes`` most frequent labels gets an equal quota of both, so rare classes are kept in full and
    frequent ones are downsampled. Duplicate texts count once, including when computing class sizes.
    """
    labelled = labelled.select(
        F.coalesce("text", F.lit("")).alias("text"), "label"
    ).filter("label IS NOT NULL")
    text_bytes = F.octet_length("text")
    sort_key = F.xxhash64("label", "text")
    distinct_df = labelled.select(
        "label", F.xxhash64("text"), text_bytes.alias("size")
    ).distinct()
    class_sizes = distinct_df.groupBy("label").agg(
        F.count("*").alias("n_rows"), F.sum(F.col("size") + 1)
    )
    classes = (
        class_sizes.orderBy(F.desc("n_rows"), "label").limit(max_classes).collect()
    )
    fraction = F.when(F.lit(False), 0.0)
    for label, n_rows, n_bytes in classes:
        fraction = fraction.when(
            F.col("label") == label,
            min(max_rows / n_rows, max_bytes / n_bytes) / len(classes),
        )
    sampled = labelled.filter(
        (F.xxhash64("text") / 2.0**64 + 0.5 < fraction) & (text_bytes <= max_bytes // 2)
    ).distinct()
    # Sampling only meets the quota on average, so cap each class to keep it from displacing the others.
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(sort_key))
    quota = max_rows // max(len(classes), 1)
    sampled = (
        sampled.withColumn("place", row_number)
        .filter(F.col("place") <= max(quota, 1))
        .drop("place")
    )
    cumulative_bytes = F.sum(text_bytes).over(Window.orderBy(sort_key))
    return (
        sampled.orderBy(sort_key)
        .limit(max_rows)
        .withColumn("fits", cumulative_bytes <= max_bytes)
        .filter("fits")
        .drop("fits")
    )
