"""Split documents into contiguous, size-balanced shards using a global running sum of bytes. No Python runs on executors."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.operators.frames import alias_columns

# Per-record storage overhead for the document id.
RECORD_OVERHEAD_BYTES = 8
# Ranges are hash-partitioned, so using several per partition reduces skew.
_RANGES_PER_PARTITION = 4


def stored_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus the record overhead."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )


def _bigint_array(values: Iterable[int]) -> Column:
    return F.expr(f"cast(array({', '.join(map(str, values))}) AS array<bigint>)")


def id_range(docs: DataFrame) -> Column:
    """Return each document's range index, splitting ``doc_id`` into ranges with roughly equal row counts.

    Boundaries are computed once and inlined as literals, so every pass and task retry sees the same
    ranges. Each row's range is found by binary search. Null ids are in range 0.
    """
    n_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sorted(
        {
            min(int(quantile), 2**63 - 1)
            for quantile in docs.approxQuantile("doc_id", probabilities, 0.1 / n_ranges)
        }
    )
    steps = _bigint_array(
        1 << power for power in reversed(range(len(boundaries).bit_length()))
    )

    def advance_search(index: Column, step: Column) -> Column:
        candidate = (index + step).cast("int")
        return F.when(
            F.try_element_at(_bigint_array(boundaries), candidate) <= F.col("doc_id"),
            candidate,
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_search)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    tie: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and zero-based position within the shard (``slot``).

    Rows are ordered by ``doc_id`` and their cumulative size is split into equal intervals. A row goes to the
    interval containing its midpoint, so a shard's size differs from the mean by at most its larger boundary row.
    The running sum is computed within id ranges and offset by the totals of all earlier ranges, which costs
    one shuffle of the rows. ``size`` defaults to :func:`stored_size` and must be positive.

    Null and empty texts count as 8 bytes. A text larger than a shard is not split and may leave other
    shards empty. Null ids sort first. Rows with duplicate ids are ordered by size and then the tiebreaker
    ``tie`` (by default a hash of the text), and each gets its own slot. Empty input gives empty output. Other
    columns pass through, but existing ``size``, ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = stored_size() if size is None else size
    tie = F.xxhash64("text") if tie is None else tie
    payload = F.struct("*").dropFields("size", "shard", "slot")
    sized_df = docs.select(
        "doc_id",
        *alias_columns(rest=payload, size=size, tie=tie, id_range=id_range(docs)),
    )

    totals = {
        range_id: sums
        for range_id, *sums in sized_df.groupBy("id_range")
        .agg(F.sum("size"), F.count("*"))
        .collect()
    }
    range_totals = [
        totals.get(range_id, (0, 0)) for range_id in range(max(totals, default=0) + 1)
    ]
    byte_offsets, row_offsets = (
        list(accumulate(values, initial=0)) for values in zip(*range_totals)
    )

    running_window = (
        Window.partitionBy("id_range")
        .orderBy("doc_id", "size", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.get(_bigint_array(byte_offsets), "id_range") + F.sum("size").over(
        running_window
    )
    position = F.get(_bigint_array(row_offsets), "id_range") + F.row_number().over(
        running_window
    )
    shard_sql = f"int(cast(2 * end - size AS decimal(20, 0)) * {n_shards} div {max(2 * byte_offsets[-1], 1)})"
    sharded_df = sized_df.select(
        "rest", "size", *alias_columns(end=end_offset, position=position)
    ).withColumn("shard", F.expr(shard_sql))
    shard_starts = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    return sharded_df.join(F.broadcast(shard_starts), "shard").select(
        "rest.*", "size", "shard", *alias_columns(slot="position - first")
    )


def write_shards(docs: DataFrame, output_path: str, n_shards: int) -> None:
    """Write the documents to a new directory as Parquet partitioned by shard, with multiple tasks writing each shard."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_path)
