"""Sensor stream deduplication that keeps keys, not payloads, in the state store.

A streaming aggregation detects new keys, and each micro-batch then selects the first arrival for each of them.
``dropDuplicates`` alone would keep an arbitrary record and shuffle every duplicate of a hot key to one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.times import MILLISECOND, timestamp_literal
from meterworks.operators.frames import alias_columns, union_by_name
from meterworks.operators.rules import SENSOR_RULES, Rule, passes_rules
from meterworks.operators.sensors import TIME_FIRST_KEY, filter_non_null_keys, valid
from meterworks.schemas import ARRIVAL_ORDER

# How far an event may lag the latest event time before it is dropped and its key is evicted from state.
WATERMARK_DELAY = "10 minutes"


def _deduplicate_stream(events: DataFrame, lateness: str | None) -> DataFrame:
    """Emit each (device, event time) key once, in the first micro-batch that contains it. Requires update mode.

    The aggregation re-emits a key for every duplicate, so a key is new only if all its records are in one batch.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across replays.
    keys_df = filter_non_null_keys(events).select(
        *TIME_FIRST_KEY, F.current_timestamp().alias("batch_ts")
    )
    group_cols = list(TIME_FIRST_KEY)
    if lateness is not None:
        # The watermark starts at the epoch. Clamp so events from a reset clock are not late in the first batch.
        clamped_df = keys_df.withColumn(
            "mark_ts", F.greatest("event_ts", timestamp_literal(MILLISECOND))
        )
        keys_df = clamped_df.withWatermark("mark_ts", lateness)
        group_cols = [*group_cols, "mark_ts"]
    flagged_df = keys_df.groupBy(*group_cols).agg(
        *alias_columns(is_new_key="min(batch_ts) = max(batch_ts)")
    )
    return flagged_df.filter("is_new_key").drop("mark_ts")


def get_batch_events(batch_df: DataFrame) -> DataFrame:
    """Return all events in a :meth:`CurationPolicy.tracked` micro-batch, including late events and duplicates."""
    return batch_df.filter("NOT is_new_key").drop("is_new_key")


@dataclass(frozen=True)
class CurationPolicy:
    """Deduplication and validation settings that determine which events become curated readings.

    An invalid first record suppresses later duplicates unless ``validate_first`` filters it out before
    deduplication, in which case it does not advance the watermark either. ``lateness=None`` disables
    the watermark, so late events are kept and state is never evicted, which suits a bounded replay.
    """

    lateness: str | None = WATERMARK_DELAY
    validate_first: bool = False
    rules: Sequence[Rule] = SENSOR_RULES

    def tracked(self, events: DataFrame) -> DataFrame:
        """Union the event stream with one marker row for each new key within the watermark."""
        eligible_df = valid(events, self.rules) if self.validate_first else events
        return union_by_name(
            events.withColumn("is_new_key", F.lit(False)),
            _deduplicate_stream(eligible_df, self.lateness),
        )

    def new_readings(self, batch_df: DataFrame) -> DataFrame:
        """Return the valid, deduplicated readings for the new keys in a :meth:`tracked` micro-batch."""
        if self.validate_first:
            batch_df = batch_df.filter(F.col("is_new_key") | passes_rules(self.rules))
        record = F.struct(
            *ARRIVAL_ORDER,
            *batch_df.drop(
                *TIME_FIRST_KEY, *ARRIVAL_ORDER, "is_corrupt", "is_new_key"
            ).columns
        )
        agg_exprs = alias_columns(
            first=F.min(F.when(~F.col("is_new_key"), record)), is_new="any(is_new_key)"
        )
        first_arrivals_df = (
            filter_non_null_keys(batch_df)
            .groupBy(*TIME_FIRST_KEY)
            .agg(*agg_exprs)
            .filter("is_new")
        )
        return valid(first_arrivals_df.select(*TIME_FIRST_KEY, "first.*"), self.rules)


LIVE_CURATION = CurationPolicy()
NO_WATERMARK_CURATION = CurationPolicy(lateness=None)
