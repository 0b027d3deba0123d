"""Reports on the JSON metrics log, where streaming runs append one record per micro-batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions import variants
from meterworks.functions.text import parse_json_record
from meterworks.functions.times import parse_iso_time
from meterworks.operators.frames import (
    prevent_filter_pushdown,
    alias_columns,
    sum_or_zero,
    get_top_rows,
)
from meterworks.operators.keyed import last_per_key
from meterworks.operators.sensors import METRIC_REASONS

# Sort each run's epochs in blocks of this many IDs to distribute long runs across tasks.
_EPOCHS_PER_BLOCK = 1 << 16


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse log lines, setting missing or mistyped fields to null. A null ``epoch_id`` marks an invalid record."""
    schema = ", ".join(
        f"`{name}` variant" for name in ("epoch_id", "ts", "rows", *METRIC_REASONS)
    )
    parsed_df = prevent_filter_pushdown(
        lines.withColumn("record", parse_json_record(F.col("line_text"), schema)),
        "record",
    )
    epoch = variants.integer_at("record.epoch_id")
    typed_df = parsed_df.select(
        "line_id",
        "file_path",
        "run_id",
        *alias_columns(
            epoch_id=F.when(epoch >= 0, epoch),
            ts=parse_iso_time(variants.string_at("record.ts")),
            n_rows=variants.integer_at("record.rows"),
        ),
        *(variants.integer_at(f"record.{name}").alias(name) for name in METRIC_REASONS),
    )
    return prevent_filter_pushdown(typed_df, "epoch_id")


def _filter_valid_records(log_df: DataFrame) -> DataFrame:
    return log_df.filter("epoch_id IS NOT NULL")


def _deduplicate_batches(log_df: DataFrame) -> DataFrame:
    """Keep the latest record for each batch, since a batch replayed after a restart may be logged again."""
    return last_per_key(
        _filter_valid_records(log_df), ["epoch_id", "run_id"], ["ts", "line_id"]
    )


def get_latest_records(log_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the latest ``n`` records, ranked in ``recency``. Null timestamps sort last, ordered by file path."""
    newest_first = [F.desc_nulls_last("ts"), F.desc("file_path"), F.desc("line_id")]
    return get_top_rows(_filter_valid_records(log_df), newest_first, n, "recency").drop(
        "line_id", "file_path"
    )


def compute_log_totals(log_df: DataFrame) -> DataFrame:
    """Sum all counts over the deduplicated batches into a single row."""
    return _deduplicate_batches(log_df).agg(
        *(sum_or_zero(name).alias(name) for name in ("n_rows", *METRIC_REASONS))
    )


def compute_daily_rates(log_df: DataFrame) -> DataFrame:
    """Compute batch, row and violation counts and the violation rate per date partition, after deduplicating batches."""
    derived_cols = alias_columns(
        log_date=F.regexp_extract(
            "file_path", r"(?:^|/)date=(\d{4}-\d\d-\d\d)(?:/|\z)", 1
        ).try_cast("date"),
        violations=" + ".join(f"nvl({name}, 0)" for name in METRIC_REASONS),
    )
    by_date = _deduplicate_batches(
        log_df.select("run_id", "epoch_id", "ts", "line_id", "n_rows", *derived_cols)
    ).groupBy("log_date")
    totals = by_date.agg(
        *alias_columns(
            n_batches="count(*)",
            n_rows=sum_or_zero("n_rows"),
            violations="sum(violations)",
        )
    )
    return totals.withColumn("violation_rate", F.try_divide("violations", "n_rows"))


def audit_epochs(log_df: DataFrame) -> DataFrame:
    """Report invalid log lines, replayed epochs and missing epochs for each run."""
    epochs = (
        log_df.groupBy("run_id", "epoch_id")
        .count()
        .withColumn("block", F.expr(f"epoch_id div {_EPOCHS_PER_BLOCK}"))
    )
    prev_epoch = F.lag("epoch_id").over(
        Window.partitionBy("run_id", "block").orderBy("epoch_id")
    )
    gaps = epochs.withColumn("gap", F.col("epoch_id") - prev_epoch - 1)
    block_stats = gaps.groupBy("run_id", "block").agg(
        *alias_columns(
            bad_lines="sum(if(epoch_id IS NULL, count, 0))",
            n_epochs="count(epoch_id)",
            replayed="count_if(epoch_id IS NOT NULL AND count > 1)",
            first_epoch="min(epoch_id)",
            last_epoch="max(epoch_id)",
            gap_inside="max(gap)",
        )
    )
    prev_block_end = F.coalesce(
        F.lag("last_epoch").over(Window.partitionBy("run_id").orderBy("block")),
        F.lit(-1),
    )
    by_run = block_stats.withColumn(
        "gap_before", F.col("first_epoch") - 1 - prev_block_end
    ).groupBy("run_id")
    return by_run.agg(
        *alias_columns(
            bad_lines="sum(bad_lines)",
            n_epochs="sum(n_epochs)",
            last_epoch="max(last_epoch)",
            replayed_epochs="sum(replayed)",
            missing_epochs="nvl(max(last_epoch) - sum(n_epochs) + 1, 0)",
            longest_gap="max(greatest(gap_inside, gap_before, 0))",
        )
    )
