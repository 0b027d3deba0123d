"""Data quality rules. Reports, quality gates, quarantines and streaming metrics share one rule type."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.schemas import DROPOFF, PICKUP


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate that is true for invalid rows. A row passes if the predicate evaluates to null."""

    name: str
    broken_when: str
    category: str = ""

    @property
    def metric(self) -> str:
        """The metric name used in reports."""
        return f"{self.category}.{self.name}" if self.category else self.name

    @property
    def broken(self) -> Column:
        """A non-null boolean column indicating whether a row violates the rule."""
        return F.expr(f"({self.broken_when}) IS TRUE")


def ordering_rule(name: str, start_col: str, end_col: str) -> Rule:
    """Create a rule requiring ``start_col`` to be strictly less than ``end_col``."""
    return Rule(name, f"{start_col} >= {end_col}", "accuracy")


def in_range(name: str, column: str, min_value: float, max_value: float) -> Rule:
    """Create a rule requiring a column to be within an inclusive range."""
    return Rule(name, f"{column} < {min_value} OR {column} > {max_value}", "validity")


def not_null(name: str, column: str) -> Rule:
    """Create a rule requiring a column to be non-null."""
    return Rule(name, f"{column} IS NULL", "completeness")


def violation_count(rules: Sequence[Rule]) -> Column:
    """Count the rules that each row violates."""
    return F.expr(" + ".join(f"if({rule.broken_when}, 1, 0)" for rule in rules) or "0")


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true for rows that pass all rules."""
    return violation_count(rules) == 0


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of violated rules in rule order, or an empty string if there are none."""
    return F.concat_ws(",", *(F.when(rule.broken, rule.name) for rule in rules))


# Validation rules and thresholds for trips with parsed timestamps.
TRIP_RULES = (
    ordering_rule("bad_time_order", PICKUP, DROPOFF),
    in_range("bad_trip_distance", "trip_distance", 0, 300),
    in_range("bad_fare_amount", "fare_amount", 0, 1000),
    not_null("missing_pickup_ts", PICKUP),
    not_null("missing_dropoff_ts", DROPOFF),
    not_null("missing_pax", "passenger_count"),
)

# Validation rules and thresholds for the monthly summary.
SUMMARY_RULES = (
    Rule("invalid_month", "month NOT BETWEEN 1 AND 12"),
    Rule("invalid_n_trips", "n_trips < 0"),
    Rule("invalid_avg_total_amount", "avg_total_amount NOT BETWEEN 0 AND 1000"),
    Rule("missing_passenger_count", "passenger_count IS NULL"),
    Rule("non_integer_passenger_count", "passenger_count % 1 != 0"),
    Rule("invalid_passenger_lt_minus1", "passenger_count < -1"),
)

# Allowed statuses, validation rules and thresholds for sensor readings. Rule names are used as quarantine reasons.
SENSOR_STATUSES = ("OK", "WARN", "FAIL")
MISSING_KEY = Rule("missing_key", "device_id IS NULL OR event_ts IS NULL")
INVALID_STATUS = Rule("invalid_status", f"status NOT IN {SENSOR_STATUSES}")
SENSOR_RULES = (
    MISSING_KEY,
    Rule("invalid_temp", "temperature_c < -50 OR temperature_c > 150"),
    Rule("missing_temp", "temperature_c IS NULL"),
    Rule("invalid_vibe", "vibration_g < 0"),
    INVALID_STATUS,
)

# Optional. Apply before deduplication so one fast clock cannot advance the watermark and make other devices' events late.
CLOCK_AHEAD = Rule(
    "clock_ahead", "unix_seconds(event_ts) - unix_seconds(ingest_ts) > 60"
)
