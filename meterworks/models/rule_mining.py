"""Mine data quality rules from historical trips to validate the next delivery.

Candidates are generated by profiling the history. Those with a low violation rate are proposed,
with the worst monthly violation rate as their tolerance.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.frames import alias_columns
from meterworks.operators.rules import Rule, not_null, ordering_rule, in_range
from meterworks.operators.trips import with_typed_times
from meterworks.schemas import DROPOFF, PARTITION_KEY, PICKUP, ROUTE, TRIP_COLUMNS

_CODE_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
)
_SURCHARGE_COLUMNS = (
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
)
_CHARGE_COLUMNS = ("fare_amount", "tip_amount", "tolls_amount")
_MEASURES = {
    name: name
    for name in (
        *ROUTE,
        "trip_distance",
        *_CHARGE_COLUMNS,
        *_SURCHARGE_COLUMNS,
        "total_amount",
    )
} | {"duration_seconds": f"(unix_seconds({DROPOFF}) - unix_seconds({PICKUP}))"}

# Fraction trimmed from each tail before a range is widened. Also the minimum frequency of an allowed code.
_TAIL_QUANTILE = 0.003
_RANGE_MARGIN_RATIO = 0.5

_PROPOSAL_TYPE = """struct<rule: struct<name: string, broken_when: string, category: string>,
                           history_share: double, allowed_share: double>"""


@dataclass(frozen=True)
class RuleProposal:
    """A rule for trips with typed timestamps, with its historical and allowed violation rates."""

    rule: Rule
    history_share: float
    allowed_share: float


def propose_rules(
    history: DataFrame, max_violation_rate: float = 0.02
) -> list[RuleProposal]:
    """Propose completeness, range, code and cross-column rules that stay within ``max_violation_rate`` on past trips."""
    typed_trips = with_typed_times(history)
    candidates = [
        *_fixed_candidates(),
        *_range_candidates(typed_trips),
        *_code_candidates(typed_trips),
    ]
    rates = alias_columns(
        overall="sum(violations) / sum(n_rows)", worst="max(violations / n_rows)"
    )
    accepted = (
        _count_violations(typed_trips, candidates)
        .groupBy("at")
        .agg(*rates)
        .filter(F.col("overall") <= max_violation_rate)
    )
    return [
        RuleProposal(candidates[i], overall_rate, worst_rate)
        for i, overall_rate, worst_rate in sorted(accepted.collect())
    ]


def evaluate_proposals(
    delivery: DataFrame, proposals: Sequence[RuleProposal]
) -> DataFrame:
    """Evaluate each proposed rule against each month of a delivery.

    A month passes unless violations exceed the tolerance by more than three standard deviations of sampling noise.
    """
    proposal_array = F.from_json(
        F.lit(json.dumps([asdict(proposal) for proposal in proposals])),
        f"array<{_PROPOSAL_TYPE}>",
    )
    monthly_counts = _count_violations(
        with_typed_times(delivery), [proposal.rule for proposal in proposals]
    )
    enriched = monthly_counts.withColumn(
        "proposal", F.get(proposal_array, "at")
    ).select("*", "proposal.*")
    return enriched.selectExpr(
        *PARTITION_KEY,
        "rule.name AS rule_name",
        "rule.category",
        "rule.broken_when",
        "history_share",
        "allowed_share",
        "n_rows",
        "violations",
        "violations <= allowed_share * n_rows + 3 * sqrt(allowed_share * n_rows) AS passed",
    )


def _count_violations(typed_trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``n_rows`` and ``violations`` per partition and rule, where ``at`` is the index into ``rules``."""
    counts = F.array(*(F.count_if(rule.broken) for rule in rules)).cast("array<bigint>")
    monthly_counts = typed_trips.groupBy(*PARTITION_KEY).agg(
        *alias_columns(n_rows="count(*)", counts=counts)
    )
    return monthly_counts.select(
        *PARTITION_KEY, "n_rows", F.posexplode("counts").alias("at", "violations")
    )


def _fixed_candidates() -> Iterator[Rule]:
    yield from (not_null(f"{name}_filled", name) for name in TRIP_COLUMNS)
    yield ordering_rule("pickup_before_dropoff", PICKUP, DROPOFF)
    for lesser, greater in permutations((*_CHARGE_COLUMNS, "total_amount"), 2):
        yield Rule(f"{lesser}_at_most_{greater}", f"{lesser} > {greater}", "accuracy")
    charges_sum = " + ".join(
        f"nvl({name}, 0)" for name in (*_CHARGE_COLUMNS, *_SURCHARGE_COLUMNS)
    )
    yield Rule(
        "total_is_sum_of_charges",
        f"abs(total_amount - ({charges_sum})) > 0.005",
        "accuracy",
    )


def _range_candidates(typed_trips: DataFrame) -> Iterator[Rule]:
    quantiles = (
        F.percentile_approx(F.expr(sql), [_TAIL_QUANTILE, 1 - _TAIL_QUANTILE], 2_000)
        for sql in _MEASURES.values()
    )
    for (name, sql), bounds in zip(
        _MEASURES.items(), typed_trips.agg(*quantiles).first()
    ):
        if bounds:
            low, high = bounds
            margin = (high - low) * _RANGE_MARGIN_RATIO
            widened_low = low - margin if low < 0 else max(low - margin, 0)
            yield in_range(
                f"{name}_in_range", sql, round(widened_low, 2), round(high + margin, 2)
            )


def _code_candidates(typed_trips: DataFrame) -> Iterator[Rule]:
    stack_args = ", ".join(f"'{name}', string({name})" for name in _CODE_COLUMNS)
    codes = typed_trips.selectExpr(
        f"stack({len(_CODE_COLUMNS)}, {stack_args}) AS (name, code)"
    ).dropna()
    # At most 1 / _TAIL_QUANTILE codes per column can meet this frequency threshold.
    frequent_codes = (
        codes.groupBy("name", "code")
        .count()
        .filter(F.col("count") >= _TAIL_QUANTILE * typed_trips.count())
    )
    literal = F.quote(F.replace("code", F.lit("\\"), F.lit("\\\\")))
    for name, allowed_codes in sorted(
        frequent_codes.groupBy("name")
        .agg(F.sort_array(F.collect_list(literal)))
        .collect()
    ):
        yield Rule(
            f"{name}_known",
            f"string({name}) NOT IN ({', '.join(allowed_codes)})",
            "validity",
        )
