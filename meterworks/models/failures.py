"""Predict device failure risk from recent readings using logistic regression."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import MINUTE, timestamp_literal
from meterworks.operators.frames import alias_columns
from meterworks.operators.timeseries import with_rolling_aggregates
from meterworks.schemas import READING_KEY
from meterworks.sources.filesystem import Location

# Forward window for the failure label and lookback window for the features.
PREDICTION_HORIZON = 10 * MINUTE
_LOOKBACK = 15 * MINUTE

# Baseline temperatures vary by device, so each reading is also compared with the device's rolling mean.
# Vibration is unbounded, so it is compressed with atan to keep outliers from dominating the fit.
_FEATURES = {
    "temperature": "temperature_c",
    "temperature_rise": "temperature_c - sum_temperature / n_recent",
    "vibration": "nvl(atan(vibration_g), 0)",
    "vibration_unknown": "double(vibration_g IS NULL)",
    "is_warning": "double(status <=> 'WARN')",
    "warning_share": "n_warnings / n_recent",
}


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression coefficients. With no weights, every reading gets the same risk score."""

    intercept: float
    weights: dict[str, float]

    def risk(self) -> Column:
        """Return the probability of failure within the horizon for rows from :func:`build_training_examples`."""
        margin = sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-margin))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        Location(spark, path).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureModel":
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(Location(spark, path).read_text()))


def build_training_examples(readings: DataFrame) -> DataFrame:
    """Return non-failure readings with lookback features and the forward-looking ``fails_soon`` label."""
    event_micros = F.unix_micros("event_ts")
    temperature = F.col("temperature_c")
    failure = F.expr("if(status = 'FAIL', 1, NULL)")
    warning = F.expr("if(status = 'WARN', 1, NULL)")
    labelled = with_rolling_aggregates(
        readings,
        ["device_id"],
        -event_micros,
        PREDICTION_HORIZON,
        {"n_ahead": ("count", failure)},
    )
    aggs = {
        "n_recent": ("count", temperature),
        "sum_temperature": ("sum", temperature),
        "n_warnings": ("count", warning),
    }
    enriched = with_rolling_aggregates(
        labelled, ["device_id"], event_micros, _LOOKBACK, aggs
    ).filter("status IS DISTINCT FROM 'FAIL'")
    return enriched.select(
        *READING_KEY, *alias_columns(fails_soon="n_ahead > 0", **_FEATURES)
    )


def fit(examples: DataFrame, cutoff_micros: int) -> FailureModel:
    """Train on rows from :func:`build_training_examples` whose prediction horizon ends before ``cutoff_micros``."""
    history = examples.filter(
        F.col("event_ts") < timestamp_literal(cutoff_micros - PREDICTION_HORIZON)
    )
    if history.select("fails_soon").distinct().count() < 2:
        return FailureModel(0.0, {})
    training = history.select(
        *alias_columns(
            label="double(fails_soon)", features=array_to_vector(F.array(*_FEATURES))
        )
    )
    model = LogisticRegression(maxIter=15, regParam=1e-3).fit(training)
    return FailureModel(
        model.intercept, dict(zip(_FEATURES, model.coefficients.toArray().tolist()))
    )
