"""Prediction intervals using split conformal prediction."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.operators.sampling import assign_random_split

SPLIT_FRACTIONS = {"fit": 0.7, "calibrate": 0.3}
# Intervals scale with |prediction| plus this fraction of the mean absolute label, so that a zero
# prediction does not produce a zero-width interval.
SCALE_FLOOR_FRACTION = 0.05
# Accuracy for percentile_approx: the tail quantiles' relative rank error is at most 1 / this value.
TAIL_ACCURACY = 1_000


@dataclass(frozen=True)
class IntervalModel:
    """A regressor with calibrated error bounds that scale with the magnitude of the prediction."""

    regressor: Model
    floor: float
    below: float
    above: float

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and its interval bounds, ``lower`` and ``upper``."""
        prediction = F.col("prediction")
        scale = _error_scale(self.floor)
        return self.regressor.transform(df).withColumns(
            {
                "lower": prediction + self.below * scale,
                "upper": prediction + self.above * scale,
            }
        )


def fit_intervals(
    estimator: Estimator,
    train_df: DataFrame,
    key: str,
    label: str,
    seed: int,
    coverage: float = 0.9,
) -> IntervalModel:
    """Fit a regressor on most of ``train_df`` and calibrate its relative errors on the rest.

    Because the calibration set is held out, new rows fall within the central ``coverage`` range of
    those errors at the same rate, whatever the error distribution. Each tail is calibrated
    separately to handle skewed labels.
    """
    split = assign_random_split(SPLIT_FRACTIONS, [key], seed, "calibration")
    fit_df = train_df.filter(split == "fit")
    calibration_df = train_df.filter(split == "calibrate")
    mean_abs_label, fit_count = train_df.agg(
        F.avg(F.abs(label)), F.count_if(split == "fit")
    ).first()
    regressor = estimator.fit(fit_df if fit_count else train_df)
    floor = SCALE_FLOOR_FRACTION * (mean_abs_label or 1.0)
    relative_error = (F.col(label) - F.col("prediction")) / _error_scale(floor)
    probabilities = [(1 - coverage) / 2, (1 + coverage) / 2]
    quantiles = F.percentile_approx(relative_error, probabilities, TAIL_ACCURACY)
    lower, upper = regressor.transform(calibration_df).agg(quantiles).first()[0] or (
        0.0,
        0.0,
    )
    return IntervalModel(regressor, floor, min(lower, 0.0), max(upper, 0.0))


def _error_scale(floor: float) -> Column:
    return F.abs("prediction") + floor
