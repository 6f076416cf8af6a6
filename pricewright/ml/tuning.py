"""K-fold cross-validation with per-fold metrics and the same folds for every candidate."""

from collections.abc import Hashable, Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from pricewright.ml.regressors import evaluate_learners
from pricewright.operators.sampling import assign_random_split
from pricewright.session import run_concurrently


def cross_validate(
    candidates: Mapping[Hashable, Estimator],
    train: DataFrame,
    key: str,
    label_col: str,
    seed: int,
    folds: int = 3,
) -> dict[Hashable, list[float]]:
    """Return each candidate's RMSE on every fold, after training it on the other folds."""
    fold = assign_random_split(dict.fromkeys(range(folds), 1), [key], seed, "fold")
    if train.select(fold).distinct().count() < folds:
        raise ValueError(f"too few rows to fill {folds} folds")

    def evaluate_fold(fold_idx: int) -> list[float]:
        fit_df = train.filter(fold != fold_idx)
        validation_df = train.filter(fold == fold_idx)
        return evaluate_learners(
            list(candidates.values()), fit_df, validation_df, label_col
        )

    rmse_by_fold = run_concurrently(train.sparkSession, evaluate_fold, range(folds))
    return {name: scores for name, *scores in zip(candidates, *rmse_by_fold)}
