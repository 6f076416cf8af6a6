"""Training data preparation for regressors: feature encoding, train/test split and partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.ml.encoder import FEATURES_COLUMN, FeatureEncoder, FeatureModel
from pricewright.ml.families import FeatureFamily
from pricewright.operators.sampling import assign_random_split
from pricewright.session import checkpoint

SPLIT_WEIGHTS = {"train": 0.8, "test": 0.2}

# Session config key for the number of training partitions. Spark ML seeds its RNG per partition,
# so the partition count affects the fitted model just as the seed does.
TRAINING_PARTITIONS_SETTING = "spark.pricewright.trainingPartitions"
BASE_PARTITIONS = 8
ROWS_PER_EXTRA_PARTITION = 500_000

# For each row, Spark ML's trees store an integer per feature (zeros included) and a few per tree.
BYTES_PER_SLOT = 4
BYTES_PER_ROW = 1_300
PARTITION_BYTES = 128 * 1024 * 1024


def split_name(key: str, seed: int) -> Column:
    """Deterministically assign each row to 'train' or 'test' by its key."""
    return assign_random_split(SPLIT_WEIGHTS, [key], seed)


def estimate_tree_partitions(rows: int, num_features: int) -> int:
    """Estimate how many size-bounded partitions are needed once Spark ML's trees densify rows."""
    return -(-rows * (BYTES_PER_ROW + BYTES_PER_SLOT * num_features) // PARTITION_BYTES)


def prepare_training_data(
    df: DataFrame, encoder: Transformer, key: str, *columns: str
) -> DataFrame:
    """Encode rows and checkpoint key, features and ``columns``, partitioned for iterative training.

    Rows are partitioned and sorted by key, so a seeded estimator draws the same samples regardless
    of input partitioning, cluster size or executor loss. Unless the session config sets the count,
    there are 8 partitions plus one per 500,000 rows. For a ``FeatureModel`` encoder, the count is
    raised as needed to keep the densified features within 128 MB per partition.
    """
    if configured_partitions := df.sparkSession.conf.get(
        TRAINING_PARTITIONS_SETTING, None
    ):
        num_partitions = int(configured_partitions)
    else:
        num_rows = df.count()
        num_partitions = BASE_PARTITIONS + num_rows // ROWS_PER_EXTRA_PARTITION
        if isinstance(encoder, FeatureModel):
            num_partitions = max(
                num_partitions, estimate_tree_partitions(num_rows, len(encoder.slots))
            )
    partitioned_df = df.repartition(num_partitions, key).sortWithinPartitions(key)
    return checkpoint(
        encoder.transform(partitioned_df).select(key, FEATURES_COLUMN, *columns)
    )


@dataclass(frozen=True)
class Holdout:
    """Encoded rows with a ``held_out`` flag, and the fitted encoder that produced them."""

    encoder: FeatureModel
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(~F.col("held_out"))

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(F.col("held_out"))

    def with_encoder(self, regressor: Model) -> PipelineModel:
        """Combine the encoder and regressor into a persistable pipeline that scores raw rows."""
        return PipelineModel([self.encoder, *getattr(regressor, "stages", [regressor])])


def create_holdout(
    df: DataFrame,
    families: Sequence[FeatureFamily],
    key: str,
    keep: Sequence[str],
    seed: int,
    fit_on: Literal["all", "train"] = "all",
) -> Holdout:
    """Encode ``df`` and hold out a random 20%, retaining the key and the ``keep`` columns.

    Imputation values and vocabularies do not use the label, so by default they are fitted on all
    rows. With ``fit_on='train'`` the held-out rows are excluded from fitting entirely.
    """
    df = df.withColumn("held_out", split_name(key, seed) == "test")
    fit_df = {"all": df, "train": df.filter(~F.col("held_out"))}[fit_on]
    encoder = FeatureEncoder(families).fit(fit_df)
    return Holdout(encoder, prepare_training_data(df, encoder, key, "held_out", *keep))


def predict_held_out(
    rows: DataFrame, model: Model, name: str = "prediction"
) -> DataFrame:
    """Add the model's prediction for held-out rows; training rows get null and are not scored."""
    scored_df = model.transform(rows).withColumnRenamed("prediction", name)
    return scored_df.withColumn(name, F.when(F.col("held_out"), F.col(name)))
