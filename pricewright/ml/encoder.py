"""Spark ML stages that encode feature families as one sparse vector per row."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from itertools import groupby
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import tagged_terms
from pricewright.ml import families as family_types
from pricewright.ml.families import FeatureFamily, Flags, fit_families
from pricewright.session import create_local_dataframe

FEATURES_COLUMN = "features"


class Slot(NamedTuple):
    """Metadata for one index of the feature vector."""

    slot: int
    family: str
    term: str | None


def layout(families: Sequence[FeatureFamily]) -> list[Slot]:
    """List the slots of families whose vocabularies are known."""
    family_terms = [
        (family.name, term) for family in families for term in family.slot_terms()
    ]
    return [Slot(i, *family_term) for i, family_term in enumerate(family_terms)]


def build_layout_table(
    spark: SparkSession, slots: Sequence[Slot], **values: Sequence[float]
) -> DataFrame:
    """Return ``slot, family, term``, plus a column for each sequence of per-slot ``values``."""
    schema = ", ".join(
        ["slot int, family string, term string", *[f"{name} double" for name in values]]
    )
    rows = [
        (*slot, *slot_values)
        for slot, *slot_values in zip(slots, *values.values(), strict=True)
    ]
    return create_local_dataframe(spark, rows, schema)


def stored_entries(vector: Column) -> Column:
    """Return a vector's stored ``slot`` and ``value`` pairs, including zeros for dense vectors."""
    vector_struct = F.unwrap_udt(vector)
    slots = F.coalesce(
        vector_struct["indices"],
        F.sequence(F.lit(0), F.size(vector_struct["values"]) - 1),
    )
    return F.arrays_zip(slots, vector_struct["values"]).cast(
        "array<struct<slot: int, value: double>>"
    )


def explode_nonzero_slots(encoded: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode feature vectors to one row per non-zero slot: ``*keep_cols, slot, feature_value``."""
    entries = F.inline(stored_entries(F.col(FEATURES_COLUMN))).alias(
        "slot", "feature_value"
    )
    return encoded.select(*keep_cols, entries).filter(F.col("feature_value") != 0)


class _HasFamilies(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Stores the families in a Param, so that Spark ML saves and loads them with the stage."""

    familiesJson = Param(
        Params._dummy(),
        "familiesJson",
        "the feature families as JSON",
        TypeConverters.toString,
    )

    def __init__(self, families: Sequence[FeatureFamily] = ()):
        super().__init__()
        family_specs = [[type(family).__name__, asdict(family)] for family in families]
        self._set(familiesJson=json.dumps(family_specs))

    @property
    def families(self) -> list[FeatureFamily]:
        """The feature families, in slot order."""
        family_specs = json.loads(self.getOrDefault(self.familiesJson))
        return [
            getattr(family_types, class_name)(**fields)
            for class_name, fields in family_specs
        ]


class FeatureEncoder(_HasFamilies, Estimator):
    """Fits the imputation values and vocabularies of feature families in one pass."""

    def _fit(self, dataset: DataFrame) -> "FeatureModel":
        return FeatureModel(fit_families(dataset, self.families))


class FeatureModel(_HasFamilies, Model):
    """Adds the ``features`` vector column. Runs row-wise in the JVM on batch or streaming data."""

    @property
    def slots(self) -> list[Slot]:
        """Metadata for each index of the feature vector."""
        return layout(self.families)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded, input_cols = dataset, []
        nonempty_families = [family for family in self.families if family.slot_terms()]
        for is_flag_group, group in groupby(
            nonempty_families, lambda family: isinstance(family, Flags)
        ):
            if is_flag_group:
                input_cols.append(f"_part{len(input_cols)}")
                encoded = _with_flag_vector(encoded, list(group), input_cols[-1])
            else:
                numeric_cols = {
                    f"_part{i}": family.filled(dataset)
                    for i, family in enumerate(group, len(input_cols))
                }
                input_cols.extend(numeric_cols)
                encoded = encoded.withColumns(numeric_cols)
        assembler = VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COLUMN)
        return assembler.transform(encoded).drop(*input_cols)


def _with_flag_vector(
    df: DataFrame, families: Sequence[Flags], output_col: str
) -> DataFrame:
    """Encode consecutive flag families as one binary vector by looking up each row's tagged terms.

    The cost per row therefore scales with its few terms rather than with the vector size.
    """
    vocabulary, fallback_tags = [], []
    for family in families:
        for term in family.slot_terms():
            vocabulary.append(family.name if term is None else f"{family.name}:{term}")
            if term is None:
                fallback_tags.append(F.when(family.otherwise(df), family.name))
    tags = F.concat(
        tagged_terms({f.name: f.held(df) for f in families}), F.array(*fallback_tags)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "_tags", output_col, binary=True
    )
    return vectorizer.transform(df.withColumn("_tags", tags)).drop("_tags")
