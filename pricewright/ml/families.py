"""Feature families, each of which encodes one input column as one or more feature vector slots.

A family is an immutable specification. ``fit_families`` learns any unset parameters, such as a mean
or a vocabulary, from data and returns fitted copies.
"""

import re
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pricewright.functions.columns import (
    column,
    array_literal,
    deduplicate_names,
    field,
    contains_value,
    contains_none,
    is_missing,
)
from pricewright.functions.numbers import digits_to_int, finite_number
from pricewright.functions.text import lower_words, words
from pricewright.operators.frequencies import ALL, top_terms_by_kind

MAX_TERMS = 10_000


@dataclass(frozen=True)
class FeatureFamily:
    """A named group of feature slots derived from one input column."""

    name: str
    column: str

    def is_fitted(self) -> bool:
        """Return whether all learnable parameters are set."""
        raise NotImplementedError

    def evidence(self, df: DataFrame) -> tuple[Column, Column]:
        """Return the inputs for fitting: an array of terms to count and a value to average."""
        raise NotImplementedError

    def fitted(self, df: DataFrame, summary: Sequence[Row]) -> Self:
        """Return a copy fitted from ranked summary rows of ``term, occurrences, mean``."""
        raise NotImplementedError

    def slot_terms(self) -> Sequence[str | None]:
        """Return each slot's term, or None for a slot that does not represent a single term."""
        return [None]

    def columns(self, df: DataFrame) -> dict[str, Column]:
        """Return a non-null column expression for each slot, keyed by column name."""
        raise NotImplementedError


@dataclass(frozen=True)
class NumericFeature(FeatureFamily):
    """A numeric feature that imputes missing values with ``fill``, by default the column mean."""

    fill: float | None = None

    def parsed(self, df: DataFrame) -> Column:
        """Return the numeric value, or null if it is missing or invalid."""
        if isinstance(df.schema[self.column].dataType, StringType):
            return finite_number(column(self.column))
        return F.when(~is_missing(df, self.column), column(self.column))

    def filled(self, df: DataFrame) -> Column:
        """Return the parsed value, with nulls replaced by ``fill``."""
        return F.coalesce(self.parsed(df), F.lit(self.fill))

    def is_fitted(self) -> bool:
        return self.fill is not None

    def evidence(self, df: DataFrame) -> tuple[Column, Column]:
        return F.array(F.lit("")), self.parsed(df)

    def fitted(self, df: DataFrame, summary: Sequence[Row]) -> Self:
        return replace(self, fill=self._mean(summary))

    def columns(self, df: DataFrame) -> dict[str, Column]:
        return {self.name: self.filled(df)}

    def _mean(self, summary: Sequence[Row]) -> float:
        if not summary or summary[0].mean is None:
            raise ValueError(f"column {self.column!r} has no value to average")
        return summary[0].mean


@dataclass(frozen=True)
class IntegerTextFeature(NumericFeature):
    """An integer parsed from digits. Symbols, signs and nulls default to the truncated mean."""

    def parsed(self, df: DataFrame) -> Column:
        return digits_to_int(column(self.column))

    def fitted(self, df: DataFrame, summary: Sequence[Row]) -> Self:
        return replace(self, fill=int(self._mean(summary)))


@dataclass(frozen=True)
class Flags(FeatureFamily):
    """Binary features, usually sparse, that indicate which terms a row contains.

    Learning a full vocabulary fails if it has more than ``max_terms`` terms.
    """

    _: KW_ONLY
    max_terms: int = MAX_TERMS

    def held(self, df: DataFrame) -> Column:
        """Return the row's terms as an array. Nulls and out-of-vocabulary terms match no slot."""
        return column(self.column)

    def otherwise(self, df: DataFrame) -> Column:
        """Return the condition for the fallback slot (term None), if the family has one."""
        raise NotImplementedError

    def columns(self, df: DataFrame) -> dict[str, Column]:
        row_terms = self.held(df)
        flags = [
            self.otherwise(df) if t is None else contains_value(row_terms, t)
            for t in self.slot_terms()
        ]
        return dict(zip(self.column_names(), flags))

    def column_names(self) -> list[str]:
        """Return a column name for each slot, such as ``color_w``.

        Spark column names are case-insensitive and dots denote nested fields. If any terms collide
        or contain special characters, all are sanitised and numbered: ``keyword_7_mk_ii_plating``.
        """
        labels = [
            "other" if term is None else term.lower() for term in self.slot_terms()
        ]
        cleaned = [re.sub(r"\W+", "_", label, flags=re.ASCII) for label in labels]
        if cleaned == labels and len(set(labels)) == len(labels):
            return [f"{self.name}_{label}" for label in labels]
        return [f"{self.name}_{i}_{label}" for i, label in enumerate(cleaned, 1)]


@dataclass(frozen=True)
class ListFlags(Flags):
    """Multi-hot encoding of an array column, using the given ``terms`` or the most frequent ones.

    A learned vocabulary has the ``top_k`` terms among those that occur ``min_count`` times or more.
    """

    terms: Sequence[str] | None = None
    top_k: int = ALL
    min_count: int = 1

    def is_fitted(self) -> bool:
        return self.terms is not None

    def evidence(self, df: DataFrame) -> tuple[Column, Column]:
        return self.held(df), F.lit(None)

    def fitted(self, df: DataFrame, summary: Sequence[Row]) -> Self:
        terms = tuple(row.term for row in summary if row.occurrences >= self.min_count)
        return replace(
            self,
            terms=_check_vocabulary_size(terms, self) if self.top_k == ALL else terms,
        )

    def slot_terms(self) -> Sequence[str | None]:
        return self.terms


@dataclass(frozen=True)
class WordFlags(ListFlags):
    """Binary bag-of-words encoding of a text column, where words are runs of ASCII letters.

    Out-of-vocabulary words can be hashed into ``buckets`` shared flags, named '#0', '#1' and so on.
    """

    ignore_case: bool = False
    buckets: int = 0

    def slot_terms(self) -> Sequence[str | None]:
        return [*self.terms, *(f"#{bucket}" for bucket in range(self.buckets))]

    def held(self, df: DataFrame) -> Column:
        tokens = (lower_words if self.ignore_case else words)(column(self.column))
        if not self.buckets or not self.is_fitted():
            return tokens

        def to_slot_term(word: Column) -> Column:
            bucket = F.concat(
                F.lit("#"), F.pmod(F.xxhash64(word), self.buckets).cast("string")
            )
            return F.when(word.isin(*self.terms), word).otherwise(bucket)

        return F.transform(tokens, to_slot_term)


@dataclass(frozen=True)
class CategoricalFeature(ListFlags):
    """One-hot encoding by descending frequency, with a final slot for null and unseen values."""

    def held(self, df: DataFrame) -> Column:
        return F.array(column(self.column))

    def index(self) -> Column:
        """Return the zero-based category index, or ``len(terms)`` for null and unseen values."""
        position = F.array_position(array_literal(self.terms), column(self.column))
        return F.when(position > 0, position - 1).otherwise(len(self.terms)).cast("int")

    def slot_terms(self) -> Sequence[str | None]:
        return [*self.terms, None]

    def otherwise(self, df: DataFrame) -> Column:
        return contains_none(self.held(df), self.terms)


@dataclass(frozen=True)
class NoneOfFlag(Flags):
    """A single flag, ``is_<name>``, set when an array contains none of the given values."""

    values: Sequence[str]

    def is_fitted(self) -> bool:
        return True

    def otherwise(self, df: DataFrame) -> Column:
        return contains_none(self.held(df), self.values)

    def column_names(self) -> list[str]:
        return [f"is_{self.name}"]


@dataclass(frozen=True)
class StatusFlags(Flags):
    """A flag per struct field or map key, in sorted order, set when its value equals ``status``."""

    status: str
    terms: Sequence[str] | None = None

    def is_fitted(self) -> bool:
        return self.terms is not None

    def evidence(self, df: DataFrame) -> tuple[Column, Column]:
        return F.map_keys(column(self.column)), F.lit(None)

    def fitted(self, df: DataFrame, summary: Sequence[Row]) -> Self:
        return replace(
            self,
            terms=_check_vocabulary_size(sorted(row.term for row in summary), self),
        )

    def from_schema(self, df: DataFrame) -> Self:
        """Infer the terms of a struct column from the schema. Map keys must be fitted from data."""
        data_type = df.schema[self.column].dataType
        if self.is_fitted() or not isinstance(data_type, StructType):
            return self
        return replace(self, terms=tuple(sorted(data_type.names)))

    def slot_terms(self) -> Sequence[str | None]:
        return self.terms

    def held(self, df: DataFrame) -> Column:
        matches = [
            F.when(field(df, self.column, term) == self.status, term)
            for term in self.terms
        ]
        return F.array(*matches).cast("array<string>")

    def column_names(self) -> list[str]:
        """Return column names that use the field names verbatim, unless two differ only in case."""
        return deduplicate_names([f"{self.name}_{term}" for term in self.terms])


def _check_vocabulary_size(
    terms: Sequence[str], family: FeatureFamily
) -> tuple[str, ...]:
    if len(terms) > family.max_terms:
        raise ValueError(
            f"column {family.column!r} has more than {family.max_terms} values"
        )
    return tuple(terms)


def fit_families(
    df: DataFrame, families: Sequence[FeatureFamily]
) -> list[FeatureFamily]:
    """Learn all unset means and vocabularies in one scan, and return the fitted families."""
    if len({family.name for family in families}) < len(families):
        raise ValueError("feature families need distinct names")
    families = [
        f.from_schema(df) if isinstance(f, StatusFlags) else f for f in families
    ]
    unfitted = [family for family in families if not family.is_fitted()]
    summary = _summarize(df, unfitted) if unfitted else []
    return [
        (
            family
            if family.is_fitted()
            else family.fitted(df, [row for row in summary if row.kind == family.name])
        )
        for family in families
    ]


def with_feature_columns(
    df: DataFrame, families: Sequence[FeatureFamily], keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a column per slot of the fitted families. ``keep`` limits the input columns retained."""
    columns = {
        name: value for family in families for name, value in family.columns(df).items()
    }
    features_df = df.withColumns(columns)
    return (
        features_df
        if keep is None
        else features_df.select(*map(column, [*keep, *columns]))
    )


def _summarize(df: DataFrame, families: Sequence[FeatureFamily]) -> list[Row]:
    """Count and rank each family's terms, collecting only as many as the family needs."""
    entries = []
    for family in families:
        terms, value = family.evidence(df)
        entries.append(
            F.struct(
                F.lit(family.name).alias("kind"),
                terms.alias("terms"),
                value.cast("double").alias("value"),
            )
        )
    counts_df = (
        df.select(F.inline(F.array(*entries)))
        .select("kind", F.explode("terms").alias("term"), "value")
        .filter(F.col("term").isNotNull())
        .groupBy("kind", "term")
        .agg(F.count("*").alias("occurrences"), F.avg("value").alias("mean"))
    )
    limits = {}
    for family in families:
        top_k = getattr(family, "top_k", ALL)
        limits[family.name] = (
            getattr(family, "max_terms", 0) + 1 if top_k == ALL else top_k
        )
    return sorted(
        top_terms_by_kind(counts_df, limits).collect(), key=lambda row: row.rank_no
    )
