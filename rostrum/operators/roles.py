"""Identify a cleaned table's feature columns and validate its rows for modelling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from rostrum.functions.numbers import is_finite
from rostrum.sources.schemas import SchemaError


@dataclass(frozen=True)
class ColumnRoles:
    """A table's key column, label column, positive class value and feature columns."""

    key: str
    label: str
    positive: str
    categories: tuple[str, ...]
    numerics: tuple[str, ...]

    @classmethod
    def infer(cls, df: DataFrame, key: str, label: str, positive: str) -> ColumnRoles:
        """Infer categorical (string) and numeric features from all columns but the key and label."""
        categorical_columns, numeric_columns = [], []
        for field in df.schema:
            if field.name in (key, label):
                continue
            if isinstance(field.dataType, StringType):
                categorical_columns.append(field.name)
            elif isinstance(field.dataType, NumericType):
                numeric_columns.append(field.name)
            else:
                type_name = field.dataType.simpleString()
                raise SchemaError(
                    f"column {field.name} is {type_name}; a feature is text or a number"
                )
        return cls(
            key, label, positive, tuple(categorical_columns), tuple(numeric_columns)
        )

    @property
    def features(self) -> tuple[str, ...]:
        return *self.categories, *self.numerics

    def role_of(self, column: str) -> str:
        if column in (self.key, self.label):
            return "key" if column == self.key else "label"
        return "category" if column in self.categories else "numeric"

    def is_positive(self) -> Column:
        return col(self.label).eqNullSafe(self.positive)

    def has_numerics(self) -> Column:
        return reduce(and_, map(is_finite, self.numerics), lit(True))

    def has_categories(self) -> Column:
        return reduce(and_, map(isnotnull, self.categories), lit(True))

    def is_complete(self) -> Column:
        """Check whether all of a row's features are non-null and finite."""
        return self.has_numerics() & self.has_categories()

    def problems(self, valid_labels: Sequence[str]) -> Column:
        """Return a row's validation errors as a `(column_name, problem)` array, empty if valid."""
        checks = {name: when(isnull(name), "null_category") for name in self.categories}
        for name in self.numerics:
            null_check = when(isnull(name), "null_number")
            checks[name] = null_check.when(~is_finite(name), "not_finite")
        checks[self.label] = when(col(self.label).isin(*valid_labels), None).otherwise(
            "bad_label"
        )
        error_arrays = [
            when(
                error.isNotNull(),
                array(struct(lit(name).alias("column_name"), error.alias("problem"))),
            ).otherwise(array())
            for name, error in checks.items()
        ]
        return concat(*error_arrays)
