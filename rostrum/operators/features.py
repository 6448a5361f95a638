"""Assemble one-hot indicators and scaled numeric columns into feature vectors with named slots."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, posexplode, unwrap_udt

from rostrum.concurrency import run_concurrently
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.operators.roles import ColumnRoles
from rostrum.operators.scaling import RobustScaling
from rostrum.operators.vocabulary import TABLE_SCHEMA, Vocabulary
from rostrum.sources import filesystem


def nominal_metadata(cardinality: int) -> dict[str, object]:
    """Build metadata declaring a column's cardinality, so MLlib does not have to scan for it."""
    return {"ml_attr": {"type": "nominal", "num_vals": cardinality}}


@dataclass(frozen=True)
class FeatureLayout:
    """The slot layout of a feature vector: categorical indicators, then numeric columns."""

    vocabulary: Vocabulary
    scaling: RobustScaling

    @classmethod
    def fit(
        cls,
        frame: DataFrame,
        roles: ColumnRoles,
        *,
        scale: bool = True,
        fill_gaps: bool = False,
        drop_baseline: bool = True,
        in_turn: bool = False,
    ) -> FeatureLayout:
        """Fit a layout on `frame`; see `RobustScaling.fit` and `Vocabulary.fit` for the options."""

        def fit_vocabulary() -> Vocabulary:
            return Vocabulary.fit(frame, roles.categories, drop_baseline, in_turn)

        def fit_scaling() -> RobustScaling:
            return RobustScaling.fit(frame, roles.numerics, fill_gaps)

        if not scale:
            return cls(fit_vocabulary(), RobustScaling.unscaled(roles.numerics))
        return cls(*run_concurrently(frame.sparkSession, [fit_vocabulary, fit_scaling]))

    @property
    def columns(self) -> list[str]:
        return [*self.vocabulary.columns, *self.scaling.columns]

    @property
    def width(self) -> int:
        return self.vocabulary.width + len(self.scaling.columns)

    @property
    def numeric_slots(self) -> dict[str, int]:
        return {
            name: self.vocabulary.width + i
            for i, name in enumerate(self.scaling.columns)
        }

    def slots(self) -> DataFrame:
        """Return one row per slot with its index `slot`, `slot_name` and source `column_name`."""
        indicators = self.vocabulary.slots()
        numerics = [(slot, name, name) for name, slot in self.numeric_slots.items()]
        schema = "slot int, slot_name string, column_name string"
        return indicators.unionByName(
            create_small_dataframe(indicators.sparkSession, numerics, schema)
        )

    def with_vectors(self, frame: DataFrame) -> DataFrame:
        """Add the MLlib vector `features`. Baseline, null and unseen categories encode as zeros.

        A missing numeric value is an error unless the layout was fitted with `fill_gaps`.
        """
        encoded_df = self.vocabulary.with_indexes(frame)
        onehot_cols = {}
        for name, width in self.vocabulary.widths.items():
            if width:
                # Map values without a slot to the last index, which the encoder drops.
                index_col = f"_{name}_code"
                index = coalesce(f"{name}_index", lit(width))
                encoded_df = encoded_df.select(
                    "*", index.alias(index_col, metadata=nominal_metadata(width + 1))
                )
                onehot_cols[index_col] = f"_{name}_block"
        if onehot_cols:
            encoder = OneHotEncoder(
                inputCols=list(onehot_cols), outputCols=list(onehot_cols.values())
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        scaled_cols = {
            f"_{name}_scaled": self.scaling.scaled(name)
            for name in self.scaling.columns
        }
        assembler = VectorAssembler(
            inputCols=[*onehot_cols.values(), *scaled_cols], outputCol="features"
        )
        return assembler.transform(encoded_df.withColumns(scaled_cols)).select(
            *frame.columns, "features"
        )

    def save(self, path: str) -> None:
        self.vocabulary.table.write.parquet(f"{path}/vocabulary")
        metadata = {
            "sizes": self.vocabulary.sizes,
            "drops_baseline": self.vocabulary.drops_baseline,
            "scaling": asdict(self.scaling),
        }
        spark = self.vocabulary.table.sparkSession
        filesystem.write_text(
            spark, f"{path}/layout.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureLayout:
        metadata = json.loads(filesystem.read_text(spark, f"{path}/layout.json"))
        table = spark.read.schema(TABLE_SCHEMA).parquet(f"{path}/vocabulary")
        vocabulary = Vocabulary(table, metadata["sizes"], metadata["drops_baseline"])
        return cls(vocabulary, RobustScaling(**metadata["scaling"]))


def explode_non_zero_slots(frame: DataFrame) -> DataFrame:
    """Explode `features` into one row per non-zero `slot` and its `slot_value`.

    Sparse vectors are not densified, so the cost scales with stored entries, not vector size.
    """
    unwrapped_df = frame.withColumn("features", unwrap_udt("features"))
    exploded_df = unwrapped_df.select(
        "*", posexplode("features.values").alias("slot", "slot_value")
    )
    # Dense vectors have no indices, so fall back to the array position.
    slot = coalesce(get("features.indices", col("slot")), col("slot"))
    return (
        exploded_df.filter(col("slot_value") != 0)
        .withColumn("slot", slot)
        .drop("features")
    )
