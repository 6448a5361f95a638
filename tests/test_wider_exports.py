"""Tests for exports with unknown columns or no IDs. Inline CSV data is synthetic."""

import numpy as np
import pandas as pd
import pytest

from rostrum import jobs
from rostrum.sources.tables import Tables, read_published


def test_unknown_columns_are_preserved_parsed_and_imputed(spark, tmp_path):
    lines = [
        "result_id,team_name,race_date,race_position_order,alt,q1,q2,fastest_lap_speed,"
        "wind.kmh,a `b`",
        "1,x,2020-07-05,1,-3.9,1:04.111,\\N,200.5,5,dry",
        "2,x,2020-9-05,4,\\N,1:05.5,\\N, 180 ,,\\N",
        "3,x,\\N,,12 m,slow,1:00.000,1e2,7,",
        "4,x,2020-11-05,3,8,2:00.000,1:00.000,\\N,9.5,wet",
    ]
    (tmp_path / "raw_entries.csv").write_text("\n".join(lines))
    cells_df = jobs.clean_wide_export(spark, str(tmp_path), str(tmp_path), rank_error=0)
    cleaned_pdf = read_published(spark, str(tmp_path / "cleaned_export")).toPandas()
    assert cleaned_pdf.to_dict("list") == {
        "race_month": [7, 9, 9, 11],
        "top_3": ["yes", "no", "no", "yes"],
        "alt": [-3, -3, -3, 8],
        "q1_millsec": [64111, 65005, 65005, 120000],
        "fastest_lap_speed": [200.5, 180, 180, 180],
        "wind.kmh": [5, 7, 7, 9.5],
        "a `b`": ["dry", "\\N", None, "wet"],
    }
    assert cells_df.count() == cleaned_pdf.size
    assert sorted(cells_df.where("was_missing AND result_id = 2").collect()) == [
        (2, "alt", -3, None, True),
        (2, "wind.kmh", 7, None, True),
    ]


def test_cleaned_export_is_median_imputed_and_usable_as_model_input(
    spark, small, tmp_path
):
    cells_pdf = jobs.clean_wide_export(spark, small, str(tmp_path)).toPandas()
    assert list(cells_pdf.columns[:3]) == ["result_id", "published_at", "column_name"]
    imputed_pdf = cells_pdf[
        cells_pdf.column_name.isin(cells_pdf.column_name[cells_pdf.was_missing])
    ]
    for _, column_pdf in imputed_pdf.groupby("column_name"):
        (fill_value,) = set(column_pdf.number_value[column_pdf.was_missing])
        low, high = np.quantile(
            column_pdf.number_value[~column_pdf.was_missing], [0.49, 0.51]
        )
        assert low <= fill_value <= high
    cleaned_source = Tables(
        paths={"archived_entries": str(tmp_path / "cleaned_export")}
    )
    correlations_df = jobs.label_correlations(spark, cleaned_source)
    assert correlations_df.where("slot_name = 'quali_position'").first().r < -0.3


def test_keyless_export_preserves_values_and_splits_on_features_only(
    spark, medium, tmp_path
):
    entries_pdf = pd.read_parquet(f"{medium}/archived_entries.parquet").drop(
        columns="result_id"
    )
    feature_cols = list(entries_pdf.columns[:-1])
    entries_pdf = pd.concat([entries_pdf, entries_pdf[::-1].assign(top_3="yes")])
    entries_pdf.to_csv(tmp_path / "archived_entries.csv", index=False)
    result_pdf = jobs.split_keyless_export(
        spark, str(tmp_path), str(tmp_path)
    ).toPandas()
    assert sorted(map(repr, result_pdf[entries_pdf.columns].values.tolist())) == sorted(
        map(repr, entries_pdf.values.tolist())
    )
    splits_pdf = result_pdf.drop(columns="top_3").drop_duplicates()
    assert not splits_pdf.duplicated(feature_cols).any()
    assert (splits_pdf.subset == "train").mean() == pytest.approx(0.7, abs=0.03)
    assert list(splits_pdf.fold.value_counts(normalize=True)) == pytest.approx(
        [0.2] * 5, abs=0.03
    )
    for subset, subset_pdf in result_pdf.groupby("subset"):
        assert jobs.robust_scale(spark, str(tmp_path / subset)).count() == len(
            subset_pdf
        )
