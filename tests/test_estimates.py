"""Test that approximate jobs stay within their error bounds and non-estimated columns are exact."""

import math

import numpy as np
import pandas as pd
import pytest

from rostrum import jobs
from rostrum.plans.statements import load_job_sql
from tests.awkward_tables import CUT_OFF
from tests.support import assert_same_rows, run_sql, write_tables

MISSING_FLAG_COLUMNS = {"alt": "alt_missing", "q1_millsec": "q1_missing"}


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile: float, rank_error: float) -> None:
    sorted_values, count = sorted(values), len(values)
    if count == 0:
        assert estimate is None
        return
    min_rank = math.floor((quantile - rank_error) * count)
    max_rank = math.ceil((quantile + rank_error) * count)
    assert estimate in sorted_values[max(min_rank, 1) - 1 : max_rank]


def test_approx_medians(spark, folder):
    exact_pdf = run_sql(load_job_sql(jobs.impute_exact_medians), folder).to_pandas()
    actual = {
        row.column_name: row for row in jobs.approx_medians(spark, folder).collect()
    }
    assert actual.keys() == MISSING_FLAG_COLUMNS.keys()
    for column, missing_flag in MISSING_FLAG_COLUMNS.items():
        parsed_values = exact_pdf[column][~exact_pdf[missing_flag]]
        assert actual[column].parsed_rows == len(parsed_values)
        assert actual[column].missing_rows == exact_pdf[missing_flag].sum()
        assert_near_rank(actual[column].median_value, parsed_values, 0.5, 0.1)


def test_approx_quartiles(spark, folder):
    archive_pdf = pd.read_parquet(f"{folder}/archived_entries.parquet")
    actual = jobs.approx_quartiles(spark, folder).collect()
    assert len(actual) == 5
    for row in actual:
        finite_values = archive_pdf[row.column_name][
            np.isfinite(archive_pdf[row.column_name])
        ]
        assert row.value_count == len(finite_values)
        assert_near_rank(row.lower_quartile, finite_values, 0.25, 0.001)
        assert_near_rank(row.upper_quartile, finite_values, 0.75, 0.001)
        assert (
            not len(finite_values)
            or row.quartile_range == row.upper_quartile - row.lower_quartile
        )


def test_approx_category_counts(spark, folder):
    strings_pdf = pd.read_parquet(f"{folder}/raw_entries.parquet").select_dtypes(object)
    actual = (
        jobs.approx_category_counts(spark, folder).toPandas().set_index("column_name")
    )
    assert actual.filled_rows.to_dict() == strings_pdf.count().to_dict()
    distinct_counts = strings_pdf.nunique().to_dict()
    assert actual.distinct_estimate.to_dict() == pytest.approx(
        distinct_counts, rel=0.05, abs=2
    )
    assert list(actual.distinct_estimate == 0) == list(actual.filled_rows == 0)


def test_roc_auc_binned(spark, folder):
    exact_rows = run_sql(load_job_sql(jobs.roc_auc_exact), folder).to_pylist()
    actual = {
        row.model_name: row.asDict()
        for row in jobs.roc_auc_binned(spark, folder).collect()
    }
    assert actual == {
        row["model_name"]: pytest.approx(row, abs=0.003) for row in exact_rows
    }


def test_cleaning_preserves_rows_and_imputes_approx_median(spark, folder):
    actual = jobs.clean_entries(spark, folder)
    non_imputed_sql = """
        SELECT result_id, race_year, country, driver_nationality, constructor_nationality, grid,
          try_cast(regexp_extract(split_part(trim(race_date, ' '), '-', 2), '^[0-9]{1,9}$') AS INT)
            AS race_month,
          if(race_position_order BETWEEN 1 AND 3, 'yes', 'no') AS top_3
        FROM raw_entries
    """
    assert_same_rows(
        actual.drop(*MISSING_FLAG_COLUMNS), run_sql(non_imputed_sql, folder)
    )
    exact_pdf = run_sql(load_job_sql(jobs.impute_exact_medians), folder).to_pandas()
    actual = actual.toPandas()
    for column, missing_flag in MISSING_FLAG_COLUMNS.items():
        all_missing = exact_pdf.groupby("result_id")[missing_flag].all()
        fill_values = set(
            actual[column][actual.result_id.isin(all_missing.index[all_missing])]
        )
        assert len(fill_values) == exact_pdf[missing_flag].any()
        fill_value = next(iter(fill_values), None)
        assert_near_rank(
            fill_value, exact_pdf[column][~exact_pdf[missing_flag]], 0.5, 0.001
        )
        expected = zip(
            exact_pdf.result_id,
            exact_pdf[column].mask(exact_pdf[missing_flag], fill_value),
        )
        assert sorted(zip(actual.result_id, actual[column])) == sorted(expected)


@pytest.mark.parametrize("job", [jobs.clean_entries, jobs.impute_exact_medians])
def test_cleaning_raises_error_naming_column_with_no_parseable_values(
    spark, tmp_path, job
):
    rows = [{"result_id": 1, "published_at": CUT_OFF, "alt": "12", "q1": "\\N"}]
    with pytest.raises(ValueError, match="q1_millsec"):
        job(spark, write_tables(tmp_path, raw_entries=rows))
