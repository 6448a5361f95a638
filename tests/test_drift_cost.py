"""Test that decile binning of numeric columns is efficient and handles edge cases correctly."""

import math
import re

import pytest

from rostrum.operators import drift
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.operators.roles import ColumnRoles
from rostrum.plans.entries import read_archive
from tests.support import settings

# The JVM will not JIT-compile a method with more bytecode than this, however often it runs.
MAX_JIT_METHOD_BYTES = 8000
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]


def test_bin_count_codegen_stays_within_jit_limit(spark, small, capsys):
    archive_df, roles = read_archive(spark, small)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        drift._count_bins(archive_df, archive_df, roles).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "archive, new, wanted",
    [
        (
            [0.0] * 5 + [2.0] * 4 + [3.0] + MISSING_VALUES,
            [-1.0, -0.0, 5e-324, 2.0, 2.0, 2.5, *MISSING_VALUES],
            {"0": (5, 2), "5": (4, 3), "9": (1, 1), None: (4, 4)},
        ),
        (MISSING_VALUES, [-1.0, 1.0], {"0": (0, 2), None: (4, 0)}),
        ([], [1.0, None], {"0": (0, 1), None: (0, 1)}),
        ([1.0], [], {"0": (1, 0)}),
    ],
)
def test_binning_handles_tied_deciles_missing_values_and_empty_inputs(
    spark, archive, new, wanted
):
    roles = ColumnRoles("id", "label", "yes", categories=(), numerics=("x",))
    input_dfs = [
        create_small_dataframe(spark, zip(values), "x double")
        for values in (archive, new)
    ]
    counts = drift._count_bins(*input_dfs, roles).collect()
    assert {row.category: (row.archive, row.new) for row in counts} == wanted
