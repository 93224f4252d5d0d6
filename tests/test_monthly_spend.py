"""Test the monthly spend report on inputs that exceed the configured rows per task. All data is synthetic."""

import re

import pytest

from ledgerline import runtime
from ledgerline.operators.spending import monthly_category_spend
from ledgerline.schemas import STAGING_SCHEMA
from tests.support import make_df, get_physical_plan, settings, make_staged_row, values


@pytest.mark.parametrize("count", [500, 1500])
def test_deduplication_partition_count_scales_with_input_size(spark, count):
    staged_df = make_df(
        spark, STAGING_SCHEMA, [make_staged_row(f"t{n}") for n in range(count)] * 2
    )
    with settings(spark, {runtime.SLICE_ROWS_SETTING: 100}):
        monthly_df = monthly_category_spend(staged_df)
    assert re.findall(
        r"hashpartitioning\(.*trn_id.*, (\d+)\)", get_physical_plan(monthly_df)
    ) == [str(2 * count // 100)]
    assert values(monthly_df, "month", "transactions", "spent") == [
        ("1970-01", count, count)
    ]
