"""Test that results are independent of the block size used to partition a machine's ticks."""

import pytest

from fleetspark.operators.availability import reporting_gaps
from fleetspark.operators.sensors import resample_to_ticks
from fleetspark.plans.inputs import Inputs
from fleetspark.plans.sql import load_statements
from tests.support import assert_matches_statement

pytestmark = pytest.mark.parametrize("block_ticks", [1, 7])


def test_detects_gaps_across_block_boundaries(spark, data_dir, block_ticks):
    gaps_df = reporting_gaps(Inputs(spark, data_dir).history(), block_ticks)
    assert_matches_statement(gaps_df, data_dir, load_statements()["reporting_gaps"])


def test_forward_fills_across_block_boundaries(spark, tiny_dir, block_ticks):
    resampled_df = resample_to_ticks(
        Inputs(spark, tiny_dir).feed(), block_ticks=block_ticks
    )
    assert_matches_statement(
        resampled_df, tiny_dir, load_statements()["readings_on_tick_grid"]
    )
