"""Tests that job results do not depend on executor-local state."""

from unittest.mock import patch

import pytest

from tests.helpers import assert_same_rows, run_reference_sql, simulate_executor_loss
from tillsight.catalog import discover_jobs


@pytest.mark.parametrize(
    "name", ["win_back_list", "churn_gain_curve", "segment_history", "elbow_per_run"]
)
def test_job_tolerates_executor_loss_after_every_checkpoint(spark, small_dir, name):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    with patch.object(dataframe_class, "checkpoint", autospec=True) as mock_checkpoint:
        mock_checkpoint.side_effect = checkpoint_with_executor_loss
        result = discover_jobs()[name](spark, small_dir)
    assert mock_checkpoint.called
    for _ in range(2):
        assert_same_rows(result, run_reference_sql(small_dir, name))
        simulate_executor_loss(spark)
