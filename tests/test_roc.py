import numpy as np
import pytest
from tablewright.plans import monitoring
from tablewright.plans.monitoring_sql import ROC_AUC, ROC_CURVES
from tablewright.session import session_settings
from tests.support import assert_matches_sql

SCHEMA = "model_name string, actual int, score double"


@pytest.mark.parametrize("ranges", [2, 7, 40])
def test_roc_is_independent_of_partition_boundaries(
    spark, data_dir, like_a_cluster, ranges
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        assert_matches_sql(monitoring.roc_curves(spark, data_dir), data_dir, ROC_CURVES)
        assert_matches_sql(monitoring.roc_auc(spark, data_dir), data_dir, ROC_AUC)
