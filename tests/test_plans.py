"""Physical-plan checks: the feature frame keeps the work in the JVM and shuffles each
fact table once."""

import os
import re

from lodestar.plans import retail


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_frame_plan(spark, data_dir):
    plan = _plan(retail.surge_features(spark, os.path.join(data_dir, "odd")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # the sales and stock scans each feed exactly one shuffle before the series maps
    sales_shuffles = re.findall(r"Exchange hashpartitioning\(store_id#\d+L, sku_id#\d+L, \d+\), REPARTITION_BY_COL", plan)
    assert len(sales_shuffles) == 2
    assert not re.search(r"Exchange hashpartitioning\(store_id#\d+L, sku_id#\d+L, sale_date#\d+", plan)


def test_scans_prune_columns(spark, data_dir):
    plan = _plan(retail.dense_sales_panel(spark, os.path.join(data_dir, "odd")))
    scans = [l for l in plan.split("\n") if "FileScan parquet" in l and "daily_sales" in l]
    assert scans and all("revenue" not in l and "promo_flag" not in l for l in scans)
