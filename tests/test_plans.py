"""Physical plans: one exchange per bar job, pruned scans, checked
broadcasts, top-k without a full sort, no Python evaluation."""

from tests.compare import data_dir
from tickbars.plans import stored, ticks


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_bars_one_exchange_no_python(spark):
    p = final_plan(ticks.price_bars(spark, data_dir("sf0.001")))
    assert p.count("Exchange hashpartitioning") == 1
    assert "Python" not in p and "ArrowEval" not in p


def test_scan_reads_only_the_body(spark):
    df = ticks.price_bars(spark, data_dir("sf0.001"))
    assert "struct<msg_value:binary>" in df._jdf.queryExecution().sparkPlan().toString()


def test_asset_lookup_is_broadcast(spark):
    p = final_plan(ticks.with_market_cap(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in p


def test_top_k_is_take_ordered(spark):
    p = final_plan(stored.top_symbols(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p
