"""Physical plans keep the properties the jobs rely on at scale."""

from tidemark.plans import logs, replication


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    plan = _plan(logs.hot_rows_top_k(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_replay_scan_is_pruned_and_filtered_at_the_reader(spark, sf001):
    # The exact mode reads the log the same way, but checkpoints before it returns.
    df = replication.replay_upsert_members(spark, sf001)
    spark_plan = df._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in spark_plan.splitlines() if "row_changes" in line and "FileScan" in line]
    assert scans, spark_plan
    scan = scans[0]
    assert "EqualTo(tbl,members)" in scan
    assert "statement" not in scan.split("ReadSchema:")[1]


def test_registry_is_broadcast(spark, sf001):
    plan = _plan(logs.consistency_gate(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_replay_partitions_touches_by_key_and_log_segment(spark, sf001):
    from tidemark.operators.replay import partition_touches, to_touches
    from tidemark.plans.shapes import MEMBERS

    events = spark.read.parquet(f"{sf001}/row_changes.parquet").where("tbl = 'members'")
    touches = partition_touches(to_touches(events.drop("tbl"), MEMBERS), MEMBERS.kcols())
    plan = _plan(touches)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One exchange, on (source, key, log segment); copy removal needs no other.
    assert len(exchanges) == 1
    assert "source" in exchanges[0] and "_k0" in exchanges[0] and "log_seq" in exchanges[0] and "_seg" in exchanges[0]


def test_replay_parses_each_image_once(spark, sf001):
    from tidemark.operators.replay import to_touches
    from tidemark.plans.shapes import MEMBERS

    events = spark.read.parquet(f"{sf001}/row_changes.parquet").where("tbl = 'members'")
    plan = to_touches(events.drop("tbl"), MEMBERS)._jdf.queryExecution().optimizedPlan().toString()
    # The before image and the after image.
    assert plan.count("parseJson") == 2
