"""Physical plans: filters reach the scan, the catalog join is broadcast when
small, and per-row transforms add no shuffle."""

from clickflow.operators.joins import enrich, size_checked_broadcast
from clickflow.plans import activity, eventlog, tutorial
from clickflow.sources.tables import read_table


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_lookup_pushes_filters_into_the_scan(spark, tables):
    p = plan(activity.activity_lookup(spark, tables))
    assert "PushedFilters" in p
    for needle in ("EqualTo(user_id,18)", "EqualTo(product_id,44)", "EqualTo(action,view)"):
        assert needle in p


def test_as_of_read_pushes_the_version_filter(spark, tables):
    p = plan(eventlog.read_as_of_query(spark, tables))
    assert "LessThanOrEqual(version,2)" in p


def test_prepare_is_narrow(spark, tables):
    p = plan(tutorial.prepare_events_query(spark, tables))
    exchanges = [line for line in p.splitlines() if "Exchange" in line]
    # At most the round-robin spread of a small file; never a keyed shuffle.
    assert all("RoundRobinPartitioning" in line for line in exchanges)
    assert "SortMergeJoin" not in p and "HashAggregate" not in p


def test_prepare_reads_only_the_payload_columns(spark, tables):
    p = plan(tutorial.prepare_events_query(spark, tables))
    assert "ReadSchema: struct<value:binary>" in p


def test_small_catalog_is_broadcast(spark, tables):
    p = plan(tutorial.enrich_left_query(spark, tables))
    assert "BroadcastHashJoin" in p


def test_large_catalog_is_not_forced_into_a_broadcast(spark, tables):
    products = read_table(spark, tables, "products")
    assert size_checked_broadcast(products, limit=1) is products
    events = tutorial.prepared(spark, tables)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(enrich(events, products, "left", broadcast_limit=1))
        assert "BroadcastHashJoin" not in p
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_window_counts_aggregate_before_the_shuffle(spark, tables):
    p = plan(activity.activity_batch(spark, tables))
    assert "partial_count" in p
