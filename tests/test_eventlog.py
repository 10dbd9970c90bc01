import datetime as dt
from collections import Counter, defaultdict

from helpers import as_bag, load_rows, spark_bag

from clickflow.plans import eventlog, tables as table_plans
from clickflow.schemas import EVENT_LOG_COLUMNS
from clickflow.session import new_location
from clickflow.sources.tables import read_table


def log_rows(tables):
    return [tuple(r[c] for c in EVENT_LOG_COLUMNS) for r in load_rows(tables, "event_log")]


def test_as_of_and_count(spark, tables):
    rows = log_rows(tables)
    assert spark_bag(eventlog.read_as_of_query(spark, tables)) == as_bag(r for r in rows if r[0] <= 2)
    assert eventlog.count_as_of_query(spark, tables).first()["count"] == sum(1 for r in rows if r[0] <= 2)


def test_history(spark, tables):
    rows = log_rows(tables)
    g = defaultdict(list)
    for r in rows:
        g[r[0]].append(r[1])
    got = [tuple(r) for r in eventlog.table_history(spark, tables).collect()]
    assert as_bag(got) == as_bag((v, min(ts), len(ts)) for v, ts in g.items())
    assert [r[0] for r in got] == sorted(g, reverse=True)


def test_new_keys(spark, tables):
    first = {}
    for r in log_rows(tables):
        k = (r[2], r[3], r[4])
        first[k] = min(first.get(k, r[0]), r[0])
    assert spark_bag(eventlog.new_keys_per_batch(spark, tables)) == as_bag((v, *k) for k, v in first.items())


def test_replayed_versions(spark, tables):
    bags = defaultdict(Counter)
    for r in log_rows(tables):
        bags[r[0]][r[2:]] += 1
    want = [(v, sum(b.values())) for v, b in bags.items() if v - 1 in bags and bags[v - 1] == b]
    assert spark_bag(eventlog.replayed_versions_query(spark, tables)) == as_bag(want)


def test_compaction_and_zorder_keep_rows(spark, tables):
    rows = as_bag(log_rows(tables))
    location = new_location(spark, "small-files")
    read_table(spark, tables, "event_log").repartition(12).write.parquet(location)
    compacted = table_plans.compact_event_log(spark, location)
    assert spark_bag(compacted) == rows
    assert len(compacted.inputFiles()) < len(spark.read.parquet(location).inputFiles())
    assert spark_bag(table_plans.zorder_table(spark, tables)) == rows
