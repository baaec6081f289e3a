"""Plan shape: no Python in the hot path, no single-task windows, pushed-down lookups."""

from __future__ import annotations

from zoneflow.operators import serving as sv
from zoneflow.plans import queries as q
from zoneflow.sources.readers import read_parquet
from zoneflow.sources.sinks import write_parquet


def physical(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_udfs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("clean_trips", "build_features", "batch_zone_snapshots", "weather_runs", "imbalance_score"):
        plan = physical(getattr(q, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_feature_windows_are_partitioned_by_zone(spark, data_dir):
    plan = physical(q.build_features(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(zone_id" in plan


def test_snapshot_filter_reaches_the_scan(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    path = str(tmp_path / "panel")
    write_parquet(q.panel_table(spark, root), path)
    plan = physical(sv.zone_snapshot(read_parquet(spark, path)))
    assert "PushedFilters: [IsNotNull(time), EqualTo(time," in plan


def test_trip_cleaning_parses_each_time_once(spark, data_dir):
    plan = physical(q.clean_trip_table(spark, f"{data_dir}/sf0.001"))
    parses = [ln for ln in plan.splitlines() if ln.startswith("Output") or ln.startswith("Arguments")]
    assert sum(ln.count("gettimestamp(") for ln in parses) == 2


def test_monthly_batches_prune_partitions(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from zoneflow.plans import jobs

    out = str(tmp_path / "clean_by_month")
    jobs.clean_trips_job(q.trip_records(spark, f"{data_dir}/sf0.001"), out, by_month=True)
    batch = read_parquet(spark, out).filter(F.col("start_month") == "2023-07")
    plan = physical(batch)
    assert "PartitionFilters: [isnotnull(start_month" in plan and "EqualTo(start_month" not in plan.split("PartitionFilters")[0]
    assert batch.select("start_month").distinct().collect()[0][0] == "2023-07"
