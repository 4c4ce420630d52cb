"""Shapes of physical plans that matter at scale."""

from cabmeter.operators import dedup
from cabmeter.plans import demand, ingest, trips
from rows import trip, trips_frame


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pushed_filters(df) -> str:
    """All filters that reach the file reader; the plan's text form shortens long lists."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metadata().get("PushedFilters").get() + scan.verboseStringWithOperatorId()


def test_cleaning_is_one_scan_with_pushed_filters(spark, small):
    p = plan(trips.clean_for_duration(spark, small))
    assert "PushedFilters: [IsNotNull(trip_id)" in p
    for bound in ("GreaterThanOrEqual(trip_distance,0.24999975)", "LessThan(trip_distance,31.000031)", "LessThan(total_amount,500.0)"):
        assert bound in pushed_filters(trips.clean_for_duration(spark, small))
    assert "Exchange" not in p


def test_copies_are_removed_without_sorting(spark, small):
    p = plan(trips.trip_dedup(spark, small))
    assert "SortAggregate" not in p and p.count("HashAggregate") == 2


def test_zone_labelling_needs_no_join_or_shuffle(spark, small):
    p = plan(trips.nearest_zone_assignment(spark, small))
    assert "Join" not in p and "Exchange" not in p
    assert "ArrowEvalPython" in p


def test_clean_trip_reports_deduplicate_by_hash_and_join_nothing_large(spark, small):
    p = plan(demand.zone_od_matrix(spark, small))
    assert "SortAggregate" not in p
    assert "Join" not in p
    assert p.count("Exchange") == 2


def test_preview_is_a_top_n(spark, small):
    p = plan(trips.trip_preview(spark, small))
    assert "TakeOrderedAndProject" in p


def test_ingest_deals_trips_out_to_as_many_tasks_as_they_need(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(dedup, "TASK_ROWS", 2)
    rows = trips_frame(spark, [trip(trip_id=k // 2) for k in range(100)])
    tasks = dedup.spread_trips(rows).rdd.glom().map(lambda part: {r["trip_id"] for r in part}).collect()
    assert len(tasks) == 50 and sum(map(len, tasks)) == 50

    seen, spread = [], ingest.spread_trips
    monkeypatch.setattr(ingest, "spread_trips", lambda df: (seen.append(df), spread(df))[1])
    rows.write.parquet(f"{tmp_path}/delivered")
    table = ingest.ingest_trip_files(spark, f"{tmp_path}/delivered", f"{tmp_path}/trips", f"{tmp_path}/quarantine")
    assert seen and sorted(r["trip_id"] for r in table.collect()) == list(range(50))
