"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import contextlib
import io

from contrail.plans import analytics, checks, layers
from contrail.sources.tables import load_airlines, load_airports, load_flights, load_raw_flights


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_gold_is_map_only_over_the_fact(spark, sf001):
    text = plan(layers.gold_flights(load_raw_flights(spark, sf001), load_airlines(spark, sf001),
                                    load_airports(spark, sf001)))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text
    assert "Exchange hashpartitioning" not in text


def test_top_k_avoids_a_full_sort(spark, sf001):
    text = plan(analytics.top_routes(load_flights(spark, sf001)))
    assert "TakeOrderedAndProject" in text
    assert "Exchange rangepartitioning" not in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(analytics.first_departures_every_origin_day(load_flights(spark, sf001)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns_with_pushed_filters(spark, sf001):
    text = plan(analytics.monthly_departure_delay(load_flights(spark, sf001)))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "origin_airport" not in read_schema and "tail_number" not in read_schema
    assert "EqualTo(cancelled,0)" in text
    text = plan(analytics.top_routes(load_flights(spark, sf001)))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert read_schema.strip().endswith("struct<origin_airport:string,destination_airport:string>")


def test_aggregates_combine_partially_before_the_exchange(spark, sf001):
    text = plan(layers.flights_by_airport(load_flights(spark, sf001)))
    assert "partial_count" in text and "partial_sum" in text


def test_orphan_check_has_no_cartesian_product(spark, sf001):
    text = plan(checks.foreign_key_orphans(load_raw_flights(spark, sf001), load_airlines(spark, sf001),
                                           load_airports(spark, sf001)))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
