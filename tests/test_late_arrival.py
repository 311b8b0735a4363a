"""The late-arrival model: better than a constant, blind to what happens after departure."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from contrail.plans import late_arrival
from contrail.sources.tables import load_raw_flights
from tests.conftest import job_group, most_tasks


def test_predictions_beat_the_learned_share_and_ignore_the_outcome(spark, sf001):
    flights = load_raw_flights(spark, sf001).where("year <= 2015 OR year = 2016").cache()
    scored = late_arrival.late_arrival_prediction(flights).cache()
    flown = flights.where("cancelled = 0 AND arrival_delay IS NOT NULL AND NOT isnan(arrival_delay)")
    assert scored.count() == flown.where("year > 2015").count()
    share = flown.where("year = 2015").agg(F.avg((F.col("arrival_delay") > 15).cast("int"))).first()[0]
    late = scored.agg(F.avg("late")).first()[0]
    constant = -(late * math.log(share) + (1 - late) * math.log(1 - share))
    assert late_arrival.log_loss(scored) <= 1.01 * constant

    later = F.col("year") > 2015
    changed = flights.withColumn("arrival_delay", F.when(later, F.lit(500.0)).otherwise(F.col("arrival_delay"))
                                 ).withColumn("departure_delay", F.when(later, 400.0).otherwise(F.col("departure_delay")))
    again = late_arrival.late_arrival_prediction(changed).select("source_file", "source_line", F.col("probability").alias("p"))
    both = scored.join(again.distinct(), ["source_file", "source_line"])
    assert both.where("abs(p - probability) > 1e-9").isEmpty()


def test_one_sided_and_missing_history(spark, odd):
    flights = load_raw_flights(spark, odd)
    on_time = flights.withColumn("arrival_delay", F.when(F.col("year") == 2015, 0.0).otherwise(F.col("arrival_delay")))
    for rows in (on_time, flights.where("year > 2015"), flights.limit(0)):
        assert late_arrival.late_arrival_prediction(rows).where("NOT probability BETWEEN 0 AND 1").isEmpty()


def test_the_fit_holds_few_rows_per_task(spark, sf0001, monkeypatch):
    flights = load_raw_flights(spark, sf0001).coalesce(1)
    monkeypatch.setattr(late_arrival, "ROWS_PER_TASK", 100)
    learned = flights.where("year = 2015 AND cancelled = 0 AND arrival_delay IS NOT NULL AND NOT isnan(arrival_delay)").count()
    with job_group(spark) as group:
        late_arrival.late_arrival_prediction(flights)
    assert most_tasks(spark, group) >= learned / 100 > 8
