"""Itineraries against explicit pair enumeration; models against their bars."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from aerotally.functions.lines import hhmm_value
from aerotally.plans import itineraries, models


@pytest.fixture(scope="module")
def route(spark, sf001):
    return itineraries.default_route(spark, sf001)


def _pairs(spark, sf001, route, same_day: bool):
    legs = itineraries.legs(spark, sf001).collect()
    d1 = itineraries._date(route["leg1_date"]).isoformat()
    return legs, d1


def _hhmm(text):
    if text is None or not text.isdigit() or len(text) > 4:
        return None
    v = int(text)
    return v if v <= 2400 and v % 100 < 60 else None


def test_two_leg_itineraries_enumerate_pairs(spark, sf001, route):
    legs, d1 = _pairs(spark, sf001, route, True)
    one = [r for r in legs if r.origin == route["origin"] and r.dest == route["transit"] and r.flight_date == d1]
    two = [r for r in legs if r.origin == route["transit"] and r.dest == route["dest"] and r.flight_date == d1]
    want = sorted(
        (a.carrier, a.flight_num, a.dep_time, a.arr_time, b.carrier, b.flight_num, b.dep_time, b.arr_time)
        for a in one for b in two
        if _hhmm(a.arr_time) is not None and _hhmm(b.dep_time) is not None and _hhmm(b.dep_time) > _hhmm(a.arr_time)
    )
    got = sorted(tuple(r) for r in itineraries.two_leg_itineraries(spark, sf001, **route).collect())
    assert got == want and want


def test_best_two_leg_itinerary_is_the_minimum_pair(spark, sf001, route):
    legs, d1 = _pairs(spark, sf001, route, True)
    o, d = route["origin"], route["dest"]
    legs = [r for r in legs if r.arr_delay is not None and r.flight_date == d1]
    best = {}
    for a in legs:
        if a.origin != o or a.dest in (o, d):
            continue
        for b in legs:
            if b.origin != a.dest or b.dest != d:
                continue
            ta, tb = _hhmm(a.arr_time), _hhmm(b.dep_time)
            if ta is None or tb is None or tb <= ta:
                continue
            key = (a.arr_delay + b.arr_delay, a.carrier, a.flight_num, b.carrier, b.flight_num)
            best[a.dest] = min(best.get(a.dest, key), key)
    want = {t: (k[1], k[2], k[3], k[4], k[0]) for t, k in best.items()}
    got = {r.transit: tuple(r)[1:] for r in itineraries.best_two_leg_itinerary(
        spark, sf001, origin=o, dest=d, leg1_date=route["leg1_date"], leg2_date=route["leg2_date"]).collect()}
    assert got == want and want


def test_best_two_leg_on_different_dates(spark, sf001, route):
    o, d = route["origin"], route["dest"]
    day = itineraries._date(route["leg1_date"])
    nxt = day.replace(day=day.day + 1) if day.day < 28 else day.replace(day=1)
    d2 = nxt.strftime("%d/%m/%Y")
    legs = [r for r in itineraries.legs(spark, sf001).collect() if r.arr_delay is not None]
    best = {}
    for a in legs:
        if a.origin != o or a.flight_date != day.isoformat() or a.dest in (o, d):
            continue
        for b in legs:
            if b.origin == a.dest and b.dest == d and b.flight_date == nxt.isoformat():
                key = (a.arr_delay + b.arr_delay, a.carrier, a.flight_num, b.carrier, b.flight_num)
                best[a.dest] = min(best.get(a.dest, key), key)
    want = {t: (k[1], k[2], k[3], k[4], k[0]) for t, k in best.items()}
    got = {r.transit: tuple(r)[1:] for r in itineraries.best_two_leg_itinerary(
        spark, sf001, origin=o, dest=d, leg1_date=route["leg1_date"], leg2_date=d2).collect()}
    assert got == want


def test_cancellation_classifier_ranks_later_flights(spark, sf001, tmp_path):
    scored = models.cancellation_classifier(spark, sf001, model_path=str(tmp_path / "model"))
    rows = scored.withColumn("label", F.col("label").cast("double"))
    assert rows.where((F.col("probability") < 0) | (F.col("probability") > 1)).isEmpty()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(rows)
    assert auc >= 0.60
    assert (tmp_path / "model").exists()


def test_arrival_delay_regressor_beats_mean(spark, sf001, tmp_path):
    scored = models.arrival_delay_regressor(spark, sf001, model_path=str(tmp_path / "model")).cache()
    mae = scored.select(F.avg(F.abs(F.col("prediction") - F.col("arr_delay")))).first()[0]
    lines = models._complete_lines(spark, sf001)
    train = lines.where((F.col("cancel") == 0) & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()
                        & (F.col("flight_date") < F.lit(models.TRAIN_BEFORE).cast("date")))
    mean = train.select(F.avg("arr_delay")).first()[0]
    baseline = scored.select(F.avg(F.abs(F.lit(mean) - F.col("arr_delay")))).first()[0]
    assert mae <= 9 and mae < baseline
    assert scored.select("line").distinct().count() == scored.count()


def test_weighted_rows_fit_the_per_flight_model(spark):
    # Made-up flights: repeated feature combinations with mixed labels,
    # and one carrier seen only cancelled.
    flights = [("AA", "JFK", 0.0)] * 7 + [("AA", "JFK", 1.0)] * 3 + [("UA", "SFO", 0.0)] * 12
    flights += [("UA", "JFK", 1.0)] * 2 + [("UA", "JFK", 0.0)] * 5 + [("DL", "ATL", 1.0)] * 2
    df = spark.createDataFrame(flights, "carrier string, origin string, label double")
    features = ("carrier", "origin")
    assert models.weighted_rows(df, features).count() == 6
    weighted = models.fit_cancellation_pipeline(df, features)
    per_flight = models.Pipeline(stages=[*models._encoder(categorical=features), models.LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]).fit(df)
    got = [r.probability[1] for r in weighted.transform(df).collect()]
    want = [r.probability[1] for r in per_flight.transform(df).collect()]
    # Same likelihood; only the feature scaling behind the small L2 penalty
    # differs, so probabilities agree closely rather than exactly.
    assert got == pytest.approx(want, abs=0.01)
