"""Loss model quality on held-out payments, and the lookback search's choice rule."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from daymark.plans import lookback
from daymark.plans.lookback import MATCH_SHARE, lookback_search
from daymark.plans.model import loss_propensity_model
from tests.compare import duckdb_over


@pytest.fixture(scope="module")
def sf01():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.1"


def test_loss_model_ranks_held_out_payments(spark, sf01):
    scores = loss_propensity_model(spark, sf01).cache()
    con = duckdb_over(sf01)
    scored_ids = {
        r[0]
        for r in con.execute(
            "SELECT lifecycle_id FROM payment_events "
            "WHERE lower(event_type) = 'transfer_initiation' AND lifecycle_id IS NOT NULL GROUP BY 1 "
            "HAVING coalesce(epoch_us(max(occurred_at)) >= epoch_us(TIMESTAMP '2025-11-01'), true)"
        ).fetchall()
    }
    assert scores.select("lifecycle_id").distinct().count() == scores.count()
    assert scores.where((F.col("loss_score") < 0) | (F.col("loss_score") > 1)).count() == 0
    assert {r[0] for r in scores.select("lifecycle_id").collect()} == scored_ids
    labels = spark.read.parquet(f"{sf01}/loss_cases.parquet").where("lifecycle_id IS NOT NULL").select("lifecycle_id").distinct()
    joined = scores.join(labels.withColumn("label", F.lit(1.0)), "lifecycle_id", "left").fillna({"label": 0.0})
    positives = joined.where("label = 1").count()
    assert positives >= 200
    auc = BinaryClassificationEvaluator(rawPredictionCol="loss_score", labelCol="label").evaluate(joined)
    assert auc >= 0.65
    again = loss_propensity_model(spark, sf01)
    diff = scores.join(again.withColumnRenamed("loss_score", "s2"), "lifecycle_id").where(
        F.abs(F.col("loss_score") - F.col("s2")) > 1e-9
    )
    assert diff.count() == 0


def test_lookback_search_stops_at_the_first_matching_lookback(spark, sf001):
    rows = lookback_search(spark, sf001).orderBy("lookback_days").collect()
    assert rows, "at least one candidate is evaluated"
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) <= 1
    if chosen:
        assert chosen[0]["lookback_days"] == rows[-1]["lookback_days"]
        assert chosen[0]["match_share"] >= MATCH_SHARE
        if chosen[0]["lookback_days"] > 1:  # one day less was tried and does not match
            assert rows[-2]["lookback_days"] == chosen[0]["lookback_days"] - 1
    assert all(r["match_share"] < MATCH_SHARE for r in rows if not r["chosen"])
    assert all(r["matching_days"] <= r["report_days"] for r in rows)


def test_the_events_are_ranked_once_for_all_lookbacks(spark, sf0001, monkeypatch):
    ranked = []
    restate_window = lookback.restate_window
    monkeypatch.setattr(lookback, "restate_window", lambda *a, **k: ranked.append(a) or restate_window(*a, **k))
    assert lookback_search(spark, sf0001).count() > 1
    assert len(ranked) == 1


def test_model_scores_after_a_counted_write_in_the_same_session(spark, sf001):
    from daymark.plans.runs import insert_select

    insert_select(spark, sf001).count()  # counts its write with an Observation
    assert loss_propensity_model(spark, sf001).count() > 0
