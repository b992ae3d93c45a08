"""Models: held-out quality against simple baselines, and k-means assignments by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.operators import learning as M
from cellar.queries.common import current_cells, families
from cellar.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _held_out(column: str):
    """About a fifth of the customers, chosen by a hash of the key."""
    return F.abs(F.xxhash64(F.col(column))) % 5 == 0


def test_readable_type(spark):
    df = spark.createDataFrame([(" purchase ",), ("View",), ("",), (None,), ("BUY",)], "v STRING")
    assert [r[0] for r in df.select(M.readable_type(F.col("v"))).collect()] == [
        "PURCHASE", "VIEW", None, None, None]


def test_propensity_beats_the_base_rate_on_held_out_customers(spark, folder):
    history = M.type_history(read_table(spark, folder, "cell_puts"), families(spark, folder)).cache()
    scores, model, assembler, _ = M.purchase_propensity(history, train_filter=~_held_out("row_key"))
    all_train, _, _ = M.propensity_frames(history)
    fitted = [r for r in all_train.filter(~_held_out("row_key")).select("label").collect()]
    base = sum(r["label"] for r in fitted) / len(fitted)
    test = model.transform(assembler.transform(all_train.filter(_held_out("row_key"))))
    pairs = [(r["label"], float(r["probability"][1])) for r in test.select("label", "probability").collect()]
    assert len(pairs) > 50

    def log_loss(p_of):
        return -sum(y * math.log(p_of(p)) + (1 - y) * math.log(1 - p_of(p)) for y, p in pairs) / len(pairs)

    assert log_loss(lambda p: p) <= log_loss(lambda p: base) + 0.01
    probs = [r["purchase_probability"] for r in scores.collect()]
    assert all(0.0 < p < 1.0 for p in probs)
    assert scores.count() == history.count()


def test_imputation_is_no_worse_than_the_majority_type(spark, folder):
    cells = current_cells(spark, folder).cache()
    targets, checked = M.impute_types(cells, families(spark, folder), holdout=_held_out("customer_id"))
    held = checked.filter(_held_out("customer_id")).collect()
    assert len(held) > 50
    accuracy = sum(r["known_type"] == r["predicted_type"] for r in held) / len(held)
    train = checked.filter(~_held_out("customer_id")).groupBy("known_type").count().orderBy(F.desc("count"))
    majority = train.first()["known_type"]
    baseline = sum(r["known_type"] == majority for r in held) / len(held)
    assert accuracy >= baseline - 0.02
    rows = targets.collect()
    assert rows and all(r["predicted_type"] in M.ACTIVITY_TYPES for r in rows)
    assert all(M.ACTIVITY_TYPES.count((r["observed_type"] or "").strip().upper()) == 0 for r in rows)


def test_imputation_targets_cover_missing_and_unreadable(spark):
    cells = spark.createDataFrame(
        [("A", "activity", "type", "VIEW"), ("A", "activity", "product", "Lamp"),
         ("B", "activity", "type", " view "), ("B", "activity", "product", "Lamp"),
         ("C", "activity", "type", "???"), ("C", "activity", "product", "Lamp"),
         ("D", "profile", "city", "Oslo"), ("D", "activity", "product", "Lamp")],
        "row_key STRING, family STRING, qualifier STRING, value STRING",
    )
    targets, _ = M.impute_types(cells, ["activity", "profile"], num_features=64)
    got = {r["customer_id"]: r for r in targets.collect()}
    assert set(got) == {"C", "D"}
    assert got["C"]["observed_type"] == "???" and got["D"]["observed_type"] is None
    assert got["D"]["predicted_type"] == "VIEW"


def test_segments_are_nearest_centres(spark, folder):
    features = M.segment_features(read_table(spark, folder, "cell_puts"), families(spark, folder)).cache()
    segments, model, vectors = M.segment_customers(features, k=5, seed=3)
    centres = np.array(model.clusterCenters())
    assigned = {r["row_key"]: r["segment"] for r in segments.collect()}
    assert len(assigned) == features.count()
    for r in vectors.select("row_key", "features").collect():
        x = r["features"].toArray()
        nearest = int(np.argmin(((centres - x) ** 2).sum(axis=1)))
        d = ((centres - x) ** 2).sum(axis=1)
        assert assigned[r["row_key"]] == nearest or math.isclose(d[nearest], d[assigned[r["row_key"]]])
    again, _, _ = M.segment_customers(features, k=5, seed=3)
    assert {r["row_key"]: r["segment"] for r in again.collect()} == assigned


def test_segment_features_by_brute_force(spark):
    puts = spark.createDataFrame(
        [(1, 0, "A", "activity", "type", "VIEW", "2026-03-01 10:00:00"),
         (1, 0, "A", "activity", "type", "VIEW", "2026-03-01 10:00:00"),
         (2, 0, "A", "activity", "type", "purchase", "2026-03-01 11:00:00"),
         (3, 0, "A", "profile", "city", "Oslo", "2026-03-02 10:00:00"),
         (4, 0, "A", "profile", "city", " Lima ", None),
         (5, 0, "A", "Profile", "city", "Rome", None)],
        "seq BIGINT, batch_id BIGINT, row_key STRING, family STRING, qualifier STRING, value STRING, "
        "client_ts STRING",
    ).withColumn("client_ts", F.col("client_ts").cast("timestamp_ntz"))
    r = M.segment_features(puts, ["activity", "profile"]).first()
    assert (r["city"], r["puts"], r["activities"], r["active_days"]) == ("lima", 4, 2, 2)
    assert r["share_n_view"] == 0.5 and r["share_n_purchase"] == 0.5
    assert r["writes_per_active_day"] == 2.0


def test_propensity_learns_a_planted_signal(spark):
    """Made-up customers who either always or never buy; a constant model would rank them alike."""
    puts, seq = [], 0
    for i in range(200):
        for n in range(6):
            seq += 1
            kind = "PURCHASE" if i % 2 and (i + n) % 7 else "VIEW"
            puts.append((seq, 0, f"K{i}", "activity", "type", kind, None))
    puts.append((seq + 1, 0, "K-new", "profile", "name", "n", None))
    frame = spark.createDataFrame(puts, "seq BIGINT, batch_id BIGINT, row_key STRING, family STRING, "
                                        "qualifier STRING, value STRING, client_ts TIMESTAMP_NTZ")
    history = M.type_history(frame, ["activity", "profile"]).cache()
    scores, *_ = M.purchase_propensity(history, train_filter=~_held_out("row_key"))
    held = {r["row_key"]: r["purchase_probability"] for r in scores.collect()}
    assert len(held) == 201
    buyers = [p for k, p in held.items() if k != "K-new" and int(k[1:]) % 2]
    others = [p for k, p in held.items() if k != "K-new" and not int(k[1:]) % 2]
    assert min(buyers) > 0.5 > max(others)
