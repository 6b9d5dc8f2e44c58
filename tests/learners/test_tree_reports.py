"""Test the size of task results sent to the driver during random forest training."""

import pickle

from pyspark import RDD

from tablelearn.learners.cart import RandomForest, levels


def test_collected_results_are_under_one_third_of_decoded_size(examples, monkeypatch):
    payloads = []
    decoded = []
    collect = RDD.collect
    run = levels._over_stretches
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: payloads.append(collect(rdd)) or payloads[-1]
    )
    monkeypatch.setattr(
        levels, "_over_stretches", lambda *a: decoded.append(run(*a)) or decoded[-1]
    )
    RandomForest(max_depth=5, n_estimators=100).fit(examples("flag"))
    assert 3 * len(pickle.dumps(payloads)) < len(pickle.dumps(decoded))
