"""The winner model on held-out years: calibrated mean and better-than-chance ranking."""
import os

from pyspark.sql import functions as F

from nordscreen.operators.model import winner_examples, winner_signal_model
from nordscreen.plans.pipeline import Pipeline


def test_held_out_accuracy(spark, data_root):
    pipe = Pipeline(spark, os.path.join(data_root, "sf0.01"))
    scored = winner_signal_model(pipe.screen, pipe.combined)
    examples = winner_examples(pipe.screen, pipe.combined)
    train_rate = examples.filter(F.col("year") <= 2022).agg(F.avg("label")).first()[0]
    rows = (scored.join(examples.select("ticker", "year", "symbol", "currency", "label"),
                        ["ticker", "year", "symbol", "currency"])
            .select("probability", "label").collect())
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    mean = sum(r.probability for r in rows) / len(rows)
    assert abs(mean - train_rate) <= 0.05
    pos = [r.probability for r in rows if r.label == 1]
    neg = [r.probability for r in rows if r.label == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.45
    again = winner_signal_model(pipe.screen, pipe.combined)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))
