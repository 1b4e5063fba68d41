"""Fine-tuning in epochs, release decisions and cross-validation on the tables."""

from __future__ import annotations

import numpy as np

from sentiflow.operators import examples as ex
from sentiflow.operators.scoring import  score_text
from sentiflow.plans import retraining
from sentiflow.sources import tables


def test_every_comment_is_predicted_by_a_model_that_never_saw_it(spark, sf001):
    rows = retraining.cross_validate_classifier(spark, sf001).collect()
    examples = {r.example_id: r for r in ex.labelled_examples(tables.feedback(spark, sf001)).collect()}
    assert {r.example_id: r.label_id for r in rows} == {i: r.label_id for i, r in examples.items()} and len(rows) == len(examples)
    folds = {}
    assert all(folds.setdefault(examples[r.example_id].text or "", r.fold) == r.fold for r in rows)
    sizes = np.bincount(list(folds.values())) / len(folds)
    assert len(sizes) == 5 and sizes.min() > 0.15 and sizes.max() < 0.25
    share = np.bincount([r.label_id for r in rows]).max() / len(rows)
    assert np.mean([r.prediction == r.label_id for r in rows]) >= share + 0.1
    assert all(0 <= r.p_label <= 1 for r in rows)
