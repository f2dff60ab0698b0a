"""Vector search where lengths differ widely."""

import uuid

import numpy as np
import pytest

from headline_analytics.llm.vector_search import nearest_by_product


@pytest.mark.parametrize("longer", [1.0, 10_000.0])
def test_one_far_longer_vector_spoils_no_other(spark, scratch, longer):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = centres[rng.integers(0, 40, 2000)] + 0.3 * rng.normal(size=(2000, 16))
    x[777] *= longer
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = {}
    for r in nearest_by_product(frame, "id % 20 = 0", 20, f"{scratch}/{uuid.uuid4().hex}").collect():
        found.setdefault(r.query_id, set()).add(r.id)
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len(found[q] & set(np.argsort(-scores[q])[:20].tolist())) for q in range(0, 2000, 20))
    assert all(len(found[q]) == 20 for q in range(0, 2000, 20)) and hits >= 0.95 * 2000
