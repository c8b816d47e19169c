"""Tests that item embeddings match a dense matrix reference and keep shuffle volume bounded."""

import random
from itertools import pairwise

import numpy as np
import pytest

from footfall.models.embeddings import EPSILON, train_item_embeddings
from footfall.session import session_settings
from footfall.workspace import materialize
from tests.builders import make_events_df, collect_rows, count_shuffled_rows

N_ITEMS = 30
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_embeddings_match_reference_and_are_shuffled_once_per_block(spark, monkeypatch):
    viewed_items = random.Random(2).choices(range(N_ITEMS), k=900)
    events_df = make_events_df(
        spark,
        [
            (second, "v", "view", f"{item:02}")
            for second, item in enumerate(viewed_items)
        ],
    )
    shuffled_row_counts = []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df)[0])
        return materialize(df)

    monkeypatch.setattr("footfall.models.embeddings.materialize", materialize_spy)
    monkeypatch.setattr("footfall.models.embeddings.ITEMS_PER_FAN", 9, raising=False)
    with session_settings(spark, LARGE_DATA_CONF):
        _, n_views, vectors = zip(
            *collect_rows(train_item_embeddings(events_df, size=4))
        )
    assert shuffled_row_counts[-1] <= 6 * N_ITEMS

    weights = np.diag(np.bincount(viewed_items))
    for source, target in pairwise(viewed_items):
        weights[[source, target], [target, source]] += source != target
    initial_vectors_df = events_df.selectExpr(
        "itemid", *(f"xxhash64('x{dim}', itemid) / pow(2, 63)" for dim in range(4))
    )
    transition_probs = np.linalg.matrix_power(
        weights / weights.sum(axis=1, keepdims=True), 3
    )
    expected = transition_probs @ np.array(
        [vector for _, *vector in collect_rows(initial_vectors_df.distinct())]
    )
    expected += EPSILON - np.average(expected, axis=0, weights=weights.diagonal())
    assert list(n_views) == list(weights.diagonal())
    assert np.array(vectors) == pytest.approx(
        expected / np.linalg.norm(expected, axis=1, keepdims=True), abs=1e-9
    )
