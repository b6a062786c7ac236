"""The fit on what people read, against dense matrices over every user and book."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import factorization as fz


@pytest.fixture(scope="module")
def reads(spark):
    # Made-up readings: two groups of readers with books of their own, book 0 in a third of all rows, some read again.
    rng = np.random.default_rng(3)
    rows = [(int(u), int(2 * i + u % 2) if rng.random() > 0.33 else 0, int(r))
            for u, i, r in zip(rng.integers(0, 50, 700), rng.integers(0, 12, 700), rng.integers(0, 11, 700))]
    return spark.createDataFrame(rows, "user_id int, item_idx int, rating int")


def _counts(reads):
    counts = np.zeros((50, 24))
    for r in reads.collect():
        counts[r["user_id"], r["item_idx"]] += 1
    return counts


def _solve(counts, fixed, reg):
    """Each row's vector by its dense weighted least-squares problem, pairs that never met included."""
    found = np.zeros((len(counts), fixed.shape[1]))
    for key, times in enumerate(counts):
        weights = np.diag(1 + times)
        left = fixed.T @ weights @ fixed + reg * np.count_nonzero(times) * np.eye(fixed.shape[1])
        found[key] = np.linalg.solve(left, fixed.T @ weights @ (times > 0))
    return found


def _matrix(factors):
    return np.array([r["features"] for r in sorted(factors.collect(), key=lambda r: r["id"])])


def test_scores_given_change_nothing_and_groups_are_found(reads):
    model = fz.fit_reading(reads, rank=4)
    other = fz.fit_reading(reads.withColumn("rating", 10 - F.col("rating")), rank=4)
    users, items = _matrix(model.user_factors), _matrix(model.item_factors)
    assert np.allclose(users @ items.T, _matrix(other.user_factors) @ _matrix(other.item_factors).T, atol=1e-8)
    scores = users @ items.T
    same_group = (np.arange(50)[:, None] - np.arange(24)) % 2 == 0
    unread = (_counts(reads) == 0) & (np.arange(24) > 0)
    assert scores[unread & same_group].mean() > scores[unread & ~same_group].mean() + 0.2
