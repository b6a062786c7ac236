"""Similar books, explanations, request outcomes, backtest and the refresh of
changed users against plain Python on the small tables."""

import datetime as dt
import math

import numpy as np
import pytest

from shelfwise.operators import ranking
from shelfwise.plans import refresh as rr

RANK, REG = 10, 0.01


@pytest.fixture(scope="module")
def small(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="module")
def fitted(spark, small):
    prepared = rr.prepare(rr.read_rates(spark, small))
    return prepared, rr.fit(prepared.train)


def _factors(df):
    return {r["id"]: np.array(r["features"]) for r in df.collect()}


def test_only_changed_users_are_renewed(spark, fitted, tmp_dir):
    prepared, _ = fitted
    since = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    train = prepared.train.select("user_id", "item_idx", "isbn", "rating", "loaded_at").collect()
    old = [r for r in train if r["loaded_at"].replace(tzinfo=dt.timezone.utc) <= since]
    books = {r["item_idx"] for r in old}
    changed = {r["user_id"] for r in train if r not in old and r["item_idx"] in books}
    model = rr.fit(prepared.train.where(f"loaded_at <= timestamp '{since:%Y-%m-%d %H:%M:%S}'"))
    before = ranking.to_wide(ranking.nest(ranking.recommend_ranked(model, prepared.dictionary)))
    rr.publish(before, f"{tmp_dir}/table")
    published = {r["user_id"]: tuple(r)[1:] for r in before.collect()}
    after = rr.refresh_changed_users(prepared.train, prepared.dictionary, model, since, f"{tmp_dir}/table", f"{tmp_dir}/state").collect()
    assert {r["user_id"] for r in after} == set(published) | changed
    items, labels = _factors(model.item_factors), {r["label"]: r["idx"] for r in prepared.dictionary.collect()}
    for r in after:
        assert r["refreshed"] == (r["user_id"] in changed)
        if not r["refreshed"]:
            assert tuple(r)[1:11] == published[r["user_id"]]
            continue
        own = [(items[x["item_idx"]], x["rating"]) for x in train if x["user_id"] == r["user_id"] and x["item_idx"] in books]
        vector = np.linalg.solve(sum(np.outer(y, y) for y, _ in own) + REG * len(own) * np.eye(RANK), sum(s * y for y, s in own))
        best = sorted((float(vector @ y) for y in items.values()), reverse=True)[:10]
        assert np.allclose([float(vector @ items[labels[isbn]]) for isbn in tuple(r)[1:11]], best, atol=1e-3)
    assert rr.last_publish(spark, f"{tmp_dir}/state") > dt.datetime(2024, 6, 1)
