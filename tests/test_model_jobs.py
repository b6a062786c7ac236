"""Jobs around the fitted model and approximate statistics, against plain Python
on the smallest tables."""

import math
from collections import defaultdict

import pytest
from shelfwise.operators.validate import ingest
from shelfwise.plans import modeling, profiles
from shelfwise.plans import refresh as rr


@pytest.fixture(scope="module")
def small(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="module")
def ratings(spark, small):
    return ingest(rr.read_rates(spark, small)).collect()


def test_grid_flags_the_lowest_error(spark, small):
    rows = modeling.als_grid_search(spark, small, ranks=(2, 5), regs=(0.01, 1.0)).collect()
    assert {(r["rank"], r["reg"]) for r in rows} == {(2, 0.01), (2, 1.0), (5, 0.01), (5, 1.0)}
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["rmse"] == min(r["rmse"] for r in rows)
    assert len({r["n"] for r in rows}) == 1 and rows[0]["n"] > 0


def test_a_loaded_model_predicts_the_same(spark, small, tmp_dir):
    path = f"{tmp_dir}/model"
    rows = modeling.save_load_model(spark, small, path).collect()
    assert rows and all(r["prediction"] == r["loaded_prediction"] for r in rows)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        modeling.save_load_model(spark, small, path)


def test_refresh_error_and_titles(spark, small):
    row = rr.refresh_heldout_rmse(spark, small).first()
    predicted = modeling.predict_heldout(spark, small).collect()
    error = math.sqrt(sum((r["rating"] - r["prediction"]) ** 2 for r in predicted) / len(predicted))
    assert row["n"] == len(predicted) and math.isclose(row["rmse"], error, rel_tol=1e-5)
    titles = {r["isbn"]: r["title"] for r in spark.read.parquet(f"{small}/books.parquet").collect()}
    listed = modeling.recommend_isbn_titles(spark, small).collect()
    assert listed and all(r["title"] == titles.get(r["isbn"]) for r in listed)


def test_approximate_statistics_stay_within_bounds(spark, small, ratings):
    raters = defaultdict(set)
    for r in ratings:
        raters[r["isbn"]].add(r["user_id"])
    found = {r["isbn"]: r["raters_est"] for r in profiles.approx_distinct_raters(spark, small).collect()}
    assert set(found) == set(raters)
    assert all(abs(found[isbn] - len(users)) <= max(2, 0.1 * len(users)) for isbn, users in raters.items())
    scores = sorted(r["rating"] for r in ratings if r["rating"] > 0)
    for r in profiles.approx_rating_quantiles(spark, small).collect():
        assert scores[int(0.98 * r["q"] * len(scores))] <= r["value"] <= scores[min(len(scores) - 1, int(1.02 * r["q"] * len(scores)) + 1)]
