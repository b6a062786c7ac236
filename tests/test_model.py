"""Model jobs checked against brute-force NumPy computations on small tables."""

import numpy as np
import pytest

from shelfwise.operators import factorization as fz
from shelfwise.operators import ranking
from shelfwise.plans import modeling
from shelfwise.plans import refresh as rr
from shelfwise.sources.tables import read_table

RANK, REG = 10, 0.01


@pytest.fixture(scope="module")
def small(spark, tables_root):
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="module")
def prepared_small(spark, small):
    return rr.prepare(read_table(spark, small, "rates"))


@pytest.fixture(scope="module")
def fitted(prepared_small):
    return prepared_small, rr.fit(prepared_small.train)


def _factors(df):
    return {r["id"]: np.array(r["features"], dtype=np.float64) for r in df.collect()}


def _train_rows(prepared):
    return [(r["user_id"], r["item_idx"], float(r["rating"]))
            for r in prepared.train.select("user_id", "item_idx", "rating").collect()]


def _solve(rows, fixed, key_pos, other_pos, rank=RANK, reg=REG):
    gram, rhs, count = {}, {}, {}
    for row in rows:
        k, o, r = row[key_pos], row[other_pos], row[2]
        y = fixed[o]
        gram[k] = gram.get(k, 0) + np.outer(y, y)
        rhs[k] = rhs.get(k, 0) + r * y
        count[k] = count.get(k, 0) + 1
    return {k: np.linalg.solve(gram[k] + reg * count[k] * np.eye(rank), rhs[k]) for k in gram}


def test_fitted_user_factors_solve_their_normal_equations(fitted):
    prepared, model = fitted
    users, items = _factors(model.user_factors), _factors(model.item_factors)
    expected = _solve(_train_rows(prepared), items, 0, 1)
    assert set(users) == set(expected)
    assert all(np.allclose(users[u], x, rtol=1e-6, atol=1e-9) for u, x in expected.items())


def test_one_book_with_half_of_all_rows(spark):
    # Made-up ratings: every other row is of book 0.
    rows = [(k % 700, 0 if k % 2 else 1 + k % 37, 1 + (k * 7) % 10) for k in range(30_000)]
    train = spark.createDataFrame(rows, "user_id int, item_idx int, rating int").repartition(5)
    model = fz.fit_als(train, rank=4, max_iter=2, num_user_blocks=3, num_item_blocks=2)
    users, items = _factors(model.user_factors), _factors(model.item_factors)
    expected = _solve([(u, i, float(r)) for u, i, r in rows], items, 0, 1, rank=4)
    assert all(np.allclose(users[u], x, rtol=1e-6, atol=1e-9) for u, x in expected.items())
    assert set(items) == set(range(38))


def test_a_fit_takes_few_jobs_per_sweep(spark):
    # Made-up ratings. Each job costs time whatever the data, so sweeps share them.
    train = spark.createDataFrame([(k % 70, k % 37, k % 10) for k in range(3000)], "user_id int, item_idx int, rating int")
    spark.sparkContext.setJobGroup("one fit", "one fit")
    fz.fit_als(train, rank=4, max_iter=10)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("one fit")) <= 30


def test_factor_table_covers_train_users_and_items(spark, fitted):
    prepared, model = fitted
    table = fz.factor_table(model, prepared.dictionary)
    users = {str(r[0]) for r in prepared.train.select("user_id").distinct().collect()}
    items = {r[0] for r in prepared.train.select("isbn").distinct().collect()}
    got = table.collect()
    assert {r["id"] for r in got if r["side"] == "user"} == users
    assert {r["id"] for r in got if r["side"] == "item"} == items
    assert all(len(r["features"]) == RANK for r in got)


def test_top_k_is_exact_against_brute_force(spark, fitted):
    prepared, model = fitted
    users, items = _factors(model.user_factors), _factors(model.item_factors)
    ranked = ranking.recommend_ranked(model, prepared.dictionary, 10).collect()
    labels = {r["idx"]: r["label"] for r in prepared.dictionary.collect()}
    by_user = {}
    for r in ranked:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == set(users)
    item_ids = np.array(sorted(items))
    matrix = np.stack([items[i] for i in item_ids])
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        scores = matrix @ users[user]
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(item_ids)) + 1))
        assert len({r["isbn"] for r in rows}) == len(rows)
        listed = [r["score"] for r in rows]
        assert all(a >= b - 1e-5 for a, b in zip(listed, listed[1:]))
        threshold = sorted(scores, reverse=True)[len(rows) - 1]
        assert listed[-1] >= threshold - 1e-4 * max(1.0, abs(threshold))
        for r in rows:
            idx = [k for k, v in labels.items() if v == r["isbn"]][0]
            assert abs(float(users[user] @ items[idx]) - r["score"]) <= 1e-4 * max(1.0, abs(r["score"]))


def test_wide_matches_nested(spark, fitted):
    prepared, model = fitted
    nested = ranking.nest(ranking.recommend_ranked(model, prepared.dictionary, 10))
    wide = {r["user_id"]: list(r)[1:] for r in ranking.to_wide(nested).collect()}
    for r in nested.collect():
        isbns = [e["isbn"] for e in r["recommendations"]]
        assert wide[r["user_id"]] == isbns + [None] * (10 - len(isbns))


def _check_unseen(prepared, model, unseen):
    users, items = _factors(model.user_factors), _factors(model.item_factors)
    labels = {r["label"]: r["idx"] for r in prepared.dictionary.collect()}
    rated = {}
    for u, i, _ in _train_rows(prepared):
        rated.setdefault(u, set()).add(i)
    by_user = {}
    for r in unseen:
        by_user.setdefault(r["user_id"], []).append(r)
    for user in users:
        candidates = [i for i in items if i not in rated[user]]
        rows = sorted(by_user.get(user, []), key=lambda r: r["rank"])
        assert len(rows) == min(10, len(candidates))
        if not rows:
            continue
        assert all(labels[r["isbn"]] not in rated[user] for r in rows)
        assert len({r["isbn"] for r in rows}) == len(rows)
        scores = sorted((float(users[user] @ items[i]) for i in candidates), reverse=True)
        assert rows[-1]["score"] >= scores[len(rows) - 1] - 1e-4 * max(1.0, abs(scores[len(rows) - 1]))


def test_unseen_recommendations_exclude_rated_books(spark, fitted):
    prepared, model = fitted
    _check_unseen(prepared, model, ranking.recommend_unseen(model, prepared.train, prepared.dictionary, 10).collect())


def test_unseen_recommendations_over_catalogue_blocks(spark, fitted):
    prepared, model = fitted
    unseen = ranking.recommend_unseen(model, prepared.train, prepared.dictionary, 10,
                                      users_per_block=50, items_per_block=20).collect()
    _check_unseen(prepared, model, unseen)


def test_heldout_predictions_are_dot_products_of_warm_pairs(spark, fitted):
    prepared, model = fitted
    users, items = _factors(model.user_factors), _factors(model.item_factors)
    preds = modeling.heldout_predictions(prepared, model).collect()
    test = prepared.test.select("user_id", "item_idx", "isbn").collect()
    warm = [r for r in test if r["user_id"] in users and r["item_idx"] in items]
    assert len(preds) == len(warm)
    labels = {r["label"]: r["idx"] for r in prepared.dictionary.collect()}
    for p in preds:
        exact = float(users[p["user_id"]] @ items[labels[p["isbn"]]])
        assert abs(exact - p["prediction"]) <= 1e-5 * max(1.0, abs(exact))


def test_score_requests_null_exactly_for_cold_pairs(spark, small, fitted):
    prepared, model = fitted
    requests = read_table(spark, small, "score_requests")
    scored = modeling.score_requests(model, prepared.dictionary, requests).collect()
    train_users = {r[0] for r in prepared.train.select("user_id").distinct().collect()}
    train_isbns = {r[0] for r in prepared.train.select("isbn").distinct().collect()}
    assert len(scored) == requests.count()
    for r in scored:
        warm = r["user_id"] in train_users and r["isbn"] in train_isbns
        assert (r["prediction"] is not None) == warm


def test_empty_training_set_skips_fit(spark):
    empty = spark.createDataFrame([], "user_id int, item_idx int, rating int")
    assert rr.fit(empty) is None


def test_score_candidates_pairs_are_exact(spark, small, prepared_small):
    scored = modeling.score_candidates(spark, small).collect()
    train_users = {r[0] for r in prepared_small.train.select("user_id").distinct().collect()}
    trained_isbns = {r[0] for r in prepared_small.train.select("isbn").distinct().collect()}
    candidates = {r["label"] for r in prepared_small.dictionary.filter("idx < 20").collect()} & trained_isbns
    assert {(r["user_id"], r["isbn"]) for r in scored} == {(u, i) for u in train_users for i in candidates}
    assert len(scored) == len(train_users) * len(candidates)
    assert all(r["score"] is not None and np.isfinite(r["score"]) for r in scored)


def test_catalogue_coverage_counts(spark, small, prepared_small):
    row = modeling.catalogue_coverage(spark, small).collect()
    assert len(row) == 1
    trained = prepared_small.train.select("isbn").distinct().count()
    assert row[0]["items_trained"] == trained
    assert 1 <= row[0]["items_recommended"] <= trained
    assert abs(row[0]["coverage"] - row[0]["items_recommended"] / trained) < 1e-12


def test_unseen_for_a_user_who_rated_almost_everything(spark):
    # Small hand-made ratings: user 1 rated items 0..10 of 12, user 2 rated two.
    rows = [(1, i, 1 + i % 5) for i in range(11)] + [(2, 0, 5), (2, 11, 3), (3, 5, 4), (3, 11, 2)]
    train = spark.createDataFrame(rows, "user_id int, item_idx int, rating int")
    dictionary = spark.createDataFrame([(f"b{i:02d}", i, 1) for i in range(12)],
                                       "label string, idx int, n long")
    model = fz.fit_als(train, rank=3, max_iter=5, num_user_blocks=2, num_item_blocks=2)
    got = ranking.recommend_unseen(model, train, dictionary, 10).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r["user_id"], []).append(r["isbn"])
    assert by_user[1] == ["b11"]
    assert len(by_user[2]) == 10 and {"b00", "b11"}.isdisjoint(by_user[2])
    assert len(by_user[3]) == 10 and {"b05", "b11"}.isdisjoint(by_user[3])


def test_top_items_over_many_blocks_write_each_user_once(spark):
    """Equal scores go by item id, also across blocks, and no block adds rows of its own."""
    rng = np.random.default_rng(8)
    users = {int(u): rng.integers(-2, 3, 3) for u in range(0, 90, 3)}
    items = {int(i): rng.integers(-2, 3, 3) for i in range(70)}
    tables = [spark.createDataFrame([(i, [float(v) for v in x]) for i, x in side.items()], "id int, features array<double>") for side in (users, items)]
    seen = {(u, (u * 7 + step) % 70) for u in users for step in range(u % 64)}
    pairs = spark.createDataFrame(sorted(seen | {(0, i) for i in range(70)}), "user int, item int")
    ranked = ranking.top_items(*tables, 8, pairs, users_per_block=7, items_per_block=9)
    got = {}
    for row in sorted(ranked.collect()):
        got.setdefault(row["user"], []).append((row["rank"], row["item"], row["score"]))
    for u, x in users.items():
        best = sorted((-float(x @ y), i) for i, y in items.items() if u and (u, i) not in seen)[:8]
        assert got.get(u, []) == [(rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert "Window" not in ranked._jdf.queryExecution().executedPlan().toString()


def test_users_without_a_taste_get_the_first_items():
    """Someone who only gave 0 has a zero vector, for which all items score alike."""
    best = ranking._Best(np.arange(300), np.zeros((300, 4), np.float32), 5)
    rng = np.random.default_rng(3)
    for start in (2000, 0, 1000):
        items = rng.permutation(np.arange(start, start + 999))
        best.meet(items, rng.normal(size=(999, 4)).astype(np.float32), (np.array([7]), np.array([items.min()])))
    rows = best.rows().to_pydict()
    first = {u: [i for o, i in zip(rows["user"], rows["item"]) if o == u] for u in range(300)}
    assert first.pop(7) == [1, 2, 3, 4, 5] and all(items == [0, 1, 2, 3, 4] for items in first.values())


def test_top_items_with_short_vectors_equal_ties_and_no_taste():
    # Made-up whole-number vectors, so that many scores are equal; lengths differ much.
    rng = np.random.default_rng(5)
    users = rng.integers(-3, 4, (300, 3)).astype(np.float32)
    users[::9] = 0
    items = (rng.integers(-3, 4, (3000, 3)) * rng.integers(0, 4, (3000, 1))).astype(np.float32)
    seen = np.argwhere(rng.random((300, 3000)) < 0.02)
    scores = users @ items.T
    scores[seen[:, 0], seen[:, 1]] = -np.inf
    best, scored = ranking._Best(np.arange(300), users, 7), 0
    good = best._good

    def counted(group, all_items, vectors, chosen, *pairs):
        nonlocal scored
        scored += len(group) * len(chosen)
        return good(group, all_items, vectors, chosen, *pairs)

    best._good = counted
    for block in np.array_split(rng.permutation(3000), 6):
        pairs = seen[np.isin(seen[:, 1], block)]
        best.meet(block, items[block], (pairs[:, 0], pairs[:, 1]))
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    assert np.array_equal(best.items.reshape(300, 7), expected)
    assert scored < scores.size * 0.7
