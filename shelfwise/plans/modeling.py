"""Jobs around the fitted factorization model: factors, predictions,
recommendation lists in several shapes, evaluation, model search, fallbacks
for cold users, full refits and model persistence.

Every job fits the model exactly as the refresh does (rank 10, 10
iterations, regularisation 0.01, seeded) on the training side of the keyed
split of the valid ratings.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.isbn import canonical_isbn
from shelfwise.operators import factorization as fz
from shelfwise.operators import metrics, ranking
from shelfwise.plans import refresh as rr
from shelfwise.plans.reference_sql import LABELLED_CTE
from shelfwise.session import new_scratch_path
from shelfwise.sources.publish import publish, read_published
from shelfwise.sources.tables import read_table

log = logging.getLogger(__name__)

GRID_RANKS = (5, 10, 20)
GRID_REGS = (0.01, 0.1, 1.0)
CANDIDATES = 20


def _fitted(spark: SparkSession, tables_dir: str) -> tuple[rr.Prepared, fz.FactorModel | None]:
    prepared = rr.prepare(rr.read_rates(spark, tables_dir))
    return prepared, rr.fit(prepared.train)


def _ranked(prepared: rr.Prepared, model: fz.FactorModel | None, k: int = rr.TOP_K) -> DataFrame:
    if model is None:
        return rr.empty_ranked(prepared.ratings.sparkSession)
    return ranking.recommend_ranked(model, prepared.dictionary, k)


def fit_als_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted user and item factor tables: ``side``, ``id``, ``features``."""
    prepared, model = _fitted(spark, tables_dir)
    return fz.factor_table(model, prepared.dictionary)


def heldout_predictions(prepared: rr.Prepared, model: fz.FactorModel) -> DataFrame:
    """Warm test rows scored by the model (pairs with an untrained side dropped)."""
    return fz.score_pairs(prepared.test, model.user_factors, model.item_factors).select(
        "user_id", "isbn", "rating", "prediction")


def predict_heldout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ratings with the model's prediction, cold pairs dropped."""
    prepared, model = _fitted(spark, tables_dir)
    return heldout_predictions(prepared, model)


def recommend_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trained user's ten best trained books with scores, as one nested list."""
    prepared, model = _fitted(spark, tables_dir)
    return ranking.nest(_ranked(prepared, model))


def recommend_top_k_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same top ten, one row per user and rank."""
    prepared, model = _fitted(spark, tables_dir)
    return _ranked(prepared, model)


def recommend_isbn_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked recommendations mapped back to ISBNs and catalogue titles."""
    prepared, model = _fitted(spark, tables_dir)
    titles = read_table(spark, tables_dir, "books", "isbn", "title")
    return _ranked(prepared, model).join(titles, "isbn", "left").select(
        "user_id", "rank", "isbn", "title")


def recommend_unseen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ten best books among those the user did not rate in training."""
    prepared, model = _fitted(spark, tables_dir)
    return ranking.recommend_unseen(model, prepared.train, prepared.dictionary)


def recommend_from_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trained user's ten best unread books, judged by what people read and not by their scores.

    The user and book vectors are kept as tables next to the refresh's other work.
    """
    work = new_scratch_path(spark, "reading")
    prepared = rr.prepare(rr.read_rates(spark, tables_dir), work)
    if prepared.train.isEmpty():
        return rr.empty_ranked(spark)
    fz.fit_reading(prepared.train).save(f"{work}/model")
    return ranking.recommend_unseen(fz.FactorModel.load(spark, f"{work}/model"), prepared.train, prepared.dictionary)


def score_candidates(spark: SparkSession, tables_dir: str, candidates: int = CANDIDATES) -> DataFrame:
    """Every trained user scored against the most rated trained books.

    The candidate set is the books numbered 0..candidates-1 that occur in
    training rows: at most ``candidates`` factor rows. They are fetched once
    and written into the plan as a literal array, so each user row is scored
    against them by a projection; no join is planned.
    """
    prepared, model = _fitted(spark, tables_dir)
    wanted = prepared.dictionary.filter(F.col("idx") < candidates).select(
        F.col("idx").alias("id"), F.col("label").alias("isbn"))
    rows = model.item_factors.join(wanted, "id").select("isbn", "features").collect()
    literal = F.array(*[F.struct(F.lit(r["isbn"]).alias("isbn"),
                                 F.array(*[F.lit(float(v)) for v in r["features"]]).alias("_if"))
                        for r in sorted(rows, key=lambda r: r["isbn"])])
    users = model.user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    if not rows:
        return users.select("user_id", F.lit(None).cast("string").alias("isbn"),
                            F.lit(None).cast("float").alias("score")).limit(0)
    return (users.select("user_id", "_uf", F.explode(literal).alias("_c"))
            .select("user_id", F.col("_c.isbn").alias("isbn"),
                    fz.dot(F.col("_uf"), F.col("_c._if")).cast("float").alias("score")))


def score_requests(model: fz.FactorModel, dictionary: DataFrame, requests: DataFrame) -> DataFrame:
    """Predicted rating per request, NULL when its user or book is unknown to the model."""
    keyed = (requests.select("request_id", "user_id", canonical_isbn("isbn").alias("isbn"))
             .join(dictionary.select(F.col("label").alias("isbn"), F.col("idx").alias("item_idx")),
                   "isbn", "left"))
    return fz.score_pairs(keyed, model.user_factors, model.item_factors, keep_cold=True).select(
        "request_id", "user_id", "isbn", "prediction")


def score_requests_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score request answered with a prediction or NULL."""
    prepared, model = _fitted(spark, tables_dir)
    return score_requests(model, prepared.dictionary, read_table(spark, tables_dir, "score_requests", "request_id", "user_id", "isbn"))


def catalogue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trained books the published top-ten lists reach at all."""
    prepared, model = _fitted(spark, tables_dir)
    trained = prepared.train.select(F.countDistinct("isbn")).first()[0]
    recommended = _ranked(prepared, model).agg(F.countDistinct("isbn").alias("items_recommended"))
    return (recommended.select(F.lit(trained).cast("long").alias("items_trained"), "items_recommended")
            .withColumn("coverage", F.col("items_recommended") / F.col("items_trained")))


def ranking_metrics_at_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and NDCG at ten of the top-ten lists against test rows."""
    prepared, model = _fitted(spark, tables_dir)
    return metrics.ranking_metrics(_ranked(prepared, model), prepared.test, k=10)


def als_grid_search(spark: SparkSession, tables_dir: str, ranks=GRID_RANKS,
                    regs=GRID_REGS) -> DataFrame:
    """Held-out RMSE for every (rank, regularisation) pair; the best one flagged.

    The grid is a fixed handful of fits; each one is a distributed ALS job
    over the same labelled snapshot.
    """
    prepared = rr.prepare(rr.read_rates(spark, tables_dir))
    rows = []
    for rank in ranks:
        for reg in regs:
            model = rr.fit(prepared.train, rank=rank, reg=reg)
            row = rr.heldout_rmse(model, prepared).first()
            rows.append((rank, float(reg), int(row["n"]), row["rmse"]))
    finite = [r for r in rows if r[3] is not None]
    best = min(finite, key=lambda r: (r[3], r[0], r[1])) if finite else None
    out = [(r[0], r[1], r[2], r[3], best is not None and r[:2] == best[:2]) for r in rows]
    return spark.createDataFrame(out, "rank int, reg double, n bigint, rmse double, best boolean")


def item_mean_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting warm test ratings by their book's training mean."""
    prepared = rr.prepare(rr.read_rates(spark, tables_dir))
    return metrics.item_mean_rmse(prepared.train, prepared.test)


def global_mean_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting warm test ratings by the overall training mean."""
    prepared = rr.prepare(rr.read_rates(spark, tables_dir))
    return metrics.global_mean_rmse(prepared.train, prepared.test)


def popular_fallback(train: DataFrame, users: DataFrame, k: int = rr.TOP_K) -> DataFrame:
    """Users without training rows, each given the k most rated training books.

    The popular list holds at most k ISBNs; it is fetched once and written into
    the plan as literal columns.
    """
    counts = train.groupBy("isbn").agg(F.count(F.lit(1)).alias("_n"))
    top = [r["isbn"] for r in counts.orderBy(F.col("_n").desc(), F.col("isbn").asc()).limit(k).collect()]
    cold = users.join(train.select("user_id").distinct(), "user_id", "left_anti")
    return cold.select("user_id", *[F.lit(top[i] if i < len(top) else None).cast("string")
                                    .alias(f"recommendation{i + 1}") for i in range(k)])


def popular_fallback_cold_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback top-ten lists for registered or asking users the model cannot score."""
    prepared = rr.prepare(rr.read_rates(spark, tables_dir))
    users = (read_table(spark, tables_dir, "users", "user_id")
             .unionByName(read_table(spark, tables_dir, "score_requests", "user_id"))
             .distinct())
    return popular_fallback(prepared.train, users)


def refit_full_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate on the split, then refit on every valid rating and publish.

    The held-out RMSE of the split model is logged; the published table has
    one row per rating user.
    """
    prepared = rr.prepare(rr.read_rates(spark, tables_dir))
    split_model = rr.fit(prepared.train)
    heldout = rr.heldout_rmse(split_model, prepared).first()
    log.info("split model held-out rmse %s over %s rows", heldout["rmse"], heldout["n"])
    full_model = rr.fit(prepared.labelled)
    ranked = _ranked(prepared, full_model)
    target = new_scratch_path(spark, "full-recommendations")
    publish(ranking.to_wide(ranking.nest(ranked)), target)
    return read_published(spark, target)


def save_load_model(spark: SparkSession, tables_dir: str, path: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Save the fitted model, load it back and score held-out rows with both copies."""
    prepared, model = _fitted(spark, tables_dir)
    path = path or new_scratch_path(spark, "als-model")
    model.save(path, overwrite=overwrite)
    loaded = fz.FactorModel.load(spark, path)
    in_memory = fz.score_pairs(prepared.test, model.user_factors, model.item_factors)
    both = fz.score_pairs(in_memory, loaded.user_factors, loaded.item_factors, out="loaded_prediction")
    return both.select("user_id", "isbn", "rating", "prediction", "loaded_prediction")


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)

_WARM_TEST = """
warm AS (SELECT * FROM test WHERE user_id IN (SELECT user_id FROM train)
                             AND isbn IN (SELECT isbn FROM train))"""

ITEM_MEAN_RMSE_SQL = "WITH " + LABELLED_CTE + "," + _WARM_TEST + """,
m AS (SELECT isbn, avg(rating) AS p FROM train GROUP BY isbn)
SELECT sqrt(avg((w.rating - m.p) * (w.rating - m.p))) AS rmse, count(*) AS n
FROM warm w JOIN m ON w.isbn = m.isbn"""

GLOBAL_MEAN_RMSE_SQL = "WITH " + LABELLED_CTE + "," + _WARM_TEST + """
SELECT sqrt(avg((rating - (SELECT avg(rating) FROM train)) * (rating - (SELECT avg(rating) FROM train)))) AS rmse,
       count(*) AS n
FROM warm"""

POPULAR_FALLBACK_COLD_USERS_SQL = "WITH " + LABELLED_CTE + """,
pop AS (SELECT isbn, row_number() OVER (ORDER BY count(*) DESC, isbn) AS r FROM train GROUP BY isbn),
cold AS (SELECT DISTINCT user_id FROM (SELECT user_id FROM users UNION ALL SELECT user_id FROM score_requests)
         WHERE user_id NOT IN (SELECT user_id FROM train))
SELECT user_id,
""" + ",\n".join(f"  (SELECT isbn FROM pop WHERE r = {i}) AS recommendation{i}" for i in range(1, 11)) + """
FROM cold"""


# ---------------------------------------------------------------- fixed-start alternating least squares

def _fixed_start(prepared: rr.Prepared, rank: int = 10) -> DataFrame:
    from shelfwise.operators.alternating import fixed_start_features

    return prepared.dictionary.select(F.col("idx").alias("id"),
                                      fixed_start_features(F.col("idx"), rank).alias("features"))


def fold_in_user_factors(spark: SparkSession, tables_dir: str, rank: int = 10,
                         reg: float = 0.01) -> DataFrame:
    """Closed-form user factors against fixed, deterministic book factors."""
    from shelfwise.operators.alternating import half_step

    scratch = new_scratch_path(spark, "fold-in")
    prepared = rr.prepare(rr.read_rates(spark, tables_dir), scratch)
    users = half_step(prepared.train, _fixed_start(prepared, rank), "user_id", "item_idx", rank, reg)
    return users.select(F.col("id").alias("user_id"), "features")


def als_fixed_start(spark: SparkSession, tables_dir: str, rank: int = 10, reg: float = 0.01,
                    iterations: int = 10) -> DataFrame:
    """Ten alternating sweeps from fixed book factors: reproducible factor tables."""
    from shelfwise.operators.alternating import sweeps

    prepared = rr.prepare(rr.read_rates(spark, tables_dir))
    users, items = sweeps(prepared.train, _fixed_start(prepared, rank), rank, reg, iterations)
    labels = prepared.dictionary.select(F.col("idx").alias("id"), "label")
    return (users.select(F.lit("user").alias("side"), F.col("id").cast("string").alias("id"), "features")
            .unionByName(items.join(labels, "id").select(
                F.lit("item").alias("side"), F.col("label").alias("id"), "features")))
