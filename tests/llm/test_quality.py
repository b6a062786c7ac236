"""Quality scores on documents that the classifier hasn't learned from, and the exchange of labels."""

import numpy as np
import pyarrow as pa

from shelfwise.llm.quality import CONTENT_BITS, co_train, content_features, document_quality, fit_quality, log_odds, page_figures, score_quality
from shelfwise.llm.words import text_blocks
from tests.llm.documents import frame


def test_held_out_accuracy(spark, tables_root):
    rows = document_quality(spark, f"{tables_root}/sf0.01")
    known = spark.read.parquet(f"{tables_root}/sf0.01/labels.parquet")
    held = rows.join(known, "doc_id").where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2").collect()
    good, kept = np.array([r.quality == 1 for r in held]), np.array([r.kept for r in held])
    assert len(held) > 60 and kept[good].mean() >= 0.95 and kept[~good].mean() <= 0.1
    assert rows.count() == 1000 and all(0 <= r.score <= 1 and r.kept == (r.score >= 0.5) for r in held)


def test_a_view_learns_from_the_other():
    # Made-up points: the labelled ones tell the second view nothing, as they don't vary there.
    rng = np.random.default_rng(0)
    truth = rng.random(600) < 0.5
    signal = np.where(truth, 1.0, -1.0)[:, None].astype(np.float32)
    first, second = signal + rng.normal(0, 0.3, (600, 1)).astype(np.float32), signal + rng.normal(0, 0.3, (600, 1)).astype(np.float32)
    labelled = [first[:20], np.zeros((20, 1), dtype=np.float32)]
    free = [first[20:], second[20:]]

    def surest(weights, share):
        orders = [np.argsort(log_odds(features, own)) for features, own in zip(free, weights)]
        chosen = [np.append(order[:100], order[-100:]) for order in orders]
        return [([features[rows] for features in free], np.repeat([0.0, 1.0], 100)) for rows in chosen]

    before, after = (co_train(labelled, truth[:20].astype(float), surest, rounds)[1] for rounds in (0, 5))
    right = lambda weights: ((log_odds(second, weights) > 0) == truth).mean()
    assert right(before) < 0.7 and right(after) > 0.95


def test_features_of_a_text():
    block = next(text_blocks(pa.array(["AB 1!\nab ab", "", None, "x"])))
    figures = page_figures(block)
    assert figures[0].tolist() == [11, 4, 2, 2, 2 / 11, 1 / 11, 1 / 11, 3 / 11, 3 / 4]
    assert figures.shape == (4, 9) and not figures[1, [0, 1]].any()
    content = content_features(block)
    assert content.shape == (4, 1 << CONTENT_BITS) and np.allclose(np.linalg.norm(content, axis=1), [1, 0, 0, 0], atol=1e-6)


def test_without_labels_and_empty(spark):
    documents = frame(spark, ["a b", None, "", "c" * 3000], sources=[None, "s", "s", "t"])
    labels = spark.createDataFrame([(9, None), (None, 1)], "doc_id long, quality int")
    rows = score_quality(documents, fit_quality(documents, labels)).collect()
    assert [(r.score, r.kept) for r in rows] == [(0.5, True)] * 4
    none = frame(spark, [])
    assert score_quality(none, fit_quality(none, labels)).count() == 0


def test_every_unlabelled_document_can_be_passed_on(spark):
    """Texts of the only two kinds that no labelled document has reach the model, wherever they are."""
    good, bad = "a calm and plain line of text about rivers " * 5, "$$$ WIN!!! 777 $$$ "
    texts = [good if k % 2 else bad for k in range(60)] + [f"{good} {k}" for k in range(400)] + [bad * 30] * 40
    sources = ["known"] * 460 + ["rare"] * 40
    documents = frame(spark, texts, sources=sources)
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, quality int")
    learned = fit_quality(documents, labels)
    without = fit_quality(documents.where("source = 'known' "), labels)
    scores = [{r.doc_id: r.metadata_score for r in score_quality(documents.where("source = 'rare'"), model).collect()} for model in (learned, without)]
    assert np.mean(list(scores[0].values())) < np.mean(list(scores[1].values()))
