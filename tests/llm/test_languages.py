"""Language identification by its accuracy on documents that it hasn't learned from."""

from zlib import crc32

import numpy as np

from shelfwise.llm.languages import bind, document_languages, identify_languages, language_profiles, letter_vectors
from tests.llm.documents import frame


def test_bound_vectors_shift_and_multiply():
    a, b, c = letter_vectors(np.array([97, 98, 99])).astype(int)
    triple = np.array([97 << 42 | 98 << 21 | 99])
    assert (bind(triple)[0] == a * np.roll(b, 1) * np.roll(c, 2)).all()
    assert abs((a * b).mean()) < 0.15 and not (bind(np.array([99 << 42 | 98 << 21 | 97])) == bind(triple)).all()


def test_held_out_accuracy(spark, tables_root):
    rows = document_languages(spark, f"{tables_root}/sf0.01").collect()
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet").select("doc_id", "lang").collect()}
    assert len(rows) == len(known)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r.lang_pred == known[r.doc_id] for r in rows if r.held_out]
    assert len(held) > 150 and np.mean(held) >= 0.97


def test_texts_without_letters_and_unlabelled_rows(spark):
    df = frame(spark, [None, "", "12 -- 3", "ab", "漢字かな" * 3, "the cat sat on the mat"], [1, 1, 2, None, 4, 5])
    pred = [r.lang_pred for r in identify_languages(df, *language_profiles(df)).collect()]
    assert sorted(pred) == ["en", "en", "en", "und", "und", "und"]
    unlabelled = df.selectExpr("doc_id", "text", "cast(null as string) as lang", "source")
    assert {(r.lang_pred, r.score) for r in identify_languages(df, *language_profiles(unlabelled)).collect()} == {("und", 0.0)}
    assert identify_languages(frame(spark, []), *language_profiles(frame(spark, []))).count() == 0


def test_a_single_letter_has_a_language(spark):
    df = frame(spark, ["a cat sat on a mat", "a", "a\n"])
    assert {r.lang_pred for r in identify_languages(df, *language_profiles(df)).collect()} == {"en"}
