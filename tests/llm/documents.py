"""Small invented documents for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(count)]


def frame(spark, texts: list, ids: list | None = None, sources: list | None = None):
    """A documents table; texts may be None."""
    ids = ids or list(range(len(texts)))
    sources = sources or [f"src{i % 3}" for i in range(len(texts))]
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)
