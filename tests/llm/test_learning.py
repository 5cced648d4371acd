"""Language and quality models on empty tables, long words and all segmentations (made-up texts)."""

import math

import numpy as np
import pytest

from tillbook.llm import language_id, queries, quality
from tillbook.llm.language_id import LanguageModel, load_pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def all_segmentations(word, chances, pieces):
    """The chance of a word, by trying every way to cut it."""
    known = {text: k + 2 for k, text in enumerate(pieces.texts)}
    total = {0: 1.0}
    for end in range(1, len(word) + 1):
        total[end] = sum(total[start] * chances[known.get(word[start:end], 1 if end - start == 1 else 0)] for start in range(end))
    return total[len(word)]


def test_chances_sum_all_segmentations_of_whole_words():
    pieces = load_pieces()
    chances = np.random.default_rng(1).uniform(1e-6, 1e-2, (pieces.size, 2))
    chances[0] = 0
    model = LanguageModel(["a", "b"], chances)
    long_piece = max((x for x in pieces.texts if not x.startswith("▁")), key=len)
    words = ["i", "internationalization", long_piece, "x" + long_piece + "s", "ж" * 30]
    assert len(long_piece) > 8
    model.predict(words)
    for word in words:
        expected = [math.log(all_segmentations("▁" + word, chances[:, k], pieces)) for k in (0, 1)]
        assert np.allclose(model.logs[model.known[word]], expected)
    names, scores = model.predict(["a" * 50_000])
    assert names[0] in "ab" and 0 < scores[0] <= 1


@pytest.fixture
def empty_tables(spark, scratch):
    spark.createDataFrame([(1, "a text", None, "s", 6), (2, None, "en", "s", 0)], DOCS).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_models_without_anything_to_learn(spark, empty_tables):
    assert {tuple(r)[2:] for r in queries.document_languages(spark, empty_tables).collect()} == {("und", 0.0)}
    assert {tuple(r)[2:] for r in queries.document_quality(spark, empty_tables).collect()} == {(0.5, 1)}
    docs = spark.createDataFrame([], DOCS)
    assert language_id.identify_languages(docs, language_id.train(docs)).count() == 0
    assert quality.score_quality(docs, quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
