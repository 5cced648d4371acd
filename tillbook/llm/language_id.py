"""Language identification by unigrams over all segmentations of a word.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to build it from pieces, found by the
forward algorithm; a text's is the product over its words.  Training counts each piece by
its expected number over all segmentations (expectation maximisation), so no
segmentation is ever chosen.

Words are runs of letters in lower case.  All new words of a batch go through the
algorithm together, as arrays.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.sampling import sample_per_label
from tillbook.llm.words import SequenceHasher

WORD = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
# Longer runs of letters teach nothing about a language's pieces; they are scored like all others.
LONGEST_TAUGHT = 24
KNOWN_WORDS = 300_000
# Positions of words that go through the algorithm together.
TOGETHER = 1 << 16
UNSEEN = 1e-9


class Pieces:
    """The letter pieces of the vocabulary, found in many words at once by hash.

    Piece 0 stands for no piece and piece 1 for any letter that the vocabulary lacks.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts = (model.id_to_piece(i) for i in range(model.get_piece_size()))
        self.texts = sorted({x for x in texts if x == x.lower() and (x == WORD_START or WORD.fullmatch(x.removeprefix(WORD_START)))})
        self.longest = max(map(len, self.texts))
        self.size = len(self.texts) + 2
        hasher = SequenceHasher("".join(self.texts))
        lengths = np.array([len(x) for x in self.texts])
        hashes = hasher.hashes(np.cumsum(lengths) - lengths, lengths)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], (order + 2).astype(np.int32)
        self.slots = np.searchsorted(self.hashes >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each hash, 0 where there is none."""
        slot = (hashes >> np.uint64(44)).astype(np.int64)
        at, end = self.slots[slot], self.slots[slot + 1]
        found = np.zeros(len(hashes), dtype=np.int32)
        open_rows = np.flatnonzero(at < end)
        while len(open_rows):
            here = at[open_rows]
            same = self.hashes[here] == hashes[open_rows]
            found[open_rows[same]] = self.ids[here[same]]
            at[open_rows] += 1
            open_rows = open_rows[~same & (here + 1 < end[open_rows])]
        return found

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces (word, start, length - 1) of the words, each with a word-start mark, and the words' lengths."""
        marked = [WORD_START + w for w in words]
        lengths = np.array([len(w) for w in marked])
        starts = np.cumsum(lengths) - lengths
        hasher = SequenceHasher("".join(marked))
        sizes = min(self.longest, int(lengths.max()))
        grid = np.zeros((len(words), lengths.max(), sizes), dtype=np.int32)
        word = np.repeat(np.arange(len(words)), lengths)
        offset = np.arange(lengths.sum()) - starts[word]
        for size in range(1, sizes + 1):
            fits = np.flatnonzero(offset + size <= lengths[word])
            ids = self.find(hasher.hashes(fits, np.full(len(fits), size)))
            if size == 1:
                ids[ids == 0] = 1
            grid[word[fits], offset[fits], size - 1] = ids
        return grid, lengths


@cache
def load_pieces(folder: str | None = None) -> Pieces:
    return Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def forward(grid: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """(word, position, language): the chance of all segmentations of each beginning of a word."""
    words, longest, sizes = grid.shape
    sums = np.zeros((words, longest + 1, chances.shape[1]))
    sums[:, 0] = 1
    for at in range(longest):
        for size in range(1, min(sizes, longest - at) + 1):
            sums[:, at + size] += sums[:, at] * chances[grid[:, at, size - 1]]
    return sums


def log_chances(grid: np.ndarray, lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """(word, language): the logarithm of the chance of all segmentations of each word, whatever its length.

    Only the sums that pieces still reach are held, and they are scaled as they shrink.
    """
    words, longest, sizes = grid.shape
    sums = np.zeros((sizes + 1, words, chances.shape[1]))
    sums[0] = 1
    scale = np.zeros(sums.shape[1:])
    found = np.zeros(sums.shape[1:])
    for at in range(longest):
        here = sums[at % (sizes + 1)].copy()
        sums[at % (sizes + 1)] = 0
        for size in range(1, min(sizes, longest - at) + 1):
            ids = grid[:, at, size - 1]
            if size == 1 or ids.any():
                sums[(at + size) % (sizes + 1)] += here * chances[ids]
        ended = lengths == at + 1
        if ended.any():
            found[ended] = np.log(sums[(at + 1) % (sizes + 1)][ended]) + scale[ended]
        if at % 16 == 15:
            most = sums.max(axis=0)
            most[most == 0] = 1
            sums /= most
            scale += np.log(most)
    return found


def in_parts(words: list[str]) -> Iterator[np.ndarray]:
    """Places of the words, sorted by length and dealt to parts of a bounded number of positions."""
    order = np.array(sorted(range(len(words)), key=lambda k: len(words[k])), dtype=np.int64)
    at = 0
    while at < len(order):
        count = max(1, min(4096, TOGETHER // (len(words[order[at]]) + 1)))
        while count > 1 and count * (len(words[order[min(at + count, len(order)) - 1]]) + 1) > 2 * TOGETHER:
            count //= 2
        yield order[at:at + count]
        at += count


def _expected_counts(grid: np.ndarray, lengths: np.ndarray, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """(piece, language): expected uses of each piece in words that occur ``weights`` times."""
    words, longest, sizes = grid.shape
    ahead = forward(grid, chances)
    behind = np.zeros_like(ahead)
    behind[np.arange(words), lengths] = 1
    for at in range(longest - 1, -1, -1):
        for size in range(1, min(sizes, longest - at) + 1):
            behind[:, at] += chances[grid[:, at, size - 1]] * behind[:, at + size]
    scale = weights / behind[:, 0]
    counts = np.zeros_like(chances)
    for at in range(longest):
        for size in range(1, min(sizes, longest - at) + 1):
            ids = grid[:, at, size - 1]
            uses = ahead[:, at] * chances[ids] * behind[:, at + size] * scale
            for language in range(chances.shape[1]):
                counts[:, language] += np.bincount(ids, uses[:, language], len(chances))
    return counts


def letter_runs(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@dataclass
class LanguageModel:
    """Piece chances for each of ``languages``; ``scores`` keeps the words it has met."""

    languages: list[str]
    chances: np.ndarray
    folder: str | None = None

    def __post_init__(self) -> None:
        self.known: dict[str, int] = {}
        self.logs = np.zeros((0, len(self.languages)))

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "chances": self.chances, "folder": self.folder, "known": {},
                "logs": np.zeros((0, len(self.languages)))}

    def _learn(self, words: list[str]) -> None:
        logs = np.zeros((len(words), len(self.languages)))
        for places in in_parts(words):
            grid, lengths = load_pieces(self.folder).lattice([words[k] for k in places])
            logs[places] = log_chances(grid, lengths, self.chances)
        self.logs = np.concatenate([self.logs, logs])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its posterior for each text; ``und`` and 0 for a text without letters, or if no language was learned."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        if len(self.known) > KNOWN_WORDS:
            self.known, self.logs = {}, self.logs[:0]
        runs = [letter_runs(text) for text in texts]
        before = len(self.known)
        for words in runs:
            for word in words:
                if word not in self.known:
                    self.known[word] = len(self.known)
        if len(self.known) > before:
            self._learn(list(self.known)[before:])
        names, scores = [], np.zeros(len(texts))
        for k, words in enumerate(runs):
            if not words:
                names.append("und")
                continue
            total = self.logs[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            names.append(self.languages[best])
            scores[k] = 1 / np.exp(total - total[best]).sum()
        return names, scores


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", *,
          docs_per_language: int = 3000, rounds: int = 2, folder: str | None = None) -> LanguageModel:
    """Fit piece chances on a sample of at most about ``docs_per_language`` texts of each language.

    Rows without text or language are left out; without any other row, no language is learned and every text gets
    ``und``.  Expected counts are made and summed by Spark; the driver gets one number for each piece and language.
    """
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sample = sample_per_label(usable.select(id_col, text_col, lang_col), lang_col, id_col, docs_per_language)
    runs = sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInArrow(_count_words, "lang string, word string, n long")
    counts = runs.groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    languages = [row[0] for row in counts.select("lang").distinct().orderBy("lang").collect()]
    chances = np.full((load_pieces(folder).size, len(languages)), 1e-4)
    chances[0] = 0
    for _ in range(rounds if languages else 0):
        rows = counts.mapInArrow(_sum_pieces(languages, chances, folder), "piece int, language int, uses double")
        uses = np.full(chances.shape, 0.01)
        for piece, language, n in rows.groupBy("piece", "language").agg(F.sum("uses")).collect():
            uses[piece, language] += n
        uses[0] = 0
        chances = np.maximum(uses / uses.sum(axis=0), UNSEEN)
        chances[0] = 0
    return LanguageModel(languages, chances, folder)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, str], int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for word in letter_runs(text.as_py()):
                if len(word) <= LONGEST_TAUGHT:
                    counts[lang, word] = counts.get((lang, word), 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
                                          pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])


def _sum_pieces(languages: list[str], chances: np.ndarray, folder: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(chances)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                grid, lengths = load_pieces(folder).lattice(part.column(1).to_pylist())
                weights = np.zeros((part.num_rows, len(languages)))
                weights[np.arange(part.num_rows), [languages.index(x) for x in part.column(0).to_pylist()]] = part.column(2)
                total += _expected_counts(grid, lengths, chances, weights)
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(language, pa.int32()), pa.array(total[piece, language])],
                                         names=["piece", "language", "uses"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior of that language.

    A text that is null or has no letter gets ``und`` and 0, as does every text if the model
    learned no language.  Only the text is used.
    Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), 256):
            some, values = shared.value.predict(texts.slice(at, 256).to_pylist())
            names += some
            scores.append(values)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                                          names=["lang_pred", "score"])

    found = docs.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
