"""Toxicity scores from two bigram models with Kneser-Ney counts, one per class.

A text's score compares how likely the toxic and the ordinary model find it,
per word. All counts are numbers of different contexts, not of occurrences, so
a passage that many documents copy counts once. A word pair falls back on its
second word, a word on all words that begin alike, which covers inflected
forms, and these on no difference: the less the counts speak against the
fallback, the more of it is used. Common words that the classes use about
equally often count as equal, so that they do not add up over a long text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.documents import annotate, letter_words
from clickpulse.sources.tables import read_table

# Labelled rows of each class that the models learn from, at most.
SAMPLE_PER_CLASS = 2000
STEM_BYTES = 5
# Before counting, the odds are exp(10) to one that a term is like its fallback.
PRIOR_LOG_ODDS = 10
# The classes use a term about equally often up to this log ratio.
LEAST_RATIO = 1
# Ratios too small to change a score are not stored.
NO_RATIO = 0.01
_FOLDS = 3


class Vocabulary(dict):
    """Numbers for words and for word beginnings, from 1; 0 is the start of a text."""

    def learn(self, words: list[bytes]) -> np.ndarray:
        """One row per word: the word's number, and that of its beginning."""
        return np.array([(self.setdefault(word, len(self) + 1),
                          self.setdefault(b" " + word[:STEM_BYTES], len(self) + 1)) for word in words],
                        np.int64).reshape(-1, 2)


def _log_ratio(toxic: np.ndarray, ordinary: np.ndarray, totals: tuple, fallback: np.ndarray | float = 0.0) -> np.ndarray:
    """Log ratio of the toxic and the ordinary share; ``fallback`` as far as the counts don't speak against it."""
    odds = (totals[0] + 1) / (totals[1] + 1)
    share, count = odds / (1 + odds), np.maximum(toxic + ordinary, 1)
    own = np.log((toxic + share) / (ordinary + 1 - share) / odds)
    expected = 1 / (1 + np.exp(-fallback) / odds)
    gain = (toxic * np.log(np.maximum(toxic, 1) / (count * expected))
            + ordinary * np.log(np.maximum(ordinary, 1) / (count * (1 - expected))) - np.log(count) / 2)
    differs = 1 / (1 + np.exp(np.clip(PRIOR_LOG_ODDS - gain, -30, 30)))
    return differs * np.where(np.abs(own) > LEAST_RATIO, own, 0.0) + (1 - differs) * fallback


class ClassModels:
    """Log ratio of the toxic and the ordinary model for words, word beginnings and word pairs.

    ``words`` and ``pairs`` have those whose ratio isn't that of their fallback, ``stems`` those with a ratio.
    """

    def __init__(self, toxic: Sequence[np.ndarray], ordinary: Sequence[np.ndarray], vocabulary: Vocabulary):
        self.size = size = len(vocabulary) + 1
        pairs, singles = zip(*(self._contexts(texts) for texts in (toxic, ordinary)))
        terms = [b" ", *vocabulary]
        stem_of = np.array([0 if term[:1] == b" " else vocabulary[b" " + term[:STEM_BYTES]] for term in terms])
        totals = tuple(single.sum() for single in singles)
        stems = np.where(stem_of == 0, _log_ratio(*singles, totals), 0.0)
        words = _log_ratio(*singles, totals, stems[stem_of])
        self.stems = {terms[at][1:]: float(stems[at]) for at in np.flatnonzero(np.abs(stems) > NO_RATIO) if at}
        apart = (stem_of > 0) & (np.abs(words - stems[stem_of]) > NO_RATIO)
        self.words = {terms[at]: float(words[at]) for at in np.flatnonzero(apart)}
        keys = np.unique(np.concatenate([key for key, _ in pairs]))
        counts = np.zeros((2, len(keys)))
        for row, (own, n) in zip(counts, pairs):
            row[np.searchsorted(keys, own)] = n
        first, second = np.divmod(keys, size)
        totals = tuple(np.bincount(first, row, size)[first] for row in counts)
        ratio = _log_ratio(*counts, totals, words[second])
        telling = (np.abs(ratio - words[second]) > NO_RATIO) & (first > 0) & (second > 0)
        self.pairs = {(terms[first[at]], terms[second[at]]): float(ratio[at]) for at in np.flatnonzero(telling)}

    def _contexts(self, texts: Sequence[np.ndarray]) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Word pairs with the number of different words before them; for words and beginnings, the same."""
        runs = [np.concatenate([[[0, 0], [0, 0]], ids]) for ids in texts] or [np.zeros((2, 2), np.int64)]
        before, middle, word, stem = (np.concatenate(column) for column in zip(*(
            (run[:-2, 0], run[1:-1, 0], run[2:, 0], run[2:, 1]) for run in runs)))
        keys, first = np.unique(middle * self.size + word, return_inverse=True)
        triples = np.unique(first * self.size + before)
        stems = np.unique(middle * self.size + stem)
        single = np.bincount(np.concatenate([keys, stems]) % self.size, minlength=self.size)
        return (keys, np.bincount(triples // self.size, minlength=len(keys))), single.astype(float)

    def ratio(self, words: list[bytes]) -> float:
        """Mean log ratio over a text's words; zero for none."""
        total, before = 0.0, b""
        for word in words:
            value = self.pairs.get((before, word))
            if value is None:
                value = self.words.get(word)
            total += self.stems.get(word[:STEM_BYTES], 0.0) if value is None else value
            before = word
        return total / max(len(words), 1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Intercept and slope of a one-feature logistic regression, by Newton's method with a slight ridge."""
    rows, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(bend, rows.T @ (weight * (y - p)) - 1e-3 * beta)
    return beta


class ToxicityModel:
    """Class models with a scale that turns their ratio into a probability."""

    def __init__(self, texts: Sequence[str | None], toxic: Sequence[int], weights: Sequence[float]):
        vocabulary, y = Vocabulary(), np.array(toxic, bool)
        words = [vocabulary.learn(letter_words(text)) for text in texts]
        folds = np.arange(len(y)) % _FOLDS
        unseen = np.zeros(len(y))
        for fold in range(_FOLDS):  # ratios of texts that the models have not seen
            models = self._fit(words, y, folds != fold, vocabulary)
            for at in np.flatnonzero(folds == fold):
                unseen[at] = self._scaled(models.ratio(letter_words(texts[at])))
        self.beta = _logistic(unseen, y.astype(float), np.array(weights, float))
        self.models = self._fit(words, y, np.ones(len(y), bool), vocabulary)

    @staticmethod
    def _scaled(ratio: float) -> float:
        """Spreads small ratios: one telling word in a long text and many in a short one are both signs."""
        return float(np.arcsinh(1000 * ratio))

    @staticmethod
    def _fit(words: list[np.ndarray], y: np.ndarray, chosen: np.ndarray, vocabulary: Vocabulary) -> ClassModels:
        return ClassModels(*([words[at] for at in np.flatnonzero(chosen & (y == kind))] for kind in (True, False)),
                           vocabulary)

    def score(self, text: str | None) -> float:
        logit = self.beta[0] + self.beta[1] * self._scaled(self.models.ratio(letter_words(text)))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel | None:
    """Learn from the texts of labelled documents, at most ``sample_per_class`` of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with another or no
    label are left out). The sample is drawn from the labels, the same in every
    run, so only its own texts are fetched. Rows of a class count by how many
    it stands for, so the scores follow the shares in all labels. None if a
    class has no texts.
    """
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates(["doc_id"])
    totals = {row.toxic: row["count"] for row in marks.groupBy("toxic").count().collect()}
    drawn = [marks.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class)
             for kind in (1, 0)]
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(drawn[0].union(drawn[1])), "doc_id").orderBy(F.xxhash64("doc_id"), "text").collect()
    taken = Counter(row.toxic for row in rows)
    if len(taken) < 2:
        return None
    return ToxicityModel([row.text for row in rows], [row.toxic for row in rows],
                         [totals[row.toxic] / taken[row.toxic] for row in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: list[str] | None = None) -> DataFrame:
    """``doc`` and ``score``, the probability that the text is toxic.

    Texts without words, null included, get the score of a text that favours
    neither class. Without a model every score is zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        return ((shared.value.score(text) if shared.value else 0.0,) for text in texts)

    return annotate(docs, compute, "score double", keep=keep)


def held_out(id_column: str = "doc_id"):
    """A fixed fifth of all ids, which the models never learn from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    return fit_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")), keep=["doc_id"])
    return scored.select("doc.doc_id", F.coalesce(held_out("doc.doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
