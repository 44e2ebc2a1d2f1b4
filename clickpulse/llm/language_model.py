"""Document probabilities from a subword lattice.

The pieces come from an existing vocabulary. A word's probability is the sum
over all ways to put it together from pieces, found by a forward recursion over
its bytes; a text's is the product over its words and its end. The pieces' own
probabilities start from their order in the vocabulary and are fitted to the
counts of all training words, where every segmentation counts by its probability.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.llm.documents import staged
from clickpulse.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
START = b" "  # begins a word's first piece
END = b""  # the end of a text, counted as a word
# Every task holds the counts of at most so many words, the most frequent ones; all others are looked up by a join.
SHARED_WORDS = 100_000
HEAD = np.uint64(45)
# Bytes of words, padding included, that the recursion handles at a time; a longer word is handled by itself.
CELLS = 200_000
_BASE = 0x9E3779B97F4A7C15


def read_pieces(folder: str | None = None) -> list[bytes]:
    """The vocabulary's pieces in its order, A-Z lower-cased, with all single bytes after them.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = [model.id_to_piece(at).encode().replace("▁".encode(), START).lower()
              for at in range(model.get_piece_size())
              if not (model.is_control(at) or model.is_unknown(at) or model.is_byte(at))]
    return [piece for piece in dict.fromkeys([*pieces, *(bytes([code]) for code in range(256))])
            if START not in piece[1:]]


class Lattice:
    """Log10 probabilities of words from those of pieces, for many words at a time.

    Beginnings of pieces are found by their hashes: that of any part of a word
    is the difference of two rolling sums. From each position of a word, the
    search goes on only as long as some piece begins like that.
    """

    def __init__(self, pieces: dict[bytes, float]):
        self.names = np.array(list(pieces), object)
        self.logs = np.log(list(pieces.values()))
        begun = {name[:size]: -1 for name in pieces for size in range(1, len(name))} | {
            name: at for at, name in enumerate(pieces)}
        sizes = np.array([len(part) for part in begun])
        self.powers = [np.uint64(pow(_BASE, size, 1 << 64)) for size in range(int(sizes.max()) + 1)]
        keys = self._sums(list(begun))[sizes, np.arange(len(begun))]
        order = np.argsort(keys)
        # Which piece a beginning is, or -1 if it is none by itself.
        self.keys, self.piece_of = keys[order], np.array(list(begun.values()), np.int32)[order]
        # By the first bits of a hash: where the beginnings with these bits are, or -1; they are few and adjoin.
        heads, begins, counts = np.unique(self.keys >> HEAD, return_index=True, return_counts=True)
        self.begins = np.full(1 << (64 - int(HEAD)), -1, np.int32)
        self.begins[heads] = begins
        self.steps = int(counts.max()) - 1

    def _sums(self, words: list[bytes]) -> np.ndarray:
        """Per position and word, the rolling sum of the bytes before it."""
        codes = np.array(words, f"S{max(map(len, words))}")
        codes = codes.view(np.uint8).reshape(len(words), -1).T.astype(np.uint64) + np.uint64(1)
        sums = np.zeros((len(codes) + 1, len(words)), np.uint64)
        for at, code in enumerate(codes):
            sums[at + 1] = (sums[at] + code) * self.powers[1]
        return sums

    def _pieces(self, words: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the words: where each starts and ends (position times the number of words, plus the word), and which it is."""
        count, sums = len(words), self._sums(words).ravel()
        last = lengths * count + np.arange(count)  # the ends of the words
        start = np.flatnonzero(np.arange(int(lengths.max()))[:, None] < lengths)
        limit, found = last[start % count], []
        for size in range(1, len(self.powers)):
            end = start + size * count
            inside = end <= limit
            if not inside.all():
                start, end, limit = start[inside], end[inside], limit[inside]
            keys = sums[end] - sums[start] * self.powers[size]
            place = self.begins[keys >> HEAD]
            for _ in range(self.steps):
                place = np.minimum(place + (self.keys[place] < keys), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[place] == keys)
            start, end, limit, piece = start[known], end[known], limit[known], self.piece_of[place[known]]
            whole = np.flatnonzero(piece >= 0)
            found.append((start[whole], end[whole], piece[whole]))
            if not len(start):
                break
        return tuple(map(np.concatenate, zip(*found)))

    @staticmethod
    def _reached(begin: np.ndarray, shape: tuple[int, int], start: np.ndarray, end: np.ndarray, logs: np.ndarray,
                 step: int = 1) -> np.ndarray:
        """The log of the summed probabilities of all ways that lead to each place from those in ``begin``.

        With a ``step`` of -1, ways lead towards the beginnings of words.
        """
        reached, (positions, count) = np.full(shape[0] * shape[1], -np.inf), shape
        reached[begin] = 0.0
        at, word = np.divmod(end, count)
        order = np.argsort(at.astype(np.min_scalar_type(positions)), kind="stable")
        start, word, logs = start[order], word[order], logs[order]
        bounds = np.append(0, np.cumsum(np.bincount(at, minlength=positions))).tolist()
        for position in range(positions)[::step]:
            low, high = bounds[position:position + 2]
            if low == high:
                continue
            ways, words = reached[start[low:high]] + logs[low:high], word[low:high]
            most = np.full(count, -np.inf)
            np.maximum.at(most, words, ways)
            most[np.isinf(most)] = 0.0
            total = np.bincount(words, np.exp(ways - most[words]), count)
            held = np.flatnonzero(total)
            reached[position * count + held] = most[held] + np.log(total[held])
        return reached

    def _chunks(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
        """Words of similar lengths, the start of a word included: their places, lengths and bytes."""
        lengths = np.array([len(word) + 1 for word in words], np.int64)
        order, low = np.argsort(-lengths, kind="stable"), 0
        while low < len(order):
            at = order[low:low + max(1, CELLS // int(lengths[order[low]]))]
            yield at, lengths[at], [START + words[place] for place in at.tolist()]
            low += len(at)

    def log10(self, words: list[bytes]) -> np.ndarray:
        total = np.zeros(len(words))
        for at, lengths, chunk in self._chunks(words):
            start, end, piece = self._pieces(chunk, lengths)
            columns, shape = np.arange(len(at)), (int(lengths.max()) + 1, len(at))
            total[at] = self._reached(columns, shape, start, end, self.logs[piece])[lengths * len(at) + columns]
        return total / np.log(10)

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each of ``names`` is used in words that occur so many times, over all segmentations."""
        total = np.zeros(len(self.names))
        for at, lengths, chunk in self._chunks(words):
            start, end, piece = self._pieces(chunk, lengths)
            logs, columns, shape = self.logs[piece], np.arange(len(at)), (int(lengths.max()) + 1, len(at))
            last = lengths * len(at) + columns
            reached = self._reached(columns, shape, start, end, logs)
            # The same recursion from the end: what is left of a word after each position.
            onward = self._reached(last, shape, end, start, logs, -1)
            word = start % len(at)
            share = np.exp(reached[start] + logs + onward[end] - reached[last][word]) * counts[at][word]
            total += np.bincount(piece, share, len(total))
        return total


def _words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``n``. The end of each text counts as the empty word."""

    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0).to_pylist():
                found.update(_words(text))
                found[END] += 1
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                             names=["word", "n"])

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word binary, n bigint")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(counts: DataFrame, pieces: list[bytes], rounds: int = 3) -> dict[bytes, float]:
    """Probabilities of the pieces and of a text's end, from all training words; they sum to one.

    Each round of expectation maximisation counts how often the last one's
    probabilities use every piece. A piece that no word needs keeps a small count.
    """
    words = counts.where(F.length("word") > 0).select("word", "n")
    ends = float((counts.where(F.length("word") == 0).select("n").first() or [0])[0])
    found = {piece: 1 / rank for rank, piece in enumerate(pieces, 10)}
    for _ in range(rounds):
        total = sum(found.values())
        found = _expected_uses(words, {piece: found[piece] / total for piece in pieces})
    found[END] = ends + 0.1
    total = sum(found.values())
    return {piece: use / total for piece, use in found.items()}


def _expected_uses(words: DataFrame, chances: dict[bytes, float]) -> dict[bytes, float]:
    shared = words.sparkSession.sparkContext.broadcast(chances)

    def expect(batches):
        model = Lattice(shared.value)
        total = np.zeros(len(model.names))
        for batch in batches:
            total += model.expected(batch.column(0).to_pylist(), batch.column(1).to_numpy())
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(model.names[at].tolist(), pa.binary()), pa.array(total[at])],
                                         names=["piece", "used"])

    used = words.mapInArrow(expect, "piece binary, used double").groupBy("piece").agg(F.sum("used").alias("used"))
    found = {bytes(row.piece): row.used for row in used.collect()}
    return {piece: found.get(piece, 0.0) + 0.1 for piece in chances}


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words, at most so many: all from a certain count on, which a short histogram gives."""
    steps = counts.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("words"))
    total, least = 0, None
    for row in sorted(steps.collect(), reverse=True):
        total += row.words
        if total > most:
            break
        least = row.least
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)


def score_documents(docs: DataFrame, counts: DataFrame, pieces: dict[bytes, float], id_column: str = "doc_id") -> DataFrame:
    """``doc`` (its id), ``n_tokens``, ``n_known``, ``base_sum`` and ``score`` for every text.

    ``score`` is the log10 probability, over all segmentations of every word.
    ``base_sum`` adds up log10(count + 1) over the words, and ``n_known`` counts
    those seen in training; both include the text's end. A null text is an
    empty one, which has only its end.
    """
    top = frequent_words(counts, SHARED_WORDS).collect()
    words = [bytes(row.word) for row in top]
    end = float(np.log10(pieces[END]))
    lattice_pieces = {piece: chance for piece, chance in pieces.items() if piece}
    chances = Lattice(lattice_pieces).log10(words) if words else np.zeros(0)
    chances[[not word for word in words]] = end
    # The last entries stand for all other words.
    chances, plain = np.append(chances, 0.0), np.log10(np.array([*(row.n for row in top), 0], float) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(
        (lattice_pieces, {word: at for at, word in enumerate(words)}, chances, plain))
    rows = docs.select(F.struct(F.col(id_column)).alias("doc"), F.col("text").cast("string").alias("text"))

    def score(batches):
        lattice_pieces, places_of, chances, plain = shared.value
        lattice, row = Lattice(lattice_pieces), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for low in range(0, len(texts), 256):
                split = [[*_words(text), END] for text in texts[low:low + 256]]
                count, sizes, words = len(split), list(map(len, split)), list(chain.from_iterable(split))
                text = np.repeat(np.arange(count), sizes)
                place = np.fromiter(map(places_of.get, words, repeat(-1)), np.int64, len(words))
                # Words that are not shared are scored and hashed once for all these texts.
                rare = np.flatnonzero(place < 0)
                others = [words[at] for at in rare.tolist()]
                distinct = {word: at for at, word in enumerate(dict.fromkeys(others))}
                code = np.fromiter(map(distinct.__getitem__, others), np.int64, len(others))
                keys = np.fromiter(map(xxhash.xxh64_intdigest, distinct, repeat(42)), np.uint64, len(distinct)).view(np.int64)
                more = lattice.log10(list(distinct))
                if END in distinct:
                    more[distinct[END]] = end
                offsets = np.append(0, np.cumsum(np.bincount(text[rare], minlength=count))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, count), pa.array(np.arange(row, row + count)), pa.array(sizes, pa.int64()),
                    pa.array(np.bincount(text[place >= 0], minlength=count)), pa.array(np.bincount(text, plain[place], count)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[code])),
                    pa.array(np.bincount(text, chances[place], count) + np.bincount(text[rare], more[code], count)),
                ], names=["doc", "row", "n_tokens", "n_known", "base_sum", "rare", "score"])
                row += count

    schema = StructType([rows.schema["doc"], *StructType.fromDDL(
        "row bigint, n_tokens bigint, n_known bigint, base_sum double, rare array<bigint>, score double").fields])
    scored = staged(rows.mapInArrow(score, schema), "scored")
    looked_up = (scored.select("row", F.explode("rare").alias("key"))
                 .join(counts.select(F.xxhash64("word").alias("key"), "n"), "key").groupBy("row")
                 .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_sum")))
    return scored.join(looked_up, "row", "left").select(
        "doc", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base_sum") + F.coalesce("more_sum", F.lit(0.0))).alias("base_sum"), "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: log10 probability by the lattice and by smoothed word counts; a seventh is held out."""
    docs = read_table(spark, data_dir, "documents")

    def held_out(column):
        return F.coalesce(F.crc32(F.col(column).cast("string")) % 7 == 2, F.lit(False))

    counts = staged(word_counts(docs.where(~held_out("doc_id"))), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scored = score_documents(docs, counts, fit_pieces(counts, read_pieces()))
    # Add-one smoothing over the training words and one unknown word.
    return scored.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("base_sum") - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1))))
                         .alias("base_score"), "score")
