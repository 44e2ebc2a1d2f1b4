"""Alignment of two tokenizers over the same texts: which tokens cover the same bytes.

Every token's start finds the token of the other side that covers it, by an
as-of merge keyed by document. Both directions together give all overlaps, and
where two overlapping tokens end at the same byte, a group ends: the shortest
stretch that both sides cut out alike. All pairs of a group's tokens are linked.

How often an id pair is linked anywhere is counted by Spark. Documents travel
in chunks that name each id pair once, so counts are fetched per chunk and not
per token.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from clickpulse.llm.documents import annotate, staged
from clickpulse.sources.tables import read_table

VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
CHUNK = 1_000_000  # characters that a task aligns together
# Neither side has tokens that reach across a single space between other characters.
_GAP = re.compile(r"(?<=\S) (?=\S)")


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level and the piece tokenizer; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    paths = [os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in VOCABULARIES]
    with open(paths[0], encoding="utf-8") as first, open(paths[1], "rb") as second:
        return first.read(), second.read()


class _Parts(dict):
    """Numbers the texts between cuts, and knows the ids of each, with a space before it, on both sides."""

    def __init__(self, definition: str, model: bytes, limit: int = 500_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        self.left, self.right, self.limit = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model), limit
        self.left.encode_special_tokens = True
        self.words, self.tails = self.left.model, {}
        # What becomes of Latin letters before words are cut into tokens.
        self.letters = {code: self.left.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
                        for code in range(0x250) if chr(code).isalpha()}
        pieces = self.right
        self.bytes = [bytes([int(pieces.id_to_piece(at)[3:5], 16)]) if pieces.is_byte(at)
                      else pieces.id_to_piece(at).replace("▁", " ").encode() for at in range(pieces.vocab_size())]
        # A byte-level token has one character per byte.
        self.lengths = [np.array([len(self.left.id_to_token(at)) for at in range(self.left.get_vocab_size())]),
                        np.array(list(map(len, self.bytes)))]
        size = max(map(len, self.lengths))
        self.names = [f"{at}{end}".encode() for end in ",|;" for at in range(size)]
        self.clear()

    def clear(self) -> None:
        super().clear()
        # Per side: the ids of all parts in a row, and where each part's begin and at last end.
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.bounds = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self.changed = np.zeros(0, bool)  # parts that the piece tokenizer doesn't spell byte for byte

    def learn(self, parts: set[str]) -> None:
        """Encode those parts that are new, all together."""
        if len(self) > self.limit:
            self.clear()
        new = list(parts - self.keys())
        held = [list(map(self._left_ids, new)), self.right.encode(new, num_threads=1)]
        for side, ids in enumerate(held):
            ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(new)))
            self.bounds[side] = np.append(self.bounds[side], self.bounds[side][-1] + ends)
            self.ids[side] = np.append(self.ids[side], np.fromiter(chain.from_iterable(ids), np.int32))
        self.changed = np.append(self.changed, [not self.keeps(part, right) for part, right in zip(new, held[1])]).astype(bool)
        self.update(zip(new, range(len(self), len(self) + len(new))))

    def ids_of(self, side: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these parts in a row, and how many each has."""
        begin = self.bounds[side][numbers]
        sizes = self.bounds[side][numbers + 1] - begin
        return self.ids[side][np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes

    def _left_ids(self, part: str) -> list[int]:
        # The text rules keep a space and the letters after it whole, and part them from marks that follow.
        stem = part.rstrip(punctuation)
        if not stem.isalpha() or not (plain := stem.isascii()) and max(stem) > "\u024f":
            return self.left.encode(" " + part, add_special_tokens=False).ids
        ids = [token.id for token in self.words.tokenize("Ġ" + (stem if plain else stem.translate(self.letters)))]
        if len(stem) == len(part):
            return ids
        tail = part[len(stem):]
        if tail not in self.tails:
            self.tails[tail] = self.left.encode(tail, add_special_tokens=False).ids
        return ids + self.tails[tail]

    def keeps(self, text: str, right: Iterable[int]) -> bool:
        """Whether the piece tokenizer's ids spell the text, byte for byte."""
        return b"".join(map(self.bytes.__getitem__, right)) == b" " + text.encode()


@lru_cache(maxsize=1)
def _parts(definition: str, model: bytes) -> _Parts:
    return _Parts(definition, model)


@dataclass
class Side:
    """One tokenizer's tokens of a chunk of texts, and how many of them each group takes."""

    ids: np.ndarray
    docs: np.ndarray
    ends: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray | None = None

    @property
    def groups(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def _tokenized(texts: Sequence[str | None], parts: _Parts) -> tuple[Side, Side]:
    cut = [_GAP.split(text) if text else [] for text in texts]
    parts.learn(set().union(*cut))
    numbers = np.fromiter(map(parts.__getitem__, chain.from_iterable(cut)), np.int64)
    docs = np.repeat(np.arange(len(cut)), list(map(len, cut)))
    # A text whose parts are all spelled right is, too; only others are looked at as a whole.
    lost = [at for at in np.unique(docs[parts.changed[numbers]]).tolist()
            if not parts.keeps(texts[at], parts.ids_of(1, numbers[docs == at])[0].tolist())]
    if lost:
        kept = ~np.isin(docs, lost)
        numbers, docs = numbers[kept], docs[kept]
    made = []
    for side, lengths in enumerate(parts.lengths):
        ids, counts = parts.ids_of(side, numbers)
        sizes = lengths[ids]
        ends = np.cumsum(sizes)
        made.append(Side(ids, np.repeat(docs, counts), ends, ends - sizes))
    return made[0], made[1]


def _covering(side: Side, other: Side) -> np.ndarray:
    """For each token's start, the place of the other side's token that covers it."""
    # One number holds document and start. Both sides have a token at every document's start, so none is matched across.
    starts, tokens = (pd.DataFrame({"start": which.docs << 40 | which.starts}) for which in (side, other))
    return pd.merge_asof(starts, tokens.assign(place=np.arange(len(tokens))), on="start")["place"].to_numpy()


def _overlaps(left: Side, right: Side) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a byte, as places in their sides."""
    over_left, over_right = _covering(left, right), _covering(right, left)
    # Tokens that start together are found from both sides.
    later = np.flatnonzero(left.starts[over_right] < right.starts)
    return np.append(np.arange(len(left.ids)), over_right[later]), np.append(over_left, later)


def align(texts: Sequence[str | None], parts: _Parts) -> tuple[Side, Side, np.ndarray]:
    """Both sides' tokens with the sizes of their groups, and each group's document."""
    left, right = _tokenized(texts, parts)
    pairs = _overlaps(left, right)
    closing = left.ends[pairs[0]] == right.ends[pairs[1]]
    for side, places in zip((left, right), pairs):
        side.sizes = np.diff(np.sort(places[closing]), prepend=-1)
    return left, right, left.docs[np.cumsum(left.sizes) - 1]


def _group_texts(left: Side, right: Side, count: int, names: list[bytes]) -> Iterator[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    size = len(names) // 3
    line = np.empty(len(left.ids) + len(right.ids), np.int64)
    before = (np.cumsum(right.sizes) - right.sizes, np.cumsum(left.sizes))
    for at, side in enumerate((left, right)):
        marks = side.ids.astype(np.int64)
        marks[np.cumsum(side.sizes) - 1] += (at + 1) * size
        line[np.arange(len(marks)) + np.repeat(before[at], side.sizes)] = marks
    ends = np.cumsum(np.bincount(left.docs, minlength=count) + np.bincount(right.docs, minlength=count)).tolist()
    line, start = line.tolist(), 0
    for end in ends:
        yield b"".join(map(names.__getitem__, line[start:end]))[:-1]
        start = end


def _linked(left: Side, right: Side, group_docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked id pairs (left id in the upper half) with their document and how often they are linked there.

    In a group, each id stands once with its number, so repeated tokens don't multiply.
    """
    single = (left.sizes == 1) & (right.sizes == 1)
    counted = []
    for side in (left, right):
        groups = side.groups
        held = ~single[groups]
        keys, times = np.unique(groups[held] << 32 | side.ids[held], return_counts=True)
        counted.append((keys >> 32, keys & 0xFFFFFFFF, times, np.bincount(keys >> 32, minlength=len(single))))
    (groups, ids, times, _), (_, other_ids, other_times, sizes) = counted
    repeats = sizes[groups]
    within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    other = np.repeat((np.cumsum(sizes) - sizes)[groups], repeats) + within
    alone = [side.ids[(np.cumsum(side.sizes) - side.sizes)[single]].astype(np.int64) for side in (left, right)]
    return (np.append(alone[0] << 32 | alone[1], np.repeat(ids, repeats) << 32 | other_ids[other]),
            np.append(group_docs[single], group_docs[np.repeat(groups, repeats)]),
            np.append(np.ones(len(alone[0]), np.int64), np.repeat(times, repeats) * other_times[other]))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


_REPORT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, distinct int"
_CHUNK = "pairs array<bigint>, in_docs array<int>, codes binary, times binary"


def _describe(texts: list, parts: _Parts) -> tuple[list[tuple], tuple]:
    """One report per text, and the chunk's id pairs with what each text holds of them."""
    left, right, group_docs = align(texts, parts)
    pairs, docs, times = _linked(left, right, group_docs)
    known, codes = np.unique(pairs, return_inverse=True)
    keys, times = _summed(docs * max(1, len(known)) + codes, times)
    docs, codes = np.divmod(keys, max(1, len(known)))
    tokens = [np.bincount(which, minlength=len(texts)).tolist() for which in (left.docs, right.docs, group_docs, docs)]
    links = np.bincount(group_docs, left.sizes * right.sizes, len(texts)).astype(np.int64).tolist()
    digests = [hashlib.sha256(text).hexdigest() if text else ""
               for text in _group_texts(left, right, len(texts), parts.names)]
    chunk = (known, np.bincount(codes, minlength=len(known)).astype(np.int32),
             codes.astype(np.uint32).tobytes(), times.astype(np.uint32).tobytes())
    return list(zip(*tokens[:3], links, digests, tokens[3])), chunk


def _chunks(batch: pa.RecordBatch, texts: list) -> Iterator[tuple[int, int]]:
    low = size = 0
    for at, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= CHUNK or at == len(texts):
            yield low, at
            low, size = at, 0


def token_groups(docs: DataFrame, tokenizers: tuple[str, bytes]) -> DataFrame:
    """Every text's tokens on both sides, and how many of each make up each group.

    Adds ``a_ids``, ``b_ids``, ``a_sizes`` and ``b_sizes`` beside ``doc``, the
    row's columns. Texts that are null, empty, or not kept byte for byte by
    either tokenizer have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def groups(texts):
        for text in texts:
            left, right, _ = align([text], _parts(*shared.value))
            yield left.ids, right.ids, left.sizes, right.sizes

    return annotate(docs, groups, "a_ids array<bigint>, b_ids array<bigint>, a_sizes array<bigint>, b_sizes array<bigint>")


def aligned_links(docs: DataFrame, tokenizers: tuple[str, bytes], keep: list[str] | None = None) -> DataFrame:
    """How each text's tokens align, and how common its links are in all texts.

    Returns ``doc`` (the row's columns, or those in ``keep``), the numbers of
    tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to
    the id that the left id is linked to in most texts, ties included),
    ``count_sum`` (over links, the number of texts with the same link), and
    ``groups_sha256``, the digest of all groups. A repeated row counts as a
    text of its own. Texts without tokens (see ``token_groups``) have zeros and
    an empty digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    carried = F.struct(*[F.col(f"`{name}`") for name in (keep or docs.columns)]).alias("doc")
    rows = docs.select(carried, F.col("text").cast("string").alias("text"))
    report = StructType([rows.schema["doc"], *StructType.fromDDL(_REPORT).fields])
    schema = StructType([StructField("docs", ArrayType(report)), *StructType.fromDDL(_CHUNK).fields])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for low, high in _chunks(batch, texts):
                reports, chunk = _describe(texts[low:high], _parts(*shared.value))
                columns = [batch.column(0).slice(low, high - low), *map(pa.array, zip(*reports))]
                names = ["doc", *(part.split()[0] for part in _REPORT.split(", "))]
                columns[-1] = columns[-1].cast(pa.int32())
                packed = pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()),
                                                  pa.StructArray.from_arrays(columns, names))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), pa.array(part))
                         for part in chunk[:2]]
                yield pa.RecordBatch.from_arrays([packed, *lists, *(pa.array([part]) for part in chunk[2:])],
                                                 names=["docs", "pairs", "in_docs", "codes", "times"])

    chunks = staged(rows.mapInArrow(describe, schema).withColumn("chunk", F.monotonically_increasing_id()), "aligned")
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "in_docs")).alias("at", "held")).select(
        "chunk", "at", F.col("held.pairs").alias("pair"), F.col("held.in_docs").alias("in_docs"))
    counts = held.groupBy("pair").agg(F.sum("in_docs").alias("texts"))
    most = F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("texts") == most)
    answers = held.join(counts, "pair").groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("at", "texts", "best"))).alias("answers")).select(
        "chunk", F.col("answers.texts").alias("texts"), F.col("answers.best").alias("best"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = batch.column("docs")[at].values
                codes, times = (np.frombuffer(batch.column(name)[at].as_py(), np.uint32).astype(np.int64)
                                for name in ("codes", "times"))
                ends = np.cumsum(found.field("distinct").to_numpy())
                sums = []
                for name in ("best", "texts"):
                    values = batch.column(name)[at].values
                    values = values.to_numpy(zero_copy_only=False).astype(np.int64) if values is not None else np.zeros(0, np.int64)
                    total = np.append(0, np.cumsum(values[codes] * times))
                    sums.append(pa.array(np.diff(total[ends], prepend=0)))
                named = dict(zip([field.name for field in found.type], found.flatten()))
                named |= {"n_best": sums[0], "count_sum": sums[1]}
                yield pa.RecordBatch.from_arrays([named[name] for name in result.names], names=result.names)

    result = StructType([rows.schema["doc"], *StructType.fromDDL(
        "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
        "groups_sha256 string").fields])
    return chunks.drop("pairs", "in_docs").join(answers, "chunk", "left").mapInArrow(rate, result)


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    docs = read_table(spark, data_dir, "documents")
    return aligned_links(docs, read_tokenizers(), keep=["doc_id"]).select("doc.doc_id", *[
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
