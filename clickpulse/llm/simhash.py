"""SimHash near-duplicates, found by hashing the ball around every fingerprint.

Two fingerprints that differ in at most ``2r`` bits have a value within ``r``
bits of both. So every distinct fingerprint sends out all values within ``r``
bits of itself; those that send the same value are linked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import smallest_reachable
from clickpulse.llm.documents import annotate, spaced_words, staged
from clickpulse.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
_LANES = np.uint64(0x0101010101010101)


def bit_majority(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in more than half of the hashes; zero for none."""
    counts = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 255):  # a byte lane holds sums up to 255
        part = hashes[start:start + 255]
        sums = np.array([((part >> np.uint64(bit)) & _LANES).sum(dtype=np.uint64) for bit in range(8)])
        counts += sums.view(np.uint8).reshape(8, 8)  # [bit in byte, byte]
    majority = counts.T.reshape(64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles, A-Z lower-cased, repeats included.

    A text of fewer words is one shingle; one without words, null included,
    has fingerprint zero.
    """
    words = [word.lower() for word in spaced_words(text)]
    if not words:
        return 0
    runs = zip(*(words[start:] for start in range(shingle_words))) if len(words) >= shingle_words else [words]
    shingles = map(b" ".join, runs)
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles), np.uint64)
    return bit_majority(hashes)


def _flips(radius: int) -> list[int]:
    """Every 64-bit mask with at most ``radius`` bits set, as signed values."""
    masks = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(64), size)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``low``, ``high``) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has distinct values in ``fingerprint``. Those that share a
    sent value are all within ``max_bits`` of each other, so each is linked to
    the smallest of them only: as many links as fingerprints, not pairs.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half of the distance")
    flips = F.explode(F.array(*[F.lit(mask) for mask in _flips(max_bits // 2)]))
    sent = fingerprints.select("fingerprint", flips.alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("meeting"))
    low = F.min("fingerprint").over(Window.partitionBy("meeting"))
    return (sent.select(low.alias("low"), F.col("fingerprint").alias("high"))
            .where("low < high AND bit_count(low ^ high) <= " + str(int(max_bits))).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc`` (its id), ``fingerprint`` (bigint) and ``component_id``.

    A component holds all documents that chains of links reach; its id is the
    smallest document id in it. Texts without words form one group like any
    other. Null ids are ignored when the smallest is taken.
    """

    def compute(texts):
        for text in texts:
            value = text_fingerprint(text, shingle_words)
            yield (value - (1 << 64) if value >> 63 else value,)

    marked = staged(annotate(docs, compute, "fingerprint bigint", keep=[id_column]), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min(f"doc.{id_column}").alias("first_id")), "distinct")
    roots = smallest_reachable(staged(fingerprint_links(distinct, max_bits), "links"))
    linked = distinct.join(roots, distinct.fingerprint == roots.node).select("fingerprint", "root", "first_id")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(distinct.join(linked.join(firsts, "root").select("fingerprint", "component_id"),
                                 "fingerprint", "left")
                   .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "components")
    return marked.join(named, "fingerprint").select("doc", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hex and the smallest id among its near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
