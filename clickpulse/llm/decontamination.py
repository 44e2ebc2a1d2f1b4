"""Benchmark decontamination by a multi-pattern search over words (Wu and Manber's method).

Every run of ten words of a benchmark text is a pattern. The search looks at
the two words where a pattern could end: a shift table says how far no pattern
can end, so most words are never looked at; where the shift is zero, the
patterns that end in those two words are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.documents import annotate, letter_words, staged
from clickpulse.sources.tables import read_table

WINDOW = 10
# The benchmark is searched in blocks of at most about this many bytes of text,
# one pass over the documents per block, whatever the benchmark's size.
BLOCK_BYTES = 16 << 20


class PatternTable:
    """Patterns of one length, with their shift table and suffix buckets."""

    def __init__(self, patterns: dict[tuple, set], length: int):
        self.length = length
        self.block = min(2, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(length - end, self.shifts.get(block, self.longest_shift))
            self.buckets.setdefault(pattern[-self.block:], {})[pattern] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start of every occurrence, with the items that hold the pattern."""
        shifts, block, longest = self.shifts, self.block, self.longest_shift
        end, size = self.length, len(words)
        while end <= size:
            suffix = tuple(words[end - block:end])
            shift = shifts.get(suffix, longest)
            if shift:
                end += shift
                continue
            start = end - self.length
            items = self.buckets[suffix].get(tuple(words[start:end]))
            if items is not None:
                yield start, items
            end += 1


def pattern_tables(items: list[tuple], window: int = WINDOW) -> list[PatternTable]:
    """Tables for (item id, text) pairs; a text shorter than a window is one pattern."""
    by_length: dict[int, dict[tuple, set]] = {}
    for item_id, text in items:
        words = letter_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1) if length else ():
            pattern = tuple(words[start:start + length])
            by_length.setdefault(length, {}).setdefault(pattern, set()).add(item_id)
    return [PatternTable(patterns, length) for length, patterns in by_length.items()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            keep: list[str] | None = None) -> DataFrame:
    """Find the words of each document that lie in a benchmark passage.

    Returns ``doc`` (the row's columns, or those in ``keep``), ``n_words``,
    ``hit_words`` (positions of the words inside a passage) and ``items`` (ids
    of the items with a passage in the document, as strings). Null and empty
    texts have no words and no hits; so has every text if the benchmark is
    empty. Repeated benchmark rows count once; an item without an id counts
    under the empty string.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    keep = keep or docs.columns
    carried = keep if blocks == 1 else list(dict.fromkeys([*keep, "text"]))
    found = None
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        tables = docs.sparkSession.sparkContext.broadcast(
            pattern_tables([tuple(row) for row in block.collect()], window))

        def search(texts, tables=tables):
            for text in texts:
                words, hit, ids = letter_words(text), set(), set()
                for table in tables.value:
                    for start, owners in table.search(words):
                        hit.update(range(start, start + table.length))
                        ids |= owners
                yield len(words), sorted(hit), sorted(ids)

        columns = "n_words bigint, hit_words array<bigint>, items array<string>"
        if found is None:
            found = annotate(docs, search, columns, keep=carried)
        else:
            found = annotate(found, search, columns, text="doc.text", keep=["doc", "hit_words", "items"]).select(
                "doc.doc", "n_words", F.array_union("doc.hit_words", "hit_words").alias("hit_words"),
                F.array_union("doc.items", "items").alias("items"))
        if number < blocks - 1:
            found = staged(found, "benchmark-pass")
    return found.withColumn("doc", F.struct(*[F.col(f"doc.`{name}`") for name in keep]))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and a digest of the items they come from."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc.doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
