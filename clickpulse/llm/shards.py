"""Token ids in binary shard files, with keyed access through minimal perfect hashing.

A shard holds the documents of one range of keys:

    ids      the token ids of all documents, one after the other
    keys     the documents' keys, rising (int64)
    ends     where each document's ids end, counted in ids (int64)
    levels   bit arrays of the perfect hash (one byte per bit)
    records  per slot of the hash, the document's number in the shard (uint32)
    prints   per slot, 32 bits of the key's hash, which tell foreign keys (uint32)
    footer   bytes per id, documents, distinct keys, and the size of each level (int64), then their count
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.documents import mixed, staged
from clickpulse.llm.tokens import encoder, read_tokenizer
from clickpulse.session import fresh_dir
from clickpulse.sources.tables import read_table

END_ID = 2
NO_KEY = -(1 << 63)  # stands for a null key
_SHARD = "shard int, path string, documents bigint, ids bigint"


def _level_place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mixed(keys + salt) % np.uint64(size)).astype(np.int64)


def _print_of(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def build_levels(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct keys.

    A level marks the places that exactly one key takes; keys that meet go on
    to the next level. A key's slot is the number of marks before its own.
    """
    levels: list[np.ndarray] = []
    while len(keys):
        size = len(keys) * 2
        place = _level_place(keys, len(levels), size)
        marks = np.bincount(place, minlength=size) == 1
        levels.append(marks)
        keys = keys[~marks[place]]
    return levels


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, in a few steps whatever the number of keys; -1 if no level marks its place."""
    slots, open_, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, marks in enumerate(levels):
        place = _level_place(keys[open_], level, len(marks))
        hit = marks[place]
        slots[open_[hit]] = before + (np.cumsum(marks) - 1)[place[hit]]
        open_, before = open_[~hit], before + int(marks.sum())
    return slots


class Shard:
    """Reads one shard file; only its index is held in memory."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        count = int(np.frombuffer(self.file.read_at(8, size - 8), "<i8")[0])
        footer = np.frombuffer(self.file.read_at(8 * (count + 3), size - 8 * (count + 4)), "<i8").tolist()
        (self.width, documents, distinct), sizes = footer[:3], footer[3:]
        index = 16 * documents + sum(sizes) + 8 * distinct
        held, at = self.file.read_at(index, size - 8 * (count + 4) - index), 0

        def take(kind, length):
            nonlocal at
            part = np.frombuffer(held, kind, length, at)
            at += part.nbytes
            return part

        self.keys, self.ends = take("<i8", documents), take("<i8", documents)
        self.levels = [take(np.bool_, length) for length in sizes]
        self.records, self.prints = take("<u4", distinct), take("<u4", distinct)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The record number of each key (the first, where rows share a key); -1 for keys that the shard lacks."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        slots = find_slots(self.levels, keys)
        if not len(self.records):
            return slots
        return np.where((slots >= 0) & (self.prints[slots] == _print_of(keys)), self.records[slots].astype(np.int64), -1)

    def ids(self, record: int) -> np.ndarray:
        start = int(self.ends[record - 1]) if record else 0
        length = int(self.ends[record]) - start
        return np.frombuffer(self.file.read_at(length * self.width, start * self.width), f"<u{self.width}")


def _write_shard(path: str, rows: Iterator[tuple[int, np.ndarray]], width: int) -> tuple[int, int]:
    files, name = fs.FileSystem.from_uri(path)
    keys, ends, total = [], [], 0
    with files.open_output_stream(name) as out:
        for key, ids in rows:
            out.write(ids.astype(f"<u{width}").tobytes())
            total += len(ids)
            keys.append(key)
            ends.append(total)
        distinct, records = np.unique(np.array(keys, np.int64), return_index=True)
        distinct = distinct.view(np.uint64)
        levels = build_levels(distinct)
        slots = find_slots(levels, distinct)
        ordered = np.argsort(slots)
        for part in (np.array(keys, "<i8"), np.array(ends, "<i8"), *levels, records[ordered].astype("<u4"),
                     _print_of(distinct)[ordered],
                     np.array([width, len(keys), len(distinct), *map(len, levels), len(levels)], "<i8")):
            out.write(part.tobytes())
    return len(keys), total


def write_shards(docs: DataFrame, folder: str, definition: str, end_id: int = END_ID,
                 id_column: str = "doc_id") -> DataFrame:
    """Tokenize documents into shard files below ``folder``, in rising order of their integer ids.

    Returns one row per file: ``shard`` (its place in the order), ``path``,
    ``documents``, ``ids`` and ``start`` (ids in all shards before it). Each
    attempt of a task writes a file of its own, and only a finished one is
    listed, so lost executors and repeated tasks do no harm. A null text is an
    empty one; a null id sorts first; rows that share an id are all stored, in
    the order of their texts.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_KEY)).alias("key"),
                       F.col("text").cast("string").alias("text"))
    spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(
        spark._jvm.org.apache.hadoop.fs.Path(folder))

    def write(batches):
        words = encoder(shared.value)
        first = next(batches, None)
        if first is None:
            return

        def records():
            batch = first
            while batch is not None:
                for key, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1).to_pylist())):
                    yield key, np.append(ids, end_id)
                batch = next(batches, None)

        shard = TaskContext.get().partitionId()
        path = f"{folder}/ids-{shard:06d}-{uuid.uuid4().hex[:8]}.bin"
        documents, total = _write_shard(path, records(), np.dtype(words.kind).itemsize)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "documents": documents, "ids": total}],
                                         pa.schema([("shard", pa.int32()), ("path", pa.string()),
                                                    ("documents", pa.int64()), ("ids", pa.int64())]))

    written = staged(rows.repartitionByRange(count, "key", "text").sortWithinPartitions("key", "text")
                     .mapInArrow(write, _SHARD), "shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_shards(shards: DataFrame) -> DataFrame:
    """Every document of the shard files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Each is looked up by its key; of rows that share a key, the others are read by their place.
    """

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["path"])
                places = np.arange(len(shard.keys))
                repeated = np.append(False, shard.keys[1:] == shard.keys[:-1])
                records = np.where(repeated, places, shard.find(shard.keys))
                for low in range(0, len(records), 10_000):
                    part = records[low:low + 10_000]
                    ends = shard.ends[part]
                    starts = np.where(part > 0, shard.ends[part - 1], 0)
                    sums = [zlib.crc32(shard.ids(record).astype("<u4")) for record in part.tolist()]
                    keys = shard.keys[low:low + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_KEY), pa.array(starts + row["start"]),
                         pa.array(ends - starts), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    count = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(count, "shard").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shard files, and describe what the files then hold."""
    return read_shards(write_shards(read_table(spark, data_dir, "documents"), fresh_dir(spark, "token-shards"),
                                    read_tokenizer()))
