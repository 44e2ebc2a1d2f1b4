"""Removal of byte strings that recur anywhere in the corpus, by suffix arrays.

A string counts from ``WINDOW`` bytes on. Text that can't hold one is ruled out
first: every window contains a gram that is the least of its grams by hash, and
where that gram occurs once in the corpus, the window does too.

What is left is cut into fragments, which are sorted into shards so that copies
meet. Each shard gets a suffix array (Larsson-Sadakane refinement) and common
prefixes (Kasai), which tell the windows that recur in the shard. One of each
kind then goes to merge buckets, where binary search in the other shards' sorted
windows finds those that recur elsewhere. No pairs of texts are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.documents import annotate, mixed, rolling_hashes, staged
from clickpulse.llm.substrings import recurring_starts
from clickpulse.sources.tables import read_table

WINDOW = 200
SHARD = 1 << 20  # bytes per suffix array; places and two ranks share 64 bits
PIECE = 1 << 16  # windows in a fragment, at most
_BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))
_KEPT = 6  # bytes of a window's hash that are compared; the rest choose its bucket
_FRAGMENT = "family bigint, key bigint, start int, bytes binary"
_MESSAGE = "bucket int, told binary, asked binary, keys binary, starts binary, spans binary"


def _extreme(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours."""
    size, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values, done = choose(values[:-done], values[done:]), 2 * done
    return choose(values[:size], values[width - done:width - done + size])


def _text_bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def _least_grams(text: str | None, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of the grams that are the least of some window."""
    data = np.frombuffer(_text_bytes(text), np.uint8)
    if len(data) < window:
        return np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes, width = rolling_hashes(_BYTE_HASHES[data], gram), window - gram + 1
    least = np.concatenate([np.zeros(width - 1, np.uint64), _extreme(hashes, width, np.minimum), np.zeros(width - 1, np.uint64)])
    starts = np.flatnonzero(_extreme(least, width, np.maximum) == hashes).astype(np.int32)
    return starts, hashes[starts], np.ones(len(starts), bool)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the bytes that follow, looking ``depth`` bytes far at least.

    Suffixes are sorted by five bytes. Then, in groups that are still equal,
    the rank of what follows doubles the length each time; groups of one are
    left alone.
    """
    size = len(data)
    bits, low = np.uint64(21), np.uint64((1 << 21) - 1)
    padded = np.append(data, np.zeros(5, np.uint8)).astype(np.uint64)
    keys = np.arange(size, dtype=np.uint64)
    for at in range(5):
        keys |= padded[at:at + size] << np.uint64(21 + 8 * (4 - at))
    keys.sort()
    order, ranks = (keys & low).astype(np.int64), np.zeros(size + 2 * depth, np.uint64)
    slots, seen = np.arange(size), 5
    while True:
        new = np.append(True, keys[1:] >> bits != keys[:-1] >> bits)
        # Ranks count from 1, as nothing comes before the text's end.
        ranks[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
        slots = slots[~(new & np.append(new[1:], True))]
        if seen >= depth or not len(slots):
            return order
        places = order[slots].astype(np.uint64)
        keys = ranks[order[slots]] << np.uint64(42) | ranks[order[slots] + seen] << bits | places
        keys.sort()
        order[slots] = (keys & low).astype(np.int64)
        seen *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int, lanes: int = 4096) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in order, up to ``limit``.

    A suffix shares at most one byte less than the suffix that starts before it
    in the text. Where suffixes are equal for ``limit`` bytes, their order is
    open, so there this holds only if both neighbours moved on together. Many
    stretches of the text are followed at the same time.
    """
    size = len(data)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    padded = np.append(data, np.zeros(limit + 16, np.uint8))
    words = np.lib.stride_tricks.as_strided(padded, (size + limit + 8, 8), (1, 1)).copy().view("<u8")[:, 0]
    steps = -(-size // lanes)
    starts = np.arange(0, size, steps)
    shared, found = np.zeros(len(starts), np.int64), np.zeros(size, np.int64)
    for step in range(steps):
        places = starts + step
        lane = np.flatnonzero(places < size)
        if step:
            apart = before[places[lane]] != before[places[lane] - 1] + 1
            shared[lane[apart & (shared[lane] >= limit)]] = 0
            shared = np.maximum(shared - 1, 0)
        first = before[places[lane]] < 0
        shared[lane[first]] = 0
        lane = lane[~first]
        open_ = lane
        while len(open_):
            at = shared[open_]
            differ = words[places[open_] + at] ^ words[before[places[open_]] + at]
            lowest = (differ & -differ).astype(np.float64)
            shared[open_] = np.minimum(at + np.where(differ == 0, 8, (np.frexp(lowest)[1] - 1) // 8), limit)
            open_ = open_[(differ == 0) & (shared[open_] < limit)]
        found[places[lane]] = shared[lane]
    return found[order]


def _pack(values: np.ndarray, width: int | None = None) -> bytes:
    """Bytes of equal weight side by side, which compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T[:width].tobytes()


def _unpack(column: pa.ChunkedArray, kind: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = []
    for packed in filter(None, column.to_pylist()):
        planes = np.frombuffer(packed, np.uint8).reshape(width or size, -1)
        values = np.zeros((planes.shape[1], size), np.uint8)
        values[:, :len(planes)] = planes.T
        parts.append(values.reshape(-1).view(kind))
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _spans(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Runs of neighbouring starts as rows of key, first and last start."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order].astype(np.int64)
    new = np.append(True, (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + 1))[:len(keys)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(keys)) - 1
    return np.stack([keys[first], starts[first], starts[last]], 1) if len(first) else np.zeros((0, 3), np.int64)


def _sorted_shard(fragments: dict[bytes, list], window: int, count: int) -> Iterator[dict]:
    """Find the windows that recur in one shard, and address one of each kind to its merge bucket.

    ``fragments`` maps bytes to the keys and starts of all fragments that hold
    them. Copies are thus sorted once, and all of their windows recur.
    """
    data = np.frombuffer(b"".join(fragments), np.uint8)
    sizes = np.array(list(map(len, fragments)))
    firsts = np.array([places[0] for places in fragments.values()])
    copied = np.repeat([len(places) > 1 for places in fragments.values()], sizes)
    order = suffix_array(data, window)
    kinds = np.cumsum(common_prefixes(data, order, window) < window) - 1
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Only windows within a fragment count.
    whole = np.arange(len(data)) <= begins + np.repeat(sizes, sizes) - window
    held = whole[order]
    order, kinds = order[held], kinds[held]
    keys, starts = np.repeat(firsts[:, 0], sizes), np.repeat(firsts[:, 1], sizes) + np.arange(len(data)) - begins
    new = np.append(True, kinds[1:] != kinds[:-1])
    alone = new & np.append(new[1:], True) & ~copied[order]
    recurring = order[~alone]
    copies = [(key, start, start + len(held) - window) for held, places in fragments.items() for key, start in places[1:]]
    spans = np.concatenate([_spans(keys[recurring], starts[recurring]), np.array(copies, np.int64).reshape(-1, 3)])
    hashes = rolling_hashes(_BYTE_HASHES[data], window)
    told, asked = hashes[order[new & ~alone]], np.sort(order[alone])
    buckets = [(part >> np.uint64(48)) % np.uint64(count) for part in (told, hashes[asked])]
    spread = (spans[:, 0].view(np.uint64) % np.uint64(count)) if len(spans) else np.zeros(0, np.uint64)
    for bucket in np.unique(np.concatenate([*buckets, spread])):
        ask = asked[buckets[1] == bucket]
        yield {"bucket": int(bucket), "told": _pack(np.sort(told[buckets[0] == bucket]), _KEPT),
               "asked": _pack(hashes[ask], _KEPT), "keys": _pack(keys[ask]), "starts": _pack(starts[ask].astype(np.int32)),
               "spans": _pack(np.ascontiguousarray(spans[spread == bucket]).reshape(-1))}


def _merged(table: pa.Table) -> pa.Table:
    """Look up each shard's single windows among those of all shards, and gather what recurs by document."""
    mask = np.uint64((1 << 8 * _KEPT) - 1)
    asked = _unpack(table["asked"], np.uint64, _KEPT) & mask
    known = np.sort(np.append(asked, _unpack(table["told"], np.uint64, _KEPT) & mask))
    again = np.searchsorted(known, asked, "right") - np.searchsorted(known, asked, "left") > 1
    spans = np.concatenate([_unpack(table["spans"], np.int64).reshape(-1, 3), _spans(
        _unpack(table["keys"], np.int64)[again], _unpack(table["starts"], np.int32)[again])])
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    first = np.flatnonzero(np.append(True, spans[1:, 0] != spans[:-1, 0])[:len(spans)])
    return pa.table({"key": pa.array(spans[first, 0], pa.int64()), "spans": pa.ListArray.from_arrays(
        pa.array(np.append(first, len(spans)) * 2, pa.int32()), pa.array(spans[:, 1:].reshape(-1).astype(np.int32)))})


def recurring_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key`` and ``spans``: the first and last starts of runs of windows that recur. ``texts`` has ``key`` and ``text``."""
    gram = window - window // 5
    count = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hits = staged(recurring_starts(texts, lambda row: _least_grams(row["text"], window, gram), np.uint32), "grams")

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("family", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("bytes", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                data, grams = _text_bytes(row["text"]), np.unique(row["starts"])
                low = np.maximum(grams - (window - gram), 0)
                cuts = np.flatnonzero(np.append(True, low[1:] > grams[:-1] + 1))
                parts = []
                for one, other in zip(cuts, [*cuts[1:], len(grams)]):
                    family = min(xxhash.xxh64_intdigest(data[at:at + gram]) for at in grams[one:other].tolist()) >> 1
                    for start in range(int(low[one]), int(grams[other - 1]) + 1, PIECE):
                        end = min(start + PIECE, int(grams[other - 1]) + 1) + window - 1
                        if len(data) >= start + window:
                            parts.append({"family": family, "key": row["key"], "start": start, "bytes": data[start:end]})
                yield pa.RecordBatch.from_pylist(parts, schema)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(part.split()[0], pa.int32() if part.startswith("bucket") else pa.binary())
                            for part in _MESSAGE.split(", ")])
        held, size = {}, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["bytes"] not in held:
                    if size + len(row["bytes"]) > SHARD:
                        yield pa.RecordBatch.from_pylist(list(_sorted_shard(held, window, count)), schema)
                        held, size = {}, 0
                    held[row["bytes"]] = []
                    size += len(row["bytes"])
                held[row["bytes"]].append((row["key"], row["start"]))
        if held:
            yield pa.RecordBatch.from_pylist(list(_sorted_shard(held, window, count)), schema)

    pieces = staged(texts.join(hits, "key").mapInArrow(fragments, _FRAGMENT), "fragments")
    order = ["family", "key", "start"]
    found = pieces.repartitionByRange(count, *order).sortWithinPartitions(*order).mapInArrow(shards, _MESSAGE).groupBy(
        "bucket").applyInArrow(_merged, "key bigint, spans array<int>")
    return staged(found.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")), "recurring-spans")


def remove_recurring_strings(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                             keep: list[str] | None = None) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts anywhere else.

    Returns ``doc`` (the row's columns, or those in ``keep``), ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes
    that stay; a cut may fall within a character. Strings are judged on the
    input and never cross documents: every copy goes, the first too, and a
    repeated row is a copy of the other. Null and empty texts, and texts
    shorter than a window, lose nothing.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{name}`") for name in (keep or docs.columns)]).alias("doc"),
                        F.xxhash64(F.col(f"`{id_column}`"), F.col("text")).alias("key"),
                        F.col("text").cast("string").alias("text"))
    joined = keyed.join(recurring_spans(keyed.select("key", "text"), window), "key", "left").select(
        "doc", F.struct("text", "spans").alias("found"))

    def cut(rows):
        for row in rows:
            data = _text_bytes(row["text"])
            spans = np.array(row["spans"] or [], np.int64).reshape(-1, 2)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, spans[:, 0], 1)
            np.subtract.at(change, spans[:, 1] + window, 1)
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(spans) else data
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            yield len(data), len(data) - len(kept), runs, kept

    return annotate(joined, cut, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", text="found",
                    keep=["doc"]).select("doc.doc", "n_bytes", "n_removed", "n_spans", "kept")


def recurring_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many recurring strings took away, and a digest of the rest."""
    found = remove_recurring_strings(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
