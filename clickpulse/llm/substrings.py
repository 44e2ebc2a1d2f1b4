"""Removal of passages that recur anywhere in the corpus, to the word.

A passage counts from ``WINDOW`` words on. Every text is cut into adjoining
blocks of half that length, so a recurring window always holds a whole block.
The blocks are the index; every rolling window of the same length probes it.
Around the blocks that were hit, whole windows are then looked up in the same
way: the windows that recur extend each hit to its maximal repeats.

Both lookups send packed hashes, not rows per word, and no pairs are made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.documents import annotate, rolling_hashes, spaced_words, staged, word_hashes
from clickpulse.sources.tables import read_table

WINDOW = 35
# Windows that a task looks through together, before it sends their hashes.
CHUNK = 2_000_000
_PACKED = ("bucket int, probes binary, asked_keys binary, asked_docs binary, asked_starts binary, "
           "known_docs binary, known_starts binary")
_FOUND = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary())])


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that the shuffle's compression finds the runs."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(part, np.uint8).reshape(width, -1).T.reshape(-1).view(kind)
             for part in column.to_pylist() if part]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) % np.uint64(count)).astype(np.uint32)


def _cuts(sorted_buckets: np.ndarray, count: int) -> np.ndarray:
    return np.searchsorted(sorted_buckets, np.arange(count + 1))


def _send(docs: np.ndarray, starts: np.ndarray, keys: np.ndarray, asked: np.ndarray, count: int,
          key_kind: type) -> Iterator[dict]:
    """One row per bucket for a chunk of windows.

    A key found twice in the chunk is known to recur: its positions need no
    lookup, and it is sent as two bare probes. So a passage that a third of
    all documents hold costs its bucket two probes per chunk.
    """
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    groups = np.diff(np.append(np.flatnonzero(new), len(keys)))
    repeated = np.empty(len(keys), bool)
    repeated[order] = np.repeat(groups > 1, groups)
    known = np.flatnonzero(asked & repeated)
    single = np.flatnonzero(asked & ~repeated)
    heads = order[np.flatnonzero(new)]
    bare = np.concatenate([heads[~(asked[heads] & (groups == 1))], heads[groups > 1]])
    single = single[np.argsort(_buckets(keys[single], count), kind="stable")]
    # Sorted by what is sent of them, neighbours differ little and compress well.
    bare = bare[np.lexsort((keys[bare].astype(key_kind), _buckets(keys[bare], count)))]
    singles, bares = (_cuts(_buckets(keys[part], count), count) for part in (single, bare))
    spread = np.linspace(0, len(known), count + 1).astype(int)
    for bucket in range(count):
        ask, tell = single[singles[bucket]:singles[bucket + 1]], known[spread[bucket]:spread[bucket + 1]]
        yield {"bucket": bucket, "probes": _pack(keys[bare[bares[bucket]:bares[bucket + 1]]].astype(key_kind)),
               "asked_keys": _pack(keys[ask].astype(key_kind)), "asked_docs": _pack(docs[ask]),
               "asked_starts": _pack(starts[ask]), "known_docs": _pack(docs[tell]),
               "known_starts": _pack(starts[tell])}


def _recurring(table: pa.Table, key_kind: type, count: int) -> pa.Table:
    """The asked positions of one bucket whose key another window has too, packed for the documents' buckets."""
    asked = _unpack(table["asked_keys"], key_kind)
    keys = np.concatenate([asked, _unpack(table["probes"], key_kind)])
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    again = again[:len(asked)]
    docs = np.concatenate([_unpack(table["asked_docs"], np.int64)[again], _unpack(table["known_docs"], np.int64)])
    starts = np.concatenate([_unpack(table["asked_starts"], np.int32)[again], _unpack(table["known_starts"], np.int32)])
    order = np.lexsort((docs, docs % count))
    docs, starts = docs[order], starts[order]
    cuts = _cuts(docs % count, count)
    return pa.Table.from_pylist(
        [{"bucket": bucket, "docs": _pack(docs[low:high]), "starts": _pack(starts[low:high])}
         for bucket, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])) if low < high], _FOUND)


def _by_document(table: pa.Table) -> pa.Table:
    docs, starts = _unpack(table["docs"], np.int64), _unpack(table["starts"], np.int32)
    order = np.argsort(docs, kind="stable")
    docs, starts = docs[order], starts[order]
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return pa.table({"key": pa.array(docs[first], pa.int64()),
                     "starts": pa.ListArray.from_arrays(pa.array(np.append(first, len(docs)), pa.int32()),
                                                        pa.array(starts, pa.int32()))})


def recurring_starts(texts: DataFrame, windows: Callable[[dict], tuple], key_kind: type = np.uint64) -> DataFrame:
    """``key`` and ``starts`` of the asked windows that occur at another place too.

    ``texts`` has ``key``, ``text`` and what ``windows`` needs. ``windows`` gets
    such a row and gives the starts and hashes of its windows, and which of
    them ask for an answer. Hashes are compared within a bucket, so of 64 bits
    ``key_kind`` may keep 32 where a rare false answer does no harm.
    """
    count = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def rows():
            docs = np.concatenate([np.full(len(part[1]), part[0], np.int64) for part in parts])
            joined = [np.concatenate([part[at] for part in parts]) for at in (1, 2, 3)]
            return pa.RecordBatch.from_pylist(list(_send(docs, *joined, count, key_kind)), schema)

        schema = pa.schema([("bucket", pa.int32())] + [(name.split()[0], pa.binary())
                                                       for name in _PACKED.split(", ")[1:]])
        for batch in batches:
            for row in batch.to_pylist():
                starts, keys, asked = windows(row)
                if len(keys):
                    parts.append((row["key"], starts, keys, asked))
                    held += len(keys)
                if held >= CHUNK:
                    yield rows()
                    parts, held = [], 0
        if parts:
            yield rows()

    return (texts.mapInArrow(send, _PACKED).groupBy("bucket")
            .applyInArrow(lambda table: _recurring(table, key_kind, count), "bucket int, docs binary, starts binary")
            .groupBy("bucket").applyInArrow(_by_document, "key bigint, starts array<int>"))


def recurring_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key`` (of id and text) and ``starts``: where a window begins that recurs in the corpus."""
    block = (window + 1) // 2

    def blocks(row):
        keys = rolling_hashes(word_hashes(spaced_words(row["text"])), block)
        starts = np.arange(len(keys), dtype=np.int32)
        return starts, keys, starts % block == 0

    def around_hits(row):
        keys = rolling_hashes(word_hashes(spaced_words(row["text"])), window)
        near = np.zeros(len(keys) + window, bool)
        for start in row["starts"]:
            near[max(0, start + block - window):start + 1] = True
        starts = np.flatnonzero(near[:len(keys)]).astype(np.int32)
        return starts, keys[starts], np.ones(len(starts), bool)

    hit = staged(recurring_starts(docs.select("key", "text"), blocks, np.uint32), "hit-blocks")
    return staged(recurring_starts(docs.select("key", "text").join(hit, "key"), around_hits), "recurring-windows")


def remove_recurring_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                              keep: list[str] | None = None) -> DataFrame:
    """Remove every word covered by a window that also begins anywhere else.

    Returns ``doc`` (the row's columns, or those in ``keep``), ``n_words``,
    ``n_removed`` and ``kept`` (the words that stay, joined by one space).
    Windows are judged on the input: every copy of a passage goes, the first
    too. A repeated row is a copy of the other. Null and empty texts, and texts
    shorter than a window, lose nothing.
    """
    keyed = docs.withColumn("__key", F.xxhash64(F.col(id_column), F.col("text")))
    found = recurring_windows(keyed.select(F.col("__key").alias("key"), F.col("text").cast("string").alias("text")),
                              window).select(F.col("key").alias("__key"), F.col("starts").alias("__starts"))
    keep = keep or docs.columns
    joined = keyed.join(found, "__key", "left").select(
        F.struct(*[F.col(f"`{name}`") for name in keep]).alias("doc"),
        F.struct(F.col("text").cast("string").alias("text"), "__starts").alias("found"))

    def cut(rows):
        for row in rows:
            words = spaced_words(row["text"])
            gone = np.zeros(len(words) + 1, np.int32)
            starts = np.unique(np.array(row["__starts"] or [], np.int64))
            gone[starts] += 1
            np.subtract.at(gone, starts + window, 1)
            stays = np.cumsum(gone)[:-1] == 0
            kept = [word for word, stay in zip(words, stays.tolist()) if stay] if len(starts) else words
            yield len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")

    return annotate(joined, cut, "n_words bigint, n_removed bigint, kept string", text="found", keep=["doc"]).select(
        "doc.doc", "n_words", "n_removed", "kept")


def recurring_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many recurring passages took away, and a digest of the rest."""
    found = remove_recurring_passages(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
