"""Packing of tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the plan, and there are
at most as many lengths as a sequence has tokens. So the plan is made from the
histogram of lengths: which configurations (sets of lengths that fit in one
sequence) to use, and how often. Pieces are then put in their places in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.llm.documents import staged
from clickpulse.llm.tokens import encoder, read_tokenizer
from clickpulse.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
# Shares of a sequence that configurations may leave empty, tried in turn while a plan is above its lower bound.
ROOMS = (0, 1 / 512, 1 / 128, 1 / 32, 1)


def best_fill(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack by dynamic programming: the most weight that fits in every room up to ``capacity``."""
    value = np.zeros(capacity + 1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fitting[room]:
            value[room] = max(value[room], (value[room - lengths[:fitting[room]]] + weights[:fitting[room]]).max())
    return value


def _configuration(first: int, lengths: np.ndarray, weights: np.ndarray, value: np.ndarray,
                   left: np.ndarray) -> list[int]:
    """The best configuration that holds ``first``; of equally good lengths, those with most pieces left."""
    taken, room = [first], len(value) - 1 - int(lengths[first])
    left = left.copy()
    left[first] -= 1
    while room > 0:
        fitting = int(np.searchsorted(lengths, room, side="right"))
        worth = np.where(left[:fitting] > 0, weights[:fitting] + value[room - lengths[:fitting]], -1)
        if not fitting or worth.max() < 0:
            break
        best = int(np.where(worth >= worth.max() - 1e-9, left[:fitting], 0).argmax())
        taken.append(best)
        left[best] -= 1
        room -= int(lengths[best])
    return taken


def _configured(lengths: np.ndarray, demand: np.ndarray, capacity: int, least: float, rounds: int = 4,
                rate: float = 0.01) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Uses of configurations that hold ``least`` tokens or more, and the pieces that these leave.

    The linear program asks for the fewest configurations that cover the
    demand. Each round offers a share of the demand, prices configurations with
    the knapsack, and uses them a whole number of times while they hold
    enough. Lengths that a round left over gain weight, so later rounds
    prefer configurations that hold them.
    """
    weights, left, chosen = lengths / capacity, np.zeros(len(lengths), np.int64), []
    for turn in range(rounds):
        left += demand * (turn + 1) // rounds - demand * turn // rounds
        offered = np.maximum(left, 1)
        value = best_fill(lengths, weights, capacity)
        for first in range(len(lengths) - 1, -1, -1):
            while left[first]:
                taken = _configuration(first, lengths, weights, value, left)
                if lengths[taken].sum() < least:
                    break
                copies = Counter(taken)
                times = min(int(left[at]) // count for at, count in copies.items())
                for at, count in copies.items():
                    left[at] -= times * count
                chosen.append((tuple(taken), times))
        weights = weights * np.exp(rate * left / offered)
    return chosen, left


def _best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Put the pieces left, longest first, where they leave the least room."""
    opened: dict[int, Counter] = defaultdict(Counter)  # by room
    for at in np.flatnonzero(left)[::-1].tolist():
        length, count = int(lengths[at]), int(left[at])
        while count:
            room = next((room for room in range(length, capacity + 1) if opened.get(room)), None)
            if room is None:
                copies = min(count, capacity // length)
                opened[capacity - copies * length][(at,) * copies] += (times := count // copies)
            else:
                taken, free = next(iter(opened[room].items()))
                copies = min(count, room // length)
                times = min(free, count // copies)
                opened[room][taken] -= times
                opened[room] += Counter()  # drops what is used up
                opened[room - copies * length][taken + (at,) * copies] += times
            count -= times * copies
    return [use for by_room in opened.values() for use in by_room.items()]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Configurations (lengths of the pieces in one sequence) and how many sequences have each.

    Pieces that no configuration takes are placed by best fit. No plan can do
    with fewer sequences than its tokens fill. While a plan needs over a
    thousandth more, configurations may leave more room, and the plan with the
    fewest sequences counts.
    """
    lengths = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[length] for length in lengths.tolist()], np.int64)
    bound, best, fewest = -(-int(lengths @ demand) // capacity), [], None
    for room in ROOMS:
        chosen, left = _configured(lengths, demand, capacity, capacity * (1 - room))
        chosen += _best_fit(lengths, left, capacity)
        needed = sum(times for _, times in chosen)
        if fewest is None or needed < fewest:
            best, fewest = chosen, needed
        if fewest <= bound + bound // 1000:
            break
    return [(tuple(lengths[list(taken)].tolist()), times) for taken, times in best]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, copies per sequence, first offset), by length and rank."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for taken, times in plan:
        offset = 0
        for length, copies in Counter(taken).items():
            rows.append((length, ranks[length], sequence, copies, offset))
            ranks[length] += times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Pieces of one length are interchangeable: each gets a rank among them, and
    the plan has a place for every rank. Ranks are counted within random parts
    of a length, so a length that very many pieces share is not one task's work.
    """
    spark = pieces.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = staged(pieces.withColumn("__part", F.floor(F.rand(7) * parts).cast("int")), "pieces")
    counts = table.groupBy(length, "__part").agg(F.count("*").alias("n"))
    histogram = {row[0]: row[1] for row in counts.groupBy(length).agg(F.sum("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))
    before = Window.partitionBy(length).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(length, "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first"))
    within = F.row_number().over(Window.partitionBy(length, "__part").orderBy(F.lit(0)))
    ranked = (table.withColumn("__rank", within - 1).join(first, [length, "__part"])
              .withColumn("__rank", F.col("__rank") + F.col("__first"))
              .select(*pieces.columns, "__rank"))
    at = pieces.columns.index(length)

    def place(batches):
        slots = places.value
        keys = (slots[:, 0] << 48) + slots[:, 1]
        for batch in batches:
            size = batch.column(at).to_numpy().astype(np.int64)
            rank = batch.column(batch.num_columns - 1).to_numpy()
            slot = slots[np.searchsorted(keys, (size << 48) + rank, side="right") - 1]
            turn, copy = np.divmod(rank - slot[:, 1], slot[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 2] + turn), pa.array(slot[:, 4] + copy * size)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_column: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Documents as token ids with an end id, cut only where longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of
    the ids as little-endian 32-bit integers), and with ``with_ids`` those bytes as
    ``ids``. A null text is an empty one: its only token is the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col("text").cast("string").alias("text"))
    columns = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    if with_ids:
        columns["ids"] = pa.binary()

    def cut(batches):
        for batch in batches:
            owners, found = [], []
            for row, ids in enumerate(encoder(shared.value).encode(batch.column(1).to_pylist())):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    owners.append(row)
                    found.append((piece, start, len(part), zlib.crc32(part), *([part.tobytes()] * with_ids)))
            values = zip(*found) if found else [()] * len(columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())),
                 *(pa.array(value, kind) for value, kind in zip(values, columns.values()))],
                names=["doc_id", *columns])

    schema = StructType([rows.schema["doc_id"]] + StructType.fromDDL(
        "piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids).fields)
    return rows.mapInArrow(cut, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return pack(token_pieces(read_table(spark, data_dir, "documents"), read_tokenizer()))
