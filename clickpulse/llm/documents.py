"""What the text operators share: words, and Arrow passes that carry whole rows along."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.session import fresh_dir

_ARROW_TYPES = {
    "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}


def _folded(code: int) -> int:
    if 65 <= code <= 90:
        return code + 32
    return code if 48 <= code <= 57 or 97 <= code <= 122 or code >= 128 else 32


# Maps UTF-8 bytes so that only letters (A-Z lower-cased), digits and non-ASCII bytes remain.
_LETTERS = bytes(_folded(code) for code in range(256))


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged, as UTF-8. Null has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def letter_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits, A-Z lower-cased; every non-ASCII character counts as a letter."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split() if text else []


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per window of ``size`` consecutive words.

    Windows of a power of two are joined from two halves, and others from such
    pieces, so the work grows with log2(size). The result is mixed, so that
    all of its bits can be used for bucketing.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, piece, width = np.zeros(count, np.uint64), 0, hashes, 1
    while True:
        if size & width:
            total = total * np.uint64(pow(_BASE, width, 1 << 64)) + piece[done:done + count]
            done += width
        if done == size:
            return mixed(total)
        piece = piece[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + piece[width:]
        width *= 2


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def arrow_batch(rows: Iterable[tuple], columns: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of a DDL string such as ``"n bigint, kept boolean"``."""
    fields = [part.split() for part in columns.split(", ")]
    values = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, _ARROW_TYPES[kind]) for column, (_, kind) in zip(values, fields)],
        names=[name for name, _ in fields])


def annotate(docs: DataFrame, compute: Callable[[list], Iterable[tuple]], columns: str,
             text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add computed columns to every row, without a shuffle.

    The result has the column ``doc``, a struct of the columns in ``keep`` (by
    default all), and the computed columns beside it; a column of the input can
    thus never clash with a computed one. ``compute`` gets the texts of one
    Arrow batch and gives one tuple per text.
    """
    carried = F.struct(*[F.col(f"`{name}`") for name in (keep or docs.columns)]).alias("doc")
    rows = docs.select(carried, F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = arrow_batch(compute(batch.column(1).to_pylist()), columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), *added.columns],
                                             names=["doc", *added.schema.names])

    schema = StructType([rows.schema["doc"], *StructType.fromDDL(columns).fields])
    return rows.mapInArrow(run, schema)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    It is then computed once, survives the loss of executors, and its size is
    known to the optimizer, which broadcasts it only below its threshold.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
