"""Quality rules: fixed limits, then outliers among texts of the same language and source.

What is usual for a group is estimated by the minimum covariance determinant:
the centre and scatter of those three quarters of its texts that lie closest
together, so that junk cannot shift them. First estimates come from random
blocks of a group, as the method's fast form does for large samples; they are
then improved over all of the group's rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.documents import annotate, rolling_hashes, spaced_words, staged, word_hashes
from clickpulse.sources.tables import read_table

REPEAT_WINDOW = 8
_SYMBOLS = "#*$%&|<>"
# Mean word length, symbols, repeated lines and repeated words, each as a share on a scale that evens it out.
FEATURES = ["word_length", "symbols", "dup_lines", "repeats"]
# Spreads below these are not told apart, so a group of uniform texts does not reject slight differences.
LEAST_SPREAD = np.array([0.08, 0.25, 0.3, 0.12])
COVERED = 0.75
# Scale of the covered part of a normal sample in four dimensions, and the square distance that 1 in 100,000 exceeds.
CONSISTENCY = 1.6
CUTOFF = 28.5
LEAST_ROWS = 60
BLOCK_ROWS = 2000
STEPS = 2


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated 8-word windows."""
    words = spaced_words(text)
    if not words:
        return 0, 0, sum(map((text or "").count, _SYMBOLS)), 0, 0
    chars = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    keys = rolling_hashes(word_hashes(words), REPEAT_WINDOW)
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1) if len(keys) else np.zeros(0, int)
    edges = np.zeros(len(words) + 1, np.int32)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return (len(words), chars, sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)),
            int(np.count_nonzero(np.cumsum(edges))))


def _scatter(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centre = rows.mean(0)
    return centre, (rows - centre).T @ (rows - centre) / len(rows) * CONSISTENCY + np.diag(LEAST_SPREAD ** 2)


def _distances(rows: np.ndarray, centre: np.ndarray, scatter: np.ndarray) -> np.ndarray:
    apart = rows - centre
    return np.einsum("ij,jk,ik->i", apart, np.linalg.inv(scatter), apart)


def densest_part(rows: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Determinant, centre and scatter of the closest ``COVERED`` share of the rows.

    Starts from the rows nearest to the medians, and from a few random rows;
    each step keeps the rows nearest to the last estimate.
    """
    held = max(len(FEATURES) + 1, int(np.ceil(COVERED * len(rows))))
    random = np.random.default_rng(len(rows))
    spread = np.median(np.abs(rows - np.median(rows, 0)), 0) + LEAST_SPREAD
    starts = [np.argsort((((rows - np.median(rows, 0)) / spread) ** 2).sum(1))[:held // 2 + 1]]
    starts += [random.choice(len(rows), min(len(rows), len(FEATURES) + 1), replace=False) for _ in range(5)]
    found = []
    for chosen in starts:
        for _ in range(20):
            estimate = _scatter(rows[chosen])
            nearest = np.argsort(_distances(rows, *estimate), kind="stable")[:held]
            if set(nearest) == set(chosen):
                break
            chosen = nearest
        estimate = _scatter(rows[chosen])
        found.append((float(np.linalg.det(estimate[1])), *estimate))
    return min(found, key=lambda one: one[0])


def _square_distance() -> Column:
    """Mahalanobis distance, squared, of the features from ``centre`` by the flat matrix ``inverse``."""
    apart = [F.col(name) - F.col("centre")[at] for at, name in enumerate(FEATURES)]
    return sum((apart[i] * apart[j] * F.col("inverse")[i * len(apart) + j]
                for i in range(len(apart)) for j in range(len(apart))), F.lit(0.0))


def group_estimates(rows: DataFrame) -> DataFrame:
    """``centre`` and ``inverse`` for each ``family`` of rows that have the features and ``family_rows``."""
    size = len(FEATURES)
    columns = "family string, determinant double, centre array<double>, inverse array<double>"

    def first(block: pd.DataFrame) -> pd.DataFrame:
        determinant, centre, scatter = densest_part(block[FEATURES].to_numpy(float))
        return pd.DataFrame([(block.family.iloc[0], determinant, centre, np.linalg.inv(scatter).ravel())],
                            columns=["family", "determinant", "centre", "inverse"])

    blocks = F.ceil(F.col("family_rows") / BLOCK_ROWS)
    candidates = (rows.withColumn("block", F.floor(F.rand(11) * blocks)).groupBy("family", "block")
                  .applyInPandas(first, columns))
    estimates = staged(candidates.groupBy("family").agg(
        F.min_by(F.struct("centre", "inverse"), "determinant").alias("best")).select("family", "best.*"), "estimates")

    def improved(batches):
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                centre = np.array(row.means)
                products = np.array(row.products).reshape(size, size)
                scatter = (products - np.outer(centre, centre)) * CONSISTENCY + np.diag(LEAST_SPREAD ** 2)
                out.append((row.family, centre, np.linalg.inv(scatter).ravel()))
            yield pd.DataFrame(out, columns=["family", "centre", "inverse"])

    for _ in range(STEPS):
        measured = rows.join(estimates, "family").select("family", *FEATURES, _square_distance().alias("far"))
        limits = measured.groupBy("family").agg(F.percentile_approx("far", COVERED, 1000).alias("limit"))
        moments = measured.join(limits, "family").where("far <= limit").groupBy("family").agg(
            F.array(*[F.avg(name) for name in FEATURES]).alias("means"),
            F.array(*[F.avg(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES]).alias("products"))
        estimates = staged(moments.mapInPandas(improved, "family string, centre array<double>, inverse array<double>"),
                           "estimates")
    return estimates


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics and verdict per document: ``doc`` (id, lang, source), the counts, ``base_failed``, ``far`` and ``kept``.

    Texts fail the fixed limits with fewer than 20 words, or more than 30 % of
    words in repeated 8-word windows; the others are judged by their distance
    from what is usual. Sources with few texts are judged together by language,
    null being a language and a source like any other, and what is then still
    few together as one; fewer than ``LEAST_ROWS`` in all are kept.
    """
    counted = annotate(docs, lambda texts: map(text_statistics, texts),
                       "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint",
                       text=text, keep=[id_column, "lang", "source"])
    rows = staged(counted.withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")), "texts")
    judged = rows.where("NOT base_failed")
    lang, source = (F.coalesce(F.to_json(F.struct(F.col(f"doc.{name}"))), F.lit("")) for name in ("lang", "source"))
    sizes = judged.groupBy(lang.alias("lang"), source.alias("source")).agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("family", F.when(F.col("n") >= LEAST_ROWS, F.concat("lang", "source")).otherwise(F.col("lang")))
    by_family = sizes.groupBy("family").agg(F.sum("n").alias("family_rows"))
    sizes = sizes.join(by_family, "family").withColumn(
        "family", F.when(F.col("family_rows") >= LEAST_ROWS, F.col("family")).otherwise(F.lit("rest")))
    sizes = staged(sizes.select("lang", "source", "family", "n"), "families")
    totals = sizes.groupBy("family").agg(F.sum("n").alias("family_rows"))
    families = staged(sizes.drop("n").join(totals, "family"), "families")
    features = {"word_length": F.log(F.col("word_chars") / F.col("n_words")),
                "symbols": F.log1p(100 * F.col("n_symbols") / F.col("word_chars")),
                "dup_lines": F.log1p(100 * F.col("n_dup_lines") / F.col("n_words")),
                "repeats": F.sqrt(F.col("n_repeat_words") / F.col("n_words"))}
    measured = judged.withColumns({"lang": lang, "source": source}).join(families, ["lang", "source"]).withColumns(features)
    estimates = group_estimates(measured.where(F.col("family_rows") >= LEAST_ROWS).select("family", "family_rows", *FEATURES))
    verdicts = measured.join(estimates, "family", "left").withColumn("far", _square_distance())
    columns = ["doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return verdicts.select(*columns, "far", (F.coalesce("far", F.lit(0.0)) <= CUTOFF).alias("kept")).union(
        rows.where("base_failed").select(*columns, F.lit(None).cast("double"), F.lit(False)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its statistics, whether it fails the fixed limits, and whether it is kept."""
    return quality_verdicts(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "far")
