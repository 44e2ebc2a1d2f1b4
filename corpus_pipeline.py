"""From raw documents to packed training sequences, in five stages.

Each stage gets what the stage before it kept, and writes its own result, so a
run can be followed and resumed table by table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import decontamination, packing, simhash, substrings, tokens, toxicity
from clickpulse.llm.documents import staged
from clickpulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, null last.

    Ids may be null, repeated or shared by different texts, so rows are told
    apart by a number of their own. It is stored, as it would change if the
    rows were read in other parts; the rows' hashes keep the choice the same then.
    """
    numbered = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("hash"), "__row")
    groups = simhash.near_duplicates(numbered.withColumn("__key", key), "__key")
    dropped = groups.where("doc.__key.__row <> component_id.__row").select("doc.__key.__row")
    return numbered.join(dropped, "__row", "left_anti").select(docs.columns)


def cut_recurring_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that recur in the corpus; texts without any stay as they are."""
    found = substrings.remove_recurring_passages(docs).select("doc.*", "n_removed", F.col("kept").alias("__kept"))
    cut = F.col("n_removed") > 0
    return found.withColumns({"text": F.when(cut, F.col("__kept")).otherwise(F.col("text")),
                              "n_chars": F.when(cut, F.length("__kept").cast("long")).otherwise(F.col("n_chars"))}
                             ).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("items") == 0).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences, whose token ids are in ``ids``."""
    return packing.pack(packing.token_pieces(docs, tokens.read_tokenizer(), with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("recurring passages", cut_recurring_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
