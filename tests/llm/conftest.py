import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                     StructField("lang", StringType()), StructField("source", StringType()),
                     StructField("n_chars", LongType()), StructField("score", StringType())])


def table(spark, texts):
    """Documents with ids from 0, and a column whose name an operator gives to its own result."""
    return spark.createDataFrame([(at, text, "en" if at % 2 else None, "web", len(text or ""), "own")
                                  for at, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, repeated, very long, and with copies and shared passages."""
    random.seed(5)
    words = ["ab", "Ba", "cé", "D,", "e.g.", "føø", "x1", "Zz", "q", "lo"]

    def prose(count):
        return " ".join(random.choices(words, k=count))

    passage = " ".join(f"w{at}" for at in range(60))
    texts = [None, "", " \n\t", "one", "one", prose(30_000), "tab\x1fbed\x85   word", prose(40), prose(40)]
    texts += [prose(20) + "\n" + passage + " " + prose(15 + at) for at in range(6)]
    texts += [passage + " " + passage, texts[7], texts[7] + " more"]
    return texts
