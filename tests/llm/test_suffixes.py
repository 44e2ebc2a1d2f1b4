"""Suffix arrays against plain sorting, and removal of recurring strings against a count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm import suffixes
from tests.llm.conftest import table


@pytest.mark.parametrize("letters,size", [("ab", 3000), ("a", 700), ("abcdefgh ", 5000), ("x", 1)])
def test_suffix_array_and_common_prefixes(letters, size):
    random.seed(1)
    text = "".join(random.choices(letters, k=size))
    text = (text + text[:size // 3]).encode()
    order = suffixes.suffix_array(np.frombuffer(text, np.uint8), 40)
    heads = [text[at:at + 40] for at in order]
    assert sorted(order.tolist()) == list(range(len(text))) and heads == sorted(heads)
    shared = suffixes.common_prefixes(np.frombuffer(text, np.uint8), order, 40, lanes=7)
    for at in range(1, len(text)):
        one, other = heads[at - 1], heads[at]
        same = next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
        assert min(shared[at], 40) == same


def _expected(texts, window):
    data = [(text or "").encode() for text in texts]
    counts = Counter(one[at:at + window] for one in data for at in range(len(one) - window + 1))
    for at, one in enumerate(data):
        gone = [False] * len(one)
        for start in range(len(one) - window + 1):
            if counts[one[start:start + window]] > 1:
                gone[start:start + window] = [True] * window
        runs = sum(now and not before for before, now in zip([False, *gone], gone))
        yield at, len(one), sum(gone), runs, bytes(byte for byte, out in zip(one, gone) if not out)


@pytest.mark.parametrize("window", [50, 200])
def test_removal_equals_a_count_of_all_windows(spark, odd_texts, monkeypatch, window):
    monkeypatch.setattr(suffixes, "PIECE", 301)
    random.seed(window)
    texts = [text[:4000] if text else text for text in odd_texts] + ["é" * 300, "ab" * 200, "z" * 199, "z" * 200]
    shared = "".join(random.choices("abcdefgh é\n", k=900))
    texts += [shared[low:low + random.randrange(100, 700)] + str(low) for low in range(0, 400, 23)]
    got = suffixes.remove_recurring_strings(table(spark, texts).repartition(3), window).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*row[:4], bytes(row[4])) for row in got) == list(_expected(texts, window))


def test_repeated_rows_and_empty_tables(spark):
    assert suffixes.remove_recurring_strings(table(spark, [])).collect() == []
    rows = table(spark, ["".join(map(str, range(200)))])
    assert [row.n_removed for row in suffixes.remove_recurring_strings(rows.union(rows)).collect()] == [490, 490]
    assert suffixes.remove_recurring_strings(rows).first().n_removed == 0
