"""Alignment of two tokenizers, against a plain version that encodes whole texts and compares all tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm.alignment import _Parts, aligned_links, read_tokenizers, token_groups
from tests.llm.conftest import table


def _byte_values():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [code for code in range(256) if code not in plain]
    return {chr(code): code for code in plain} | {chr(256 + at): code for at, code in enumerate(others)}


@pytest.fixture(scope="module")
def encode():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values = _byte_values()

    def both(text):
        if not text:
            return [], []
        found = one.encode(" " + text, add_special_tokens=False)
        left = [(at, bytes(values[c] for c in token)) for at, token in zip(found.ids, found.tokens)]
        right = []
        for at in other.encode(text):
            piece = other.id_to_piece(at)
            right.append((at, bytes([int(piece[3:5], 16)]) if other.is_byte(at) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        return (left, right) if all(b"".join(b for _, b in side) == whole for side in (left, right)) else ([], [])

    return both


def _groups(left, right):
    def ends(side):
        total, found = 0, []
        for _, part in side:
            total += len(part)
            found.append(total)
        return found

    one, other = ends(left), ends(right)
    cuts = sorted(set(one) & set(other))
    return [([left[at][0] for at, end in enumerate(one) if low < end <= high],
             [right[at][0] for at, end in enumerate(other) if low < end <= high])
            for low, high in zip([0, *cuts], cuts)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, odd spaces, foreign scripts, tokenizer marks, repeats, and random characters."""
    random.seed(3)
    letters = "ab  \n\t.,'1é漢字ß▁\x00\x1f\x85　😀<s>"
    made = [None, "", " ", "  ", "a  b ", "it's 12,345 words", "it's 12,345 words", "漢字かな交じり文 です", "<|endoftext|> <s> </s>",
            "a▁b", "tab\x1f x\x85 y", "x" * 300, "QmFzZTY0 " + "kJ8f" * 60]
    return made + ["".join(random.choices(letters, k=random.randrange(40))) for _ in range(60)]


def test_reports_equal_the_plain_version(spark, encode, texts):
    groups = [_groups(*encode(text)) for text in texts]
    counts = Counter(pair for found in groups for pair in {(a, b) for one, other in found for a in one for b in other})
    best = {}
    for (a, _), count in counts.items():
        best[a] = max(best.get(a, 0), count)
    expected = []
    for at, found in enumerate(groups):
        links = [(a, b) for one, other in found for a in one for b in other]
        line = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, other)) for one, other in found)
        expected.append((at, sum(len(one) for one, _ in found), sum(len(other) for _, other in found), len(found),
                         len(links), sum(counts[link] == best[link[0]] for link in links),
                         sum(counts[link] for link in links),
                         hashlib.sha256(line.encode()).hexdigest() if line else ""))
    got = aligned_links(table(spark, texts).repartition(3), read_tokenizers()).select(
        "doc.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert sorted(map(tuple, got)) == expected


def test_groups_hold_the_tokens_in_order(spark, encode, texts):
    got = {row.doc.doc_id: row for row in token_groups(table(spark, texts), read_tokenizers()).collect()}
    for at, text in enumerate(texts):
        found = _groups(*encode(text))
        assert got[at].a_ids == [a for one, _ in found for a in one] and got[at].b_ids == [b for _, other in found for b in other]
        assert got[at].a_sizes == [len(one) for one, _ in found] and got[at].b_sizes == [len(other) for _, other in found]


def test_parts_keep_their_ids_in_one_row_also_after_a_fresh_start(encode):
    parts = _Parts(*read_tokenizers(), limit=3)
    for words in (["one,", "Zürich"], ["one,", "it's", "漢字"], ["later", "Zürich"]):
        parts.learn(set(words))
        numbers = np.array([parts[word] for word in words])
        for side in (0, 1):
            expected = [[at for at, _ in encode(word)[side]] for word in words]
            ids, sizes = parts.ids_of(side, numbers)
            assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))
    assert len(parts) == 2


def test_empty_table(spark):
    assert aligned_links(table(spark, []), read_tokenizers()).collect() == []
    assert aligned_links(table(spark, [None, ""]), read_tokenizers()).where("n_a + n_links > 0").isEmpty()
