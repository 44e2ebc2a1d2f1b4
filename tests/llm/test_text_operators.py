"""Operators on documents against brute-force versions, over odd rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from clickpulse.llm import decontamination, documents, packing, quality, shards, simhash, substrings, tokens
from clickpulse.session import fresh_dir

from tests.llm.conftest import SCHEMA, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _covered(words, size, hit):
    inside = set()
    for start in range(len(words) - size + 1):
        if hit(tuple(words[start:start + size])):
            inside.update(range(start, start + size))
    return inside


def test_benchmark_passages_match_a_full_search(spark, odd_texts, monkeypatch):
    items = [(1, "w5 w6 w7 W8 w9-w10 w11 w12 w13 w14 w15"), (2, "one"), (2, "one"), (3, None), (4, ""),
             (None, "q q q"), (5, "absent words only here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    patterns = {}
    for item, text in items:
        words = word.findall(_lower(text))
        size = min(10, len(words))
        for start in range(len(words) - size + 1) if size else ():
            patterns.setdefault(tuple(words[start:start + size]), set()).add("" if item is None else str(item))
    expected = {}
    for doc, text in enumerate(odd_texts):
        words, hit, owners = word.findall(_lower(text)), set(), set()
        for size in {len(pattern) for pattern in patterns}:
            hit |= _covered(words, size, patterns.__contains__)
            owners.update(*(patterns.get(tuple(words[at:at + size]), ()) for at in range(len(words))))
        expected[doc] = (len(words), sorted(hit), sorted(owners))
    for block in (1 << 20, 20):  # all at once, and in several passes
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = decontamination.find_benchmark_passages(table(spark, odd_texts), benchmark)
        assert {r.doc.doc_id: (r.n_words, sorted(r.hit_words), sorted(r.items)) for r in found.collect()} == expected
    none = decontamination.find_benchmark_passages(table(spark, odd_texts), benchmark.limit(0))
    assert all(not r["items"] for r in none.collect())


def test_recurring_passages_match_a_full_count(spark, odd_texts):
    texts = odd_texts + [odd_texts[-3]]
    split = [WORD.findall(text or "") for text in texts]
    counts = Counter(tuple(words[at:at + 35]) for words in split for at in range(len(words) - 34))
    expected = {}
    for doc, words in enumerate(split):
        gone = _covered(words, 35, lambda window: counts[window] > 1)
        expected[doc] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    found = substrings.remove_recurring_passages(table(spark, texts))
    assert {r.doc.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    def fingerprint(text):
        words = WORD.findall(_lower(text))
        runs = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in odd_texts]
    root = list(range(len(prints)))
    for _ in prints:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    found = simhash.near_duplicates(table(spark, odd_texts)).collect()
    assert {r.doc.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == dict(enumerate(zip(prints, root)))


def test_links_join_a_chain_of_fingerprints(spark):
    chain = [0, 3, 15, 63, 255, 1 << 62, (1 << 62) | 1, 0x5555 << 20]
    rows = spark.createDataFrame([(value,) for value in chain], "fingerprint long")
    roots = {r.node: r.root for r in simhash.smallest_reachable(simhash.fingerprint_links(rows)).collect()}
    assert roots == {0: 0, 3: 0, 15: 0, 63: 0, 255: 0, 1 << 62: 0, (1 << 62) | 1: 0}


def test_statistics_match_a_plain_count(odd_texts):
    for text in odd_texts + ["a b\n\na b\r\n| a b |\na b", "x " * 30]:
        words = WORD.findall(text or "")
        counts = Counter(tuple(words[at:at + 8]) for at in range(len(words) - 7))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert quality.text_statistics(text) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(_covered(words, 8, lambda window: counts[window] > 1)))


def test_outliers_are_rejected_and_usual_texts_kept(spark):
    rng = np.random.default_rng(3)
    usual = [" ".join(f"w{n}" for n in rng.integers(0, 10_000, 80)) for _ in range(300)]
    junk = ["###% ".join(f"w{n}" for n in rng.integers(0, 10_000, 80)) for _ in range(30)]
    rows = quality.quality_verdicts(table(spark, usual + junk + [None, "short"])).collect()
    assert len(rows) == 332
    assert {r.doc.doc_id for r in rows if not r.kept} == set(range(300, 332))
    assert quality.quality_verdicts(table(spark, [])).count() == 0


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer()


def test_word_by_word_ids_equal_those_of_whole_texts(definition, odd_texts):
    texts = odd_texts + ["it's <|endoftext|>x İSTANBUL ΣΑΣ é ́a", "a　b​c 12'll"]
    encoder = tokens.WordEncoder(definition, limit=50)
    whole = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == whole


def test_shards_give_back_every_text(spark, definition, odd_texts):
    docs = table(spark, odd_texts).union(spark.createDataFrame([(None, "no id", "en", "web", 5, "own"),
                                                                (3, "same id", "en", "web", 7, "own")], SCHEMA))
    listed = shards.write_shards(docs, fresh_dir(spark, "shards"), definition)
    encoder, expected, start = tokens.WordEncoder(definition), [], 0
    for key, text in sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect())):
        ids = np.append(next(encoder.encode([text])), 2).astype("<u4")
        expected.append((None if key < 0 else key, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, shards.read_shards(listed).collect()), key=lambda row: row[1]) == expected
    for row in listed.collect():
        shard = shards.Shard(row.path)
        assert (shard.find(np.arange(10**6, 10**6 + 500)) == -1).all()  # keys that it doesn't hold


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64)
    slots = shards.find_slots(shards.build_levels(keys), keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))


def test_packed_pieces_fill_sequences_without_gaps(spark, definition, odd_texts):
    packed = packing.pack(packing.token_pieces(table(spark, odd_texts), definition, with_ids=True)).collect()
    sequences, texts = {}, {}
    for row in packed:
        assert len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        texts.setdefault(row.doc_id, []).append((row.start, bytes(row.ids)))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [start for start, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    encoder = tokens.WordEncoder(definition)
    for doc, ids in enumerate(encoder.encode(odd_texts)):
        assert b"".join(part for _, part in sorted(texts[doc])) == np.append(ids, 1).astype("<u4").tobytes()
    assert packing.pack(packing.token_pieces(table(spark, []), definition)).count() == 0


def test_sequence_plans_are_close_to_the_least_possible():
    lengths = np.clip(np.random.default_rng(2).lognormal(6, 1.2, 20_000).astype(int) + 1, 1, 4096)
    plan = packing.plan_sequences(dict(Counter(lengths.tolist())))
    placed = Counter()
    for pieces, times in plan:
        assert sum(pieces) <= 4096
        placed.update({length: copies * times for length, copies in Counter(pieces).items()})
    assert placed == Counter(lengths.tolist())
    assert sum(times for _, times in plan) <= -(-lengths.sum() // 4096) * 1.002 + 1


def test_rolling_hashes_tell_windows_apart():
    words = [b"a", b"b"] * 40
    for size in (1, 7, 18, 35):
        keys = documents.rolling_hashes(documents.word_hashes(words), size)
        assert len(keys) == len(words) - size + 1 and len(set(keys.tolist())) == 2
    assert len(documents.rolling_hashes(documents.word_hashes(words[:3]), 4)) == 0


def _fewest(pieces, capacity):
    """The exact minimum of sequences, by trying all places."""
    best = len(pieces)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(pieces):
            best = len(rooms)
            return
        for room in {room for room in rooms if room >= pieces[at]}:
            rest = list(rooms)
            rest.remove(room)
            place(at + 1, [*rest, room - pieces[at]])
        place(at + 1, [*rooms, capacity - pieces[at]])

    place(0, [])
    return best


def test_plans_need_hardly_more_than_the_fewest_sequences():
    def needed(histogram, capacity):
        return sum(times for _, times in packing.plan_sequences(histogram, capacity))

    # None of these lengths add up to a full sequence.
    assert needed({2064: 120, 1062: 120, 1042: 120, 982: 240}, 4096) == 180
    random.seed(4)
    over = []
    for _ in range(100):
        pieces = sorted(random.choices([3, 5, 7, 11, 13, 17, 20, 23], k=random.randrange(1, 11)), reverse=True)
        over.append(needed(dict(Counter(pieces)), 40) - _fewest(pieces, 40))
    assert min(over) == 0 and max(over) <= 1 and sum(over) <= 3
