"""Learnt models on held-out rows, page extraction, dialogue perspectives and the pipeline."""

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from clickpulse.llm import extraction, language_model, perspectives, toxicity

from tests.llm.conftest import table


def test_toxicity_is_recognised_in_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    marks = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, folder).join(marks, "doc_id").where("held_out").collect()
    hits = sum(r.predicted == r.toxic for r in rows)
    caught = [r.predicted for r in rows if r.toxic]
    assert hits / len(rows) > 0.97 and sum(caught) / len(caught) > 0.9


def test_rare_and_inflected_words_count_by_their_evidence():
    # made-up texts: a rare word and the forms of another occur in one class only, all others in both
    rng = np.random.default_rng(4)
    common = [f"{at}common" for at in range(400)]

    def texts(special):
        return [" ".join([*rng.choice(common, 20), word, *rng.choice(common, 20)]) for word in special]

    forms = [f"grumb{ending}" for ending in "abcdefgh"]
    vocabulary = toxicity.Vocabulary()
    toxic, ordinary = ([vocabulary.learn(toxicity.letter_words(text)) for text in texts(special)]
                       for special in (["snork"] * 20 + forms * 8, common[:84]))
    models = toxicity.ClassModels(toxic, ordinary, vocabulary)
    for word in ["snork", *forms, "grumbz"]:
        assert models.ratio([b"5common", word.encode(), b"6common"]) > 0.3
    assert abs(models.ratio([word.encode() for word in common])) < 0.01


def test_without_labels_nothing_is_toxic(spark, odd_texts):
    docs = table(spark, odd_texts)
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert toxicity.toxicity_model(docs, labels) is None
    scored = toxicity.score_toxicity(docs, None).collect()
    assert len(scored) == len(odd_texts) and {r.score for r in scored} == {0.0} and scored[0].doc.score == "own"


def _segmentations(word, pieces):
    """Every way to put a word together, by trying all of them."""
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in pieces:
            yield from ([word[:size], *rest] for rest in _segmentations(word[size:], pieces))


def test_lattice_sums_over_all_segmentations():
    pieces = {b" ": 0.1, b" a": 0.2, b"a": 0.1, b"b": 0.2, b"ab": 0.1, b" ab": 0.05, b"bba": 0.04, "é".encode(): 0.03,
              "aé".encode(): 0.02, b"c": 0.06}
    lattice = language_model.Lattice(pieces)
    words = [b"b", b"ab", b"abba", "abéaéb".encode(), b"c" * 30 + b"abbaab", b"cab" * 4 + b"c" * 40]
    counts = np.array([0, 2, 3, 1, 5, 1])
    total, used = [], dict.fromkeys(pieces, 0.0)
    for word, count in zip(words, counts):
        ways = [(way, math.prod(pieces[piece] for piece in way)) for way in _segmentations(b" " + word, pieces)]
        total.append(sum(chance for _, chance in ways))
        for way, chance in ways:
            for piece in way:
                used[piece] += count * chance / total[-1]
    assert np.allclose(lattice.log10(words), np.log10(total), rtol=1e-12)
    found = dict(zip(lattice.names, lattice.expected(words, counts)))
    assert all(math.isclose(found[piece], used[piece], abs_tol=1e-9) for piece in pieces)
    # Far below what a double can hold, and across any inner boundary.
    assert math.isclose(lattice.log10([b"c" * 5000])[0], -1 + 5000 * math.log10(0.06), rel_tol=1e-12)


def test_lattice_keeps_only_the_pieces_that_words_hold():
    names = [b" ", b" a", b"a", b"b", b"abab", b"c" * 20]
    words = [b" abab", b" cab", b" " + b"c" * 21]
    start, end, piece = language_model.Lattice(dict.fromkeys(names, 0.1))._pieces(words, np.array([len(word) for word in words]))
    found = sorted((at % 3, at // 3, until // 3, names[which]) for at, until, which in zip(start, end, piece))
    assert found == sorted((at, low, low + len(name), name) for at, word in enumerate(words) for name in names
                           for low in range(len(word)) if word.startswith(name, low))


def test_likelihoods_equal_plain_counts_and_sums(spark, odd_texts):
    docs = table(spark, odd_texts)
    train = docs.where("doc_id % 3 > 0")
    counts = language_model.word_counts(train)
    chances = language_model.fit_pieces(counts, language_model.read_pieces())
    assert math.isclose(sum(chances.values()), 1)
    lattice = language_model.Lattice({piece: chance for piece, chance in chances.items() if piece})
    seen = Counter()
    for at, text in enumerate(odd_texts):
        if at % 3:
            seen.update([*language_model._words(text), b""])
    assert {bytes(row.word): row.n for row in counts.collect()} == seen
    found = {row.doc.doc_id: row for row in language_model.score_documents(docs, counts, chances).collect()}
    for at, text in enumerate(odd_texts):
        words = language_model._words(text)
        row, tokens = found.pop(at), [*words, b""]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(word in seen for word in tokens))
        assert math.isclose(row.base_sum, sum(math.log10(seen[word] + 1) for word in tokens), rel_tol=1e-9)
        assert math.isclose(row.score, lattice.log10(words).sum() + math.log10(chances[b""]), rel_tol=1e-9)
    assert not found


def test_likelihoods_without_documents_or_training_rows(spark, odd_texts):
    docs, none = table(spark, odd_texts), table(spark, [])
    counts = language_model.word_counts(none)
    chances = language_model.fit_pieces(counts, language_model.read_pieces())
    assert language_model.score_documents(none, counts, chances).count() == 0
    rows = language_model.score_documents(docs, counts, chances).collect()
    assert len(rows) == len(odd_texts) and all(row.n_known == 0 == row.base_sum and row.score < 0 for row in rows)


def test_likelihoods_do_not_depend_on_which_words_are_shared(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    every = {r.doc_id: r for r in language_model.document_likelihoods(spark, folder).collect()}
    monkeypatch.setattr(language_model, "SHARED_WORDS", 50)
    few = {r.doc_id: r for r in language_model.document_likelihoods(spark, folder).collect()}
    assert every.keys() == few.keys()
    for doc, row in every.items():
        assert (row.n_tokens, row.n_known) == (few[doc].n_tokens, few[doc].n_known)
        assert math.isclose(row.score, few[doc].score, rel_tol=1e-6)
        assert math.isclose(row.base_score, few[doc].base_score, rel_tol=1e-9)


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    # a made-up page
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">Accept?</div>
    <main><h1>A &amp; B</h1><div class=ad>Buy</div><p>First   long paragraph of the text,<br>with <b>words</b>.
    <p>Short.</p><form>Name <input></form><blockquote>A quotation that is long enough to count.</blockquote></main>
    <aside>Most read</aside><section id="comments"><p>A very long comment by a reader, with many words in it.</p></section>
    <footer>&copy; Site</footer></body></html>"""
    assert extraction.main_text(page) == ("A & B\nFirst long paragraph of the text, with words.\nShort.\n"
                                          "A quotation that is long enough to count.")
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>"), (4, "plain text"), (5, "<p>a" * 5000)], "text int, html string")
    found = {r.doc.text: r.text for r in extraction.extract_main_text(rows).collect()}
    assert found == {1: "", 2: "", 3: "", 4: "plain text", 5: "\n".join(["a"] * 5000)}


def test_a_long_section_does_not_displace_the_rest_of_the_article():
    # made-up pages
    long = "".join(f"<p>Paragraph {at} of the longest section, with many words in it.</p>" for at in range(40))
    for around in ("article", "div"):
        for part in ("section", "ul", "blockquote"):
            page = (f"<body><div><a href=/>Home</a></div><{around}><h1>Title</h1><p>An introduction of a few words.</p>"
                    f"<{part}>{long}</{part}><section><h2>More</h2><p>Another section, which is short.</p></section></{around}>")
            lines = extraction.main_text(page).split("\n")
            assert lines[:2] == ["Title", "An introduction of a few words."] and len(lines) == 44
            assert lines[-1] == "Another section, which is short."


def test_marks_on_a_wrapper_do_not_remove_the_article():
    # made-up pages
    text = "<p>A paragraph of the article, with some words.</p><p>Another paragraph of the article.</p>"
    comments = "<div id=comments><article class=comment><p>" + "A long comment by a reader. " * 20 + "</p></article></div>"
    expected = "A paragraph of the article, with some words.\nAnother paragraph of the article."
    for name in ("content has-sidebar", "post comments-open"):
        assert extraction.main_text(f"<body><div class='{name}'>{text}</div></body>") == expected
        assert extraction.main_text(f"<div class='{name}'><article>{text}</article>{comments}</div>") == expected
    assert extraction.main_text(f"<div class=post>{text}</div>{comments}") == expected


def test_every_participant_gets_a_side(spark):
    # made-up turns
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"),
             (None, None, None, "alone"), (2, 0, "ann", "a"), (2, 9, "ann", "b")]
    rows = perspectives.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), part_turns=5).collect()
    found = {(r.conv_id, r.speaker, r.part): r for r in rows}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (None, "unnamed", 0), (2, "ann", 0), (2, "ann", 1)}
    side = found[1, "ann", 0]
    assert side.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\n<|end|>\n"
                         "<|assistant|>\nBye<|end|>\n")
    assert [side.text[s.start:s.end] for s in side.spans] == ["Hi<|end|>\n", "Bye<|end|>\n"]


def test_one_row_of_each_near_duplicate_group_is_kept(spark):
    # made-up rows: delivered twice, without ids, and different texts with one id
    texts = [" ".join(f"{name}{at}" for at in range(50)) for name in "abcde"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2]), (3, texts[2]),
            (3, texts[3]), (None, texts[3]), (3, texts[4]), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(row) for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, texts[0]), (None, texts[1]), (2, texts[2]), (3, texts[3]), (3, texts[4]),
                                            (None, None)], key=str)


def test_pipeline_decisions_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        path = f"{spark.sparkContext.getCheckpointDir()}/{name.replace(' ', '-')}"
        docs.write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("ids IS NULL OR length(ids) <> 4 * length").isEmpty()
    assert packed.select("doc_id").distinct().count() == before
