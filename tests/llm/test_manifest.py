"""The manifest against a plain recomputation, and what it says of altered rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clickpulse.llm.manifest import build_manifest, fold, proof_digest, row_digest

COLUMNS = "doc_id bigint, source string, text string, steps string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The top digest, and each node's siblings from below."""
    paths, members = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(low, min(low + 16, len(nodes))) for low in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                step = ("".join(nodes[run.start:at]), "".join(nodes[at + 1:run.stop]))
                for member in members[at]:
                    paths[member].append(step)
        members = [[member for at in run for member in members[at]] for run in runs]
        nodes = [_hash(*nodes[run.start:run.stop]) for run in runs]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], _leaf(*row[:3])))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[name], key=lambda r: (r[0], r[1] or 0, r[2]))]) for name in order]
    root, upper = _tree([top for top, _ in trees])
    found = []
    for name, (top, paths), above in zip(order, trees, upper):
        for (_, doc_id, leaf), path in zip(sorted(groups[name], key=lambda r: (r[0], r[1] or 0, r[2])), paths):
            found.append((doc_id, leaf, top, root, _hash(*[side for step in path + above for side in step])))
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a group of three levels, groups of 1, 16 and 17, null and repeated ids, null and repeated texts."""
    sizes = {"big": 300, "one": 1, "full": 16, "over": 17, None: 3, "ä": 2}
    made = [(at, name, f"Text {at}", "own") for name, size in sizes.items() for at in range(size)]
    return made + [(None, "over", "x", None), (None, "over", "x", None), (5, "big", None, "y"), (7, "big", "", "y")]


def _manifest(spark, rows, parts=3, **options):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(parts)
    return build_manifest(docs, row_digest(F.col("doc_id"), F.col("source"), F.col("text")), **options)


def test_equals_a_plain_recomputation(spark, rows):
    got = _manifest(spark, rows).select("doc.doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps"))).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_expected(rows), key=repr)


def test_every_row_leads_to_the_root_and_an_altered_one_does_not(spark, rows):
    found = _manifest(spark, rows, parts=7)
    assert found.where(fold(F.col("leaf"), F.col("steps")) != F.col("root")).isEmpty()
    other = row_digest(F.col("doc.doc_id"), F.col("doc.source"), F.concat("doc.text", F.lit(" ")))
    assert found.where("doc.text is not null").where(fold(other, F.col("steps")) == F.col("root")).isEmpty()


def test_single_rows_and_empty_tables(spark):
    alone = _manifest(spark, [(1, "a", "t", None)]).first()
    assert alone.leaf == alone.subroot == alone.root == _leaf(1, "a", "t") and alone.steps == []
    assert _manifest(spark, []).collect() == []


def test_lengths_tell_values_apart(spark):
    row = spark.sql("select '1:a' a, '' b, 'a' c, cast(null as string) d, '-' e")
    leaves = row.select(*[row_digest(*map(F.col, pair)) for pair in ("ab", "ba", "cd", "ce", "dc", "ec")]).first()
    assert len(set(leaves)) == 6
