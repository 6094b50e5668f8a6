"""Fingerprints, BK-trees and near-duplicate components against plain versions."""

import random

import pytest
from xxhash import xxh64_intdigest

from rillet.llm import simhash
from rillet.llm.components import component_roots


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n\t", "one", "One TWO", "a b c", "a b c a b c a b c d", "é É ß 漢 字 x", "a\x1cb c d"])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_missing_text_has_the_fingerprint_zero():
    assert simhash.fingerprint(None) == 0


def test_tree_finds_all_members_within_the_radius():
    rng = random.Random(1)
    base = rng.getrandbits(64)
    members = list({base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) for _ in range(300)})
    tree = simhash.BKTree()
    for fp in members:
        tree.add(fp)
    for radius in (0, 1, 2, 5):
        found = tree.within(base, radius)
        assert sorted(found) == sorted(fp for fp in members if (fp ^ base).bit_count() <= radius)


def plain_components(fps: list[int], radius: int) -> set[frozenset[int]]:
    groups = []
    for fp in fps:
        near = [g for g in groups if any((fp ^ x).bit_count() <= radius for x in g)]
        groups = [g for g in groups if g not in near] + [{fp}.union(*near)]
    return {frozenset(g) for g in groups if len(g) > 1}


def test_links_join_what_is_close_also_when_shards_are_split(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fps = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for c in centres for _ in range(60)}
    rows = spark.createDataFrame([(simhash._signed(fp),) for fp in fps], "fp long")
    links = simhash.near_links(rows, radius=2, shard_limit=5)
    found = {}
    for node, root in component_roots(links).collect():
        found.setdefault(root, set()).add(node & 0xFFFFFFFFFFFFFFFF)
    assert {frozenset(g) for g in found.values()} == plain_components(sorted(fps), 2)


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(101, 130)] + [(5, 4), (7, 7), (200, 199)]
    found = dict(component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {x: 100 for x in range(100, 130)} | {199: 199, 200: 199}


def test_no_links_give_no_components(spark):
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_documents(spark):
    rows = [(7, "same words in here", 1), (3, "same  WORDS in here", 2), (None, "same words in here", 3), (9, None, 4),
            (8, " ", 5), (8, " ", 5), (1, "another text that has nothing to do with it", 6), (None, "alone with itself", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    found = sorted(simhash.near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert found == sorted([(7, 3), (3, 3), (None, 3), (9, 8), (8, 8), (8, 8), (1, 1), (None, None)], key=str)


def test_one_document_of_each_group_stays(spark):
    rows = [(7, "same words in here", "x"), (3, "same words in here", "y"), (5, "quite another text", None),
            (5, "quite another text", None), (None, "same words in here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.without_near_duplicates(docs).count() == 0
