"""Fingerprints, anchors and groups against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import xxhash

from tabforge.llm import repeated_passages, simhash
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], most=4):
    least = dict(zip(prints, prints))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= most and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_fingerprint_of_odd_texts():
    rng = random.Random(1)
    for text in [*ODD_TEXTS, prose(rng, 3), prose(rng, 4), prose(rng, 900)]:
        assert int.from_bytes(simhash.text_fingerprint(text), "big") == plain_fingerprint(text)


def test_some_block_pair_holds_at_most_one_of_four_changes():
    for blocks in itertools.combinations_with_replacement(range(5), 4):
        assert min(sum(blocks.count(b) for b in pair) for pair in simhash.BLOCK_PAIRS) <= 1


def test_linked_fingerprints_meet_at_a_home():
    rng = random.Random(2)
    for _ in range(60):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        prints = np.array([a, b], dtype=np.uint64).view(np.int64)
        seen = {}
        for anchor, p, home in zip(*(x.tolist() for x in simhash.anchor_visits(prints))):
            seen.setdefault(anchor, {}).setdefault(p, set()).add(home)
        assert any(len(x) == 2 and any(True in h for h in x.values()) for x in seen.values())


def grouped(spark, texts, **kw):
    rows = simhash.near_duplicates(documents(spark, texts), **kw).collect()
    return {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in rows}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = prose(rng, 120).split()
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    want = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    components = plain_components(want)
    assert grouped(spark, texts) == {i: (want[i], components[i]) for i in want}


def test_crowded_anchors_are_dealt_out_without_losing_links(spark, monkeypatch):
    rng = random.Random(4)
    base = prose(rng, 60).split()
    texts = []
    for _ in range(120):
        copy = list(base)
        copy[rng.randrange(len(copy))] = prose(rng, 1)
        texts.append(" ".join(copy))
    whole = grouped(spark, texts)
    monkeypatch.setattr(simhash, "PART_HOMES", 5)
    monkeypatch.setattr(simhash, "BLOCK_PAIRS_AT_ONCE", 64)
    assert grouped(spark, texts) == whole
    monkeypatch.setattr(simhash, "VISITORS_AT_ONCE", 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert grouped(spark, texts) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    components = plain_components({i: p for i, (p, _) in whole.items()})
    assert {i: c for i, (_, c) in whole.items()} == components


def test_empty_and_repeated_rows(spark):
    assert grouped(spark, []) == {}
    docs = documents(spark, ["same text here"] * 2)
    rows = simhash.near_duplicates(docs.unionByName(docs)).collect()
    assert len(rows) == 4 and {r["component_id"] for r in rows} == {0}


def test_columns_named_like_those_of_the_operators_stay(spark):
    rows = [(1, "a b c", 5, "x", 0), (2, "a b c", 6, "y", 0), (3, None, 7, None, 0)]
    names = [simhash._TEXT_HASH, repeated_passages._ROW, "_repeats_of_text"]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {names[0]} int, {names[1]} string, {names[2]} int")
    for result, count in ((simhash.keep_one_of_each(docs), 2), (repeated_passages.remove_repeats(docs), 3)):
        assert result.columns == docs.columns
        kept = {tuple(r) for r in result.collect()}
        assert len(kept) == count and kept <= set(rows)


def test_different_documents_with_one_id_all_stay(spark):
    rng = random.Random(5)
    a, b, c, d = (prose(rng, 100) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, a), (3, c), (4, c), (4, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (1, b), (3, c), (4, d), (None, a)], key=str)
