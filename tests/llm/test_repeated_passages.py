"""Removed bytes against a search for every string of the passage length."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabforge.llm import repeated_passages as rp
from tests.llm.rows import ODD_TEXTS, documents, prose

SIZE = rp.PASSAGE_BYTES


def plain(texts):
    raws = [(t or "").encode() for t in texts]
    counts = Counter(r[i : i + SIZE] for r in raws for i in range(len(r) - SIZE + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - SIZE + 1):
            if counts[r[i : i + SIZE]] > 1:
                gone[i : i + SIZE] = b"\1" * SIZE
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone) if not g)))
    return out


def plain_in_passages(texts, words=51):
    """Bytes in repeated strings of ``SIZE`` bytes or between the first and last of ``words`` repeated words."""
    raws = [(t or "").encode() for t in texts]
    found = [list(re.finditer(rb"[^ \t-\r]+", r)) for r in raws]
    lists, size = [[w.group() for w in f] for f in found], words - 2
    strings = Counter(r[i : i + SIZE] for r in raws for i in range(len(r) - SIZE + 1))
    phrases = Counter(tuple(w[i : i + size]) for w in lists for i in range(len(w) - size + 1))
    out = []
    for r, f, w in zip(raws, found, lists):
        inside = set()
        for i in range(len(r) - SIZE + 1):
            if strings[r[i : i + SIZE]] > 1:
                inside.update(range(i, i + SIZE))
        for i in range(len(w) - size + 1):
            if phrases[tuple(w[i : i + size])] > 1:
                inside.update(range(f[i].start(), f[i + size - 1].end()))
        out.append(len(inside))
    return out


def made_up_texts():
    rng = random.Random(5)
    base = prose(rng, 300)
    passage = prose(rng, 90)
    exact, short = passage[:SIZE], passage[: SIZE - 1]
    texts = [*ODD_TEXTS, base, base, base[:700] + "X" + base[701:], base[37:]]
    texts += [prose(rng, 40) + passage + prose(rng, 40) for _ in range(6)]
    texts += [prose(rng, 60) + exact + prose(rng, 5), prose(rng, 60) + short + prose(rng, 5)]
    texts += ["repeated line\n" * 80, "a" * 900, "ab" * 450, "é" * 500, prose(rng, 30) + "é" * 250]
    texts += [prose(rng, 400) for _ in range(4)]
    return texts


def removed(spark, texts):
    rows = rp.cut_repeats(documents(spark, texts)).collect()
    return [tuple(r[1:4]) + (bytes(r["kept_bytes"]),) for r in sorted(rows)]


@pytest.mark.parametrize("part", [1 << 20, 500])
def test_matches_plain_search(spark, monkeypatch, part):
    """Also with texts hashed in many small parts."""
    monkeypatch.setattr(rp, "PART_BYTES", part)
    rp._tables.cache_clear()
    texts = made_up_texts()
    found = [rp.anchored_runs(rp._raw(t)) for t in texts]
    assert all((f is None) == (len((t or "").encode()) < SIZE) for f, t in zip(found, texts))
    if part == 1 << 20:
        assert removed(spark, texts) == plain(texts)
    else:
        rows = [sum(f[3]) for f in found if f is not None]
        assert rows == [len((t or "").encode()) - SIZE + 1 for t in texts if len((t or "").encode()) >= SIZE]
    rp._tables.cache_clear()


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    """Also in texts hashed in many parts, with words longer than a part."""
    monkeypatch.setattr(rp, "PART_BYTES", 500)
    rp._tables.cache_clear()
    text = " ".join(["ab c ac b a bc abc", prose(random.Random(9), 900), "x" * 700, "ab\tx", "x" * 700, "é" * 250, "é" * 251])
    words = text.encode().split()
    hashes = rp._word_hashes(rp._raw(text)).tolist()
    assert len(hashes) == len(words) and len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))
    assert len(rp._word_hashes(rp._raw(" \n"))) == 0
    rp._tables.cache_clear()


def test_text_is_rewritten_and_columns_stay(spark):
    rng = random.Random(6)
    base = prose(rng, 200)
    docs = documents(spark, [None, "", base, "start " + base + " end", "short"])
    rows = sorted(rp.remove_repeats(docs).collect())
    assert rp.remove_repeats(docs).columns == docs.columns
    assert [r["text"] for r in rows] == [None, "", "", "start  end", "short"]
    assert [r["component_id"] for r in rows] == [0, 1, 2, 3, 4]


def test_passages_of_many_words_go_though_short(spark):
    """Also when they differ in white space or are joined to other text."""
    rng = random.Random(8)
    passage, phrase = prose(rng, 51), prose(rng, 40)
    assert len(passage) < SIZE
    own = [prose(rng, 70) for _ in range(4)]
    inner = passage.split(" ", 1)[1].rsplit(" ", 1)[0]
    texts = [f"{own[0]} {passage} {phrase}", f"{own[1]}\n({passage})\n{own[2]}", f"{passage} é".replace(" ", "\n"),
             f"{phrase} {own[3]}", "é" * 250, "é" * 250, None]
    docs = documents(spark, texts)
    rows = [r["text"] for r in sorted(rp.remove_repeats(docs, words=51).collect())]
    assert not any(inner in " ".join((t or "").split()) for t in rows)
    assert rows[0].startswith(own[0]) and rows[0].endswith(phrase) and rows[2].endswith("é")
    assert rows[1].startswith(own[1]) and rows[1].endswith(own[2])
    assert rows[3:] == [texts[3], "", "", None]
    assert [r["text"] for r in sorted(rp.remove_repeats(docs).collect())][:4] == texts[:4]


def test_word_passages_match_plain_search(spark):
    texts = made_up_texts()
    size = rp.word_passages(51).size
    split = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    keyed = documents(spark, texts).withColumn(rp._ROW, F.struct(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("text")))
    found = {(r["row_id"]["id"], i) for r in rp._repeated(keyed, rp.word_passages(51)).collect()
             for i in range(r["first"], r["first"] + r["length"] - size + 1)}
    assert found == {(row, i) for row, w in enumerate(split) for i in range(len(w) - size + 1)
                     if counts[tuple(w[i : i + size])] > 1}


def test_rows_that_share_a_hash_keep_their_own_cuts(spark, monkeypatch):
    texts, key = made_up_texts(), rp.row_key
    monkeypatch.setattr(rp, "row_key", lambda docs: F.struct(key(docs).getField("id").alias("id"), F.lit(7).cast("long").alias("text")))
    assert removed(spark, texts) == plain(texts)


def test_bytes_in_passages_of_many_words(spark):
    """The report counts short passages without removing them."""
    rng = random.Random(12)
    passage, own = prose(rng, 51), [prose(rng, 60) for _ in range(3)]
    texts = [f"{own[0]} {passage}", f"{passage} {own[1]}", own[2], prose(rng, 200), None]
    texts.append(texts[3])
    found = {r["doc_id"]: r for r in rp.cut_repeats(documents(spark, texts), words=51).collect()}
    size = len(passage.encode())
    assert [found[i]["n_removed"] for i in range(5)] == [0, 0, 0, len(texts[3]), 0]
    assert all(0 <= size - found[i]["n_in_passages"] < 30 for i in (0, 1))
    assert [found[i]["n_in_passages"] for i in range(2, 6)] == [0, len(texts[3]), 0, len(texts[3])]
    assert all(bytes(found[i]["kept_bytes"]) == (texts[i] or "").encode() for i in (0, 1, 2, 4))


def test_report_has_a_digest_of_what_stays(spark, scratch):
    texts = made_up_texts()
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(rp.documents_without_repeats(spark, scratch).collect())
    assert [tuple(r)[1:] for r in rows] == [
        (n, gone, spans, hashlib.sha256(kept).hexdigest(), inside)
        for (n, gone, spans, kept), inside in zip(plain(texts), plain_in_passages(texts))
    ]


def test_report_counts_short_passages_of_many_words(spark, scratch):
    rng = random.Random(14)
    passage, own = prose(rng, 51), [prose(rng, 60) for _ in range(3)]
    assert len(passage.encode()) < SIZE
    texts = [f"{own[0]} {passage}", f"{passage} {own[1]}", own[2]]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(rp.documents_without_repeats(spark, scratch).collect())
    assert [r["n_removed"] for r in rows] == [0, 0, 0]
    assert [r["n_in_passages"] for r in rows] == plain_in_passages(texts)
    assert rows[0]["n_in_passages"] > 0 and rows[2]["n_in_passages"] == 0


def test_empty_table_and_repeated_rows(spark):
    assert removed(spark, []) == []
    docs = documents(spark, [prose(random.Random(7), 200)])
    rows = rp.cut_repeats(docs.unionByName(docs)).collect()
    assert len(rows) == 2 and all(r["n_bytes"] == r["n_removed"] for r in rows)
