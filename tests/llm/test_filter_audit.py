"""The filter audit against applying every order of the filters one by one."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tabforge.llm import filter_audit
from tests.llm.rows import ODD_TEXTS, prose


def fails(rows):
    """For each row the filters that it fails, by the plain rules."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > first[text],
        }
        out.append({name for name, failing in failed.items() if failing})
    return out


def plain(rows, good, toxic):
    failed, result, shapley = fails(rows), {}, Counter()
    for part in {lang or "" for _, _, lang in rows}:
        own = [(i, f) for (i, _, lang), f in zip(rows, failed) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone),
                    sum(f == {name} for _, f in own), sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_matches_every_order_applied_one_by_one(spark, scratch):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *(prose(rng, rng.randrange(150, 260)) for _ in range(30)),
             " ".join(f"w{i}" for i in range(220)), " ".join(f"W{i}" for i in range(220)), "a " * 100_000]
    texts = [t + rng.choice(["", "", " $"]) if t else t for t in texts]
    rows = [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts + rng.choices(texts, k=40) + [texts[20]] * 60)]
    rows += [(None, texts[20], "en"), (3, texts[20], "fr"), (3, texts[21], "fr"), *rows[:2]]
    spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, lang string, row int, step int").write.parquet(
        f"{scratch}/documents.parquet")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(90)] + [(2, None, None), (5, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = filter_audit.document_filter_audit(spark, scratch).collect()
    want = plain(rows, {i for i, q, _ in labels if q}, {i for i, _, t in labels if t})
    assert len(got) == len(want) == 4 * 120 * 5
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert filter_audit.document_filter_audit(spark, scratch).count() == 0
