"""Word-level tokens, packing, quality, URL and personal-data operators on
small tables, each against a plain version."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabforge.llm import (
    boosted_trees, packing, personal_data, quality_classifier, quality_rules, token_counts, url_templates, word_bpe,
)
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    return token_counts.read_tokenizer(os.environ["TOKENIZER_DIR"])


def mixed_texts(n=40):
    rng = random.Random(9)
    special = ["a <|endoftext|> b<|startoftext|>", "<|endoftext|x|>", "漢字 かな ԱԲԳ"]  # made up to hold special strings
    return [*ODD_TEXTS, *special, *(prose(rng, rng.randrange(1, 900)) for _ in range(n))]


def test_token_counts_match_the_library(spark, tokenizer):
    texts, library = mixed_texts(), Tokenizer.from_str(tokenizer)
    rows = token_counts.count_tokens(documents(spark, texts), tokenizer).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))


def test_whole_tokens_are_single_tokens(tokenizer):
    bpe = word_bpe.WordBpe(tokenizer)
    assert all(bpe.encode(piece) == token.to_bytes(4, "little") for piece, token in word_bpe.prove_whole_tokens(tokenizer)[::97])


def test_words_beyond_the_memory_are_merged_once_for_many_texts(tokenizer, monkeypatch):
    """Random letters, signs and long words, made up for the test, with no room to remember any."""
    monkeypatch.setattr(word_bpe, "REMEMBERED_WORDS", 0)
    bpe, library, rng, merged = word_bpe.WordBpe(tokenizer), Tokenizer.from_str(tokenizer), random.Random(3), []
    encode_words = bpe._encode_words
    monkeypatch.setattr(bpe, "_encode_words", lambda words: merged.extend(words) or encode_words(words))
    ranges = [(1, 28), (32, 127), (97, 123), (32, 0x300), (0x370, 0x482)]
    noise = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(60)) for _ in range(300)]
    long = ["ab" * 24, "ab" * 24 + "c", "é" * 24, "é" * 25, "in" * 3000]
    texts = [*(t or "" for t in mixed_texts()), *noise, *noise, *long]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encode_all(texts)] == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert len(merged) == len(set(merged)) > 500
    assert bpe.encode_all([]) == [] and bpe.encode_all(["", " "]) == [b"", b""]


def test_packed_pieces_hold_every_token_once(spark, tokenizer):
    texts, library = mixed_texts(), Tokenizer.from_str(tokenizer)
    docs = documents(spark, texts)
    pieces = packing.pack(docs, tokenizer, length=256).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        want = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want
        assert set(own["doc_tokens"]) == {len(want)}
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        sizes = own["ids"].map(len) // 4
        assert own["offset"].tolist() == [0, *np.cumsum(sizes)[:-1]]
        assert sizes.sum() <= 256 and sizes.sum().bit_count() == 1
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    again = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)]


def test_document_statistics(spark):
    texts = [*mixed_texts(), "same line here\n" * 9, "a b c d e a b c d e", "x\n\nx\n \n \ny"]
    rows = quality_rules.judge(documents(spark, texts), None).collect()
    for r in rows:
        want = plain_counts(texts[r["doc_id"]])
        assert list(r[1:6]) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and r["kept"] != r["base_failed"]


def labelled(spark):
    """Good prose and made-up junk with symbols, half of it labelled; enough
    rows for the number of features."""
    rng = random.Random(10)
    good = [prose(rng, 80) for _ in range(600)]
    junk = [" ".join(w + "###" for w in prose(rng, 80).split()) for _ in range(200)]
    docs = documents(spark, good + junk)
    rows = [(i, int(i < 600), 0) for i in range(800) if i % 2]
    return docs, spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_models_tell_held_out_junk(spark):
    docs, labels = labelled(spark)
    trees = quality_rules.fit_rules(docs, labels)
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs, trees).collect()}
    assert len(kept ^ set(range(600))) <= 4
    scores = quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(docs, labels)).collect()
    right = sum((r["score"] >= quality_classifier.GOOD_SCORE) == (r["doc_id"] < 600) for r in scores)
    assert right >= 760 and all(0 <= r["score"] <= 1 for r in scores)
    none = labels.limit(0)
    assert quality_rules.fit_rules(docs, none) is None and quality_classifier.fit_quality_model(docs, none) is None
    assert quality_classifier.score_quality(documents(spark, ODD_TEXTS), None).count() == len(ODD_TEXTS)


def test_prior_counts_documents_beyond_the_sample(spark, monkeypatch):
    """Junk is rare in the ids picked for the sample, but not among all documents."""
    docs, labels = labelled(spark)
    monkeypatch.setattr(quality_classifier, "FIT_UNLABELLED", 100)
    model = quality_classifier.fit_quality_model(docs, labels)
    rng = random.Random(13)
    junk = documents(spark, [" ".join(w + "###" for w in prose(rng, 80).split()) for _ in range(3000)], first_id=10_000)
    thresholds = np.array([-2.0, 0.0, 2.0])
    passed, n = quality_classifier.count_passing(docs.unionByName(junk), model, thresholds)
    features = np.stack([quality_classifier.text_features(r["text"]) for r in docs.unionByName(junk).collect()])
    assert n == 3800 and passed.tolist() == [(model.logits(features) >= t).sum() for t in thresholds]
    more = quality_classifier.fit_quality_model(docs.unionByName(junk), labels)
    assert 0.5 < model.prior < 0.95 and more.prior < 0.3


def test_trees_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 2))
    y = (rng.random(2000) < 0.5 + 0.4 * np.sin(6 * x[:, 0])).astype(float)
    trees = boosted_trees.fit_trees(x, y, np.array([-1, 0]))
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(trees.probability(line)) <= 1e-12).all()


def test_url_rules_and_templates(spark):
    urls = {
        "http://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://EXAMPLE.org/en/12?q=/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#x": ("example.org", "/en/2", "org/", "allow"),
        "ftp://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://notorg/": ("notorg", "/", None, None),
        "http://example.org": ("example.org", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    many = [f"http://h{i}.com/de/{i}" for i in range(60)] + ["http://other.net/de/7"]
    rows = [(i, u, None) for i, u in enumerate([*urls, *many])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r[1:]) for r in url_templates.judge_urls(pages).collect()}
    assert len(got) == len(rows)
    for i, want in enumerate(urls.values()):
        assert got[i][:3] == want[:3] and got[i][3] in ("allow", "block")
        assert want[3] is None or got[i][3] == want[3]
    assert got[len(rows) - 1] == ("other.net", "/de/7", None, "block")
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_urls_that_differ_from_the_fourth_segment_on(spark):
    rules = {"a.com/x/y/z/good/": "allow", "a.com/x/y/z/bad/": "block"}
    urls = [f"http://a.com/x/y/z/{kind}/{i}" for kind in ("good", "bad") for i in range(40)]
    urls += ["http://b.com/x/y/z/good/1", "http://b.com/x/y/z/bad/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_templates.judge_urls(pages, rules).collect()}
    assert (got[80], got[81]) == ("allow", "block")
    assert len({r["verdict"] for r in url_templates.judge_urls(pages, rules, depth=3).where("page_id >= 80").collect()}) == 1


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", personal_data._is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= sum(c.isdigit() for c in s) <= 15),
}


def test_base_spans_match_the_patterns():
    rng = random.Random(11)
    for _ in range(5000):
        text = "".join(rng.choice("0123456789 .-+()@a4411 22..") for _ in range(rng.randrange(60)))
        want = sorted((k, *m.span()) for k, (p, ok) in PATTERNS.items() for m in re.finditer(p, text) if ok(m[0]))
        assert sorted(personal_data.find_spans(text)[0]) == want


def test_personal_data_is_masked(spark):
    # Addresses, numbers and the secret are made up for this test.
    text = 'Ärger: mail bob.x@mail.example.com or +1 (555) 555-0100, token = "0123456789abcdef0123", 10.0.0.1'
    assert personal_data.masked(text) == 'Ärger: mail [email] or [phone], token = "[secret]", [ip]'
    masked = personal_data.mask_personal_data(documents(spark, [None, "", text])).collect()
    assert [r["text"] for r in sorted(masked)][:2] == [None, ""]
    found = personal_data.find_personal_data(documents(spark, ODD_TEXTS)).collect()
    assert len(found) == len(ODD_TEXTS) and all(r["n_email"] == 0 for r in found)


def test_every_card_in_a_run_of_digits_is_found():
    # Well-known test card numbers and made-up phone numbers.
    a, b = "4111 1111 1111 1111", "5500 0000 0000 0004"
    assert personal_data.masked(f"{a} {b}") == "[card] [card]"
    assert personal_data.masked(f"2 {a}") == "2 [card]"
    assert ("phone", 0, 18) in personal_data.find_spans("+1 555 555 0100 22 333")[1]
    rng = random.Random(12)
    for _ in range(2000):
        groups = [str(rng.randrange(10 ** rng.randrange(1, 6))) for _ in range(rng.randrange(1, 14))]
        text = " ".join([*groups, a, *groups[::-1]])
        base, added = personal_data.find_spans(text)
        bounds = [m.span() for m in re.finditer("[0-9]+", text)]
        for i, (start, _) in enumerate(bounds):
            for _, end in bounds[i : i + 19]:
                if personal_data._is_card(text[start:end]):
                    assert any(k == "card" and s <= start and end <= e for k, s, e in base + added)
        assert all(personal_data._is_card(text[s:e]) for k, s, e in added if k == "card")


def test_cues_match_in_any_case():
    # The secret and the account number are made up for this test.
    secret, account = "0123456789abcdef0123", "12345678"
    for cue in ("API key: ", "Access Key: ", "apiKey=", "TOKEN = ", "İ Password: "):
        assert personal_data.masked(cue + secret) == cue + "[secret]"
    for cue in ("Account Number: ", "Account No. ", "Account No.: ", "account no ", "İ IBAN "):
        assert personal_data.masked(cue + account) == cue + "[account]"


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        assert stage(spark, docs.limit(0), small_dir).count() == 0
