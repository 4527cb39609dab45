"""Personal data in texts: e-mail and IP addresses, card and phone numbers,
logins in URLs, and secrets or account numbers after a cue.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, schemes,
digits, and cues like ``token`` or ``IBAN``. From an anchor a small parser
expands to the left and right as far as its kind allows and validates what it
finds. Numbers whose widest reading fails are read again group by group, which
adds spans that a single pattern misses.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import column_ddl, column_values, read_table, slices, with_text

#: Kinds whose spans follow fixed patterns, then those that only a cue reveals.
#: Cues are in lower case and match any case.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "account")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api key", "access key")
ACCOUNT_CUES = ("iban", "ssn", "account number", "account no", "account no.", "passport")
#: Fewest and most digits of a number.
CARD_DIGITS = (13, 19)
PHONE_DIGITS = (9, 15)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9\x20().+-]+")
_CAPITALS = re.compile("[A-Z]+")
_GROUP = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@\"'<>]+@[A-Za-z0-9.-]+")
_SECRET = re.compile(r"[\"']?\s{0,3}(?:[:=]|is\b)\s{0,3}[\"']?([A-Za-z0-9_+/=.-]{12,})")
_ACCOUNT = re.compile(r"(?:\s{0,3}[:=#]|\s{0,3}is\b)?\s{0,3}([A-Za-z]{0,2}[0-9][A-Za-z0-9]*(?:[\x20-][A-Za-z0-9]*[0-9][A-Za-z0-9]*)*)")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether every second digit from the right, doubled, gives a sum of tens."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return CARD_DIGITS[0] <= len(digits) <= CARD_DIGITS[1] and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return PHONE_DIGITS[0] <= len(_digits(text)) <= PHONE_DIGITS[1]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("number", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("://", ("scheme", 3))
    for kind, cues in (("secret", SECRET_CUES), ("account", ACCOUNT_CUES)):
        for cue in cues:
            automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def _cards_inside(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The card numbers of whole groups of digits inside an invalid one.

    Every group is tried as a beginning and gives its longest number, unless one
    before covers that. Numbers may overlap, as a chance hit must not hide a card.
    """
    groups = [m.span() for m in _GROUP.finditer(text, start, end)]
    edges = [0, *accumulate(b - a for a, b in groups)]
    digits = [int(d) for d in _digits(text[start:end])]
    # Luhn sums of all beginnings, with the digits at odd or at even places doubled.
    sums = [[0, *accumulate(d if i % 2 == plain else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))]
            for plain in (0, 1)]
    found, covered = [], 0
    for i, first in enumerate(edges[:-1]):
        for j in range(bisect_right(edges, first + CARD_DIGITS[1]) - 1, covered, -1):
            if edges[j] - first < CARD_DIGITS[0]:
                break
            total = sums[(edges[j] - 1) % 2]
            if (total[edges[j]] - total[first]) % 10 == 0:
                found.append((groups[i][0], groups[j - 1][1]))
                covered = j
                break
    return found


def _phone_inside(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The longest phone number that an invalid one begins with, if any."""
    groups = islice(_GROUP.finditer(text, start, end), PHONE_DIGITS[1])
    return [(start, m.end()) for m in groups if _is_phone(text[start : m.end()])][-1:]


#: Patterns that share the characters of a stretch of numbers, their checks, and
#: what finds valid numbers inside an invalid one.
_NUMBER_KINDS = (
    ("ip", _IP, _is_ip, lambda *_: []), ("card", _CARD, _is_card, _cards_inside), ("phone", _PHONE, _is_phone, _phone_inside),
)


def _lowered(text: str) -> str:
    """The text with A-Z in lower case; other letters could change its length."""
    return text.lower() if text.isascii() else _CAPITALS.sub(lambda m: m[0].lower(), text)


def find_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The base spans and the added ones of a text, as (kind, start, end)."""
    base: list[tuple[str, int, int]] = []
    added: list[tuple[str, int, int]] = []
    email_end = number_end = cue_end = 0
    for last, (kind, size) in _anchors().iter(_lowered(text)):
        at = last - size + 1
        if kind == "number":
            if at < number_end:
                continue
            start = at - 1 if at and text[at - 1] == "+" else at
            number_end = _NUMBERS.match(text, start).end()
            if number_end - start < 7:  # shorter than any of them
                continue
            for name, pattern, valid, inside in _NUMBER_KINDS:
                for m in pattern.finditer(text, start, number_end):
                    if valid(m[0]):
                        base.append((name, *m.span()))
                    else:
                        added += [(name, *span) for span in inside(text, *m.span())]
        elif kind == "at":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            domain = _DOMAIN.match(text, at + 1)
            if start < at and domain:
                email_end = domain.end()
                base.append(("email", start, email_end))
        elif kind == "scheme":
            if m := _LOGIN.match(text, at):
                added.append(("login", at + 3, m.end()))
        elif at >= cue_end:
            if m := (_SECRET if kind == "secret" else _ACCOUNT).match(text, last + 1):
                value = m[1]
                if len(_digits(value)) >= (2 if kind == "secret" else 6):
                    added.append((kind, *m.span(1)))
                    cue_end = m.end()
    return base, added


def _written(spans: list[tuple[str, int, int]]) -> str:
    ordered = sorted(set(spans), key=lambda s: (KINDS.index(s[0]), *s[1:]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans) of every row.

    Counts and ``base_spans`` cover the fixed patterns, ``spans`` all finds, as
    ``kind:start:end`` in code points. A null or empty text has none. Repeated
    rows are searched each; other columns are ignored.
    """
    def found(batches):
        for batch in slices(batches):
            counts, written = [], []
            for text in column_values(batch, "text"):
                base, added = find_spans(text or "")
                counts.append([sum(s[0] == kind for s in base) for kind in BASE_KINDS])
                written.append((_written(base), _written(base + added)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(len(BASE_KINDS))),
                 *(pa.array([w[i] for w in written], pa.string()) for i in range(2))],
                names=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_spans", "spans"],
            )

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return docs.select("doc_id", "text").mapInArrow(
        found, f"{column_ddl(docs, 'doc_id')}, {counts}, base_spans string, spans string"
    )


def masked(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; of spans that
    overlap, the first and longest names the kind and all are covered."""
    if not text:
        return text
    base, added = find_spans(text)
    parts, done = [], 0
    for kind, start, end in sorted(base + added, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in every text; nulls stay null."""
    return with_text(docs, lambda texts: [masked(t) for t in texts])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(f"n_{kind}" for kind in BASE_KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )
