"""Token ids of a lower-casing BPE vocabulary with word ends.

The vocabulary comes as a ``tokenizers`` JSON file. Texts are normalised (NFC,
lower case), cut into pieces by the file's split pattern, and each piece is
merged on its own. White space ends a piece and belongs to none, so the tokens
of a text are those of its words, and words are remembered up to a bound. The
different words of many texts are looked up once, and the new ones are merged
together, one pair of every piece at a time.

Texts with characters beyond the common alphabets, about which Unicode versions
may disagree, are left to the library as a whole.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Words that a Python worker remembers, and the longest word remembered.
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARS = 48
#: Words merged together, and the most bytes of such a word.
WORDS_AT_ONCE = 8192
PIECE_BYTES = 48
#: Anything but Latin, Greek, Cyrillic and common punctuation.
_UNCOMMON = re.compile("[^\x00-\x1b\x20-\u02ff\u0370-\u0482\u048a-\u04ff\u2010-\u2027]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters for themselves, the others from U+0100 on in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]
#: Control characters that Python takes for white space.
_CONTROL = re.compile("[\x1c-\x1f]")


class _Remembered(dict):
    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: str):
        value = self._compute(word)
        if len(self) < REMEMBERED_WORDS and len(word) <= REMEMBERED_CHARS:
            self[word] = value
        return value


class _Merges:
    """Merges many short pieces at once: in each step every piece loses its
    leftmost pair of the lowest rank."""

    _ROW_BITS = PIECE_BYTES.bit_length()
    _NEVER = np.int32(2**31 - 1)

    def __init__(self, model: dict):
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self._none = max(ids.values()) + 1  # stands where no symbol is
        self._inner = np.array([ids[c] for c in byte_letters()], np.int32)
        self._last = np.array([ids[c + suffix] for c in byte_letters()], np.int32)
        pairs = np.array([(ids[left], ids[right]) for left, right in model["merges"]], np.int64).reshape(-1, 2)
        self._ranks = pd.Index(self._pair(pairs[:, 0], pairs[:, 1]))
        self._merged = np.array([ids[left + right] for left, right in model["merges"]], np.int32)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._none + 1) + right

    def _keys(self, left: np.ndarray, right: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rank and place of each pair in one number, so that the smallest goes first."""
        rank = self._ranks.get_indexer(self._pair(left, right))
        return np.where(rank < 0, self._NEVER, rank << self._ROW_BITS | row).astype(np.int32)

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has. ``data`` holds the bytes of one
        piece after the other, ``sizes`` their numbers, from 1 to ``PIECE_BYTES``."""
        ends, columns = np.cumsum(sizes), np.arange(len(sizes))
        row, column = np.arange(len(data)) - np.repeat(ends - sizes, sizes), np.repeat(columns, sizes)
        flat = self._inner[data]
        flat[ends - 1] = self._last[data[ends - 1]]

        # A column per piece. The bottom row holds no symbol; it comes after the last and before the first.
        depth = int(sizes.max(initial=0))
        symbols = np.full((depth + 1, len(sizes)), self._none, np.int32)
        symbols[row, column] = flat
        keys = np.full_like(symbols, self._NEVER)
        pair = row[:-1] < row[1:]
        keys[row[:-1][pair], column[:-1][pair]] = self._keys(flat[:-1][pair], flat[1:][pair], row[:-1][pair])
        before = np.repeat(np.arange(-1, depth, dtype=np.int32)[:, None], len(sizes), axis=1)
        after = before + 2
        after[sizes - 1, columns] = depth
        before[0] = depth

        while True:
            first = keys.min(axis=0)
            at = np.flatnonzero(first != self._NEVER)
            if not len(at):
                break
            first = first[at]
            left = first & ((1 << self._ROW_BITS) - 1)
            right, previous = after[left, at], before[left, at]
            following = after[right, at]
            merged = self._merged[first >> self._ROW_BITS]
            symbols[left, at], symbols[right, at], keys[right, at] = merged, self._none, self._NEVER
            after[left, at], before[following, at] = following, left
            keys[left, at] = self._keys(merged, symbols[following, at], left)
            keys[previous, at] = self._keys(symbols[previous, at], merged, previous)

        found = symbols != self._none
        return symbols.T[found.T], found.sum(axis=0)


class WordBpe:
    """Token counts and ids of texts for the content of a tokenizer file.

    ``whole_tokens`` are pieces known to be a single token, with the token;
    only the other pieces are merged to count them.
    """

    def __init__(self, content: str, whole_tokens: dict[str, int] | None = None):
        self.tokenizer = Tokenizer.from_str(content)
        self._content = content
        spec = json.loads(content)
        self._split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = regex.compile(f"(?P<piece>{self._split.pattern})|[^\\n]")
        self._special = regex.compile("|".join(map(regex.escape, self.special)))
        self._letters = byte_letters()
        self._whole = whole_tokens or {}
        self._counts: dict[str, int] = _Remembered(self._count_word)
        self._ids: dict[str, bytes] = {"": b""}

    @cached_property
    def _merges(self) -> _Merges:
        return _Merges(json.loads(self._content)["model"])

    def _merge(self, piece: str) -> list:
        letters = self._letters
        return self.tokenizer.model.tokenize("".join([letters[b] for b in piece.encode("utf-8", "replace")]))

    def pieces(self, word: str) -> list[str]:
        return self._split.findall(word)

    def _count_word(self, word: str) -> int:
        if word in self._whole:
            return 1
        return sum(1 if piece in self._whole else len(self._merge(piece)) for piece in self.pieces(word))

    def _encode_word(self, word: str) -> bytes:
        return np.array([t.id for piece in self.pieces(word) for t in self._merge(piece)], dtype="<u4").tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, none longer than ``PIECE_BYTES`` bytes."""
        # A blank follows each piece, and a line end each word.
        data = np.frombuffer(self._cut.sub(r"\g<piece> ", "\n".join([*words, ""])).encode("utf-8"), np.uint8)
        stops = np.flatnonzero((data == 32) | (data == 10))
        sizes = np.diff(stops, prepend=-1) - 1
        pieces_before = np.cumsum(sizes > 0)[data[stops] == 10]
        ids, counts = self._merges.merge(data[(data != 32) & (data != 10)], sizes[sizes > 0])
        ends = (4 * np.append(0, np.cumsum(counts))[pieces_before]).tolist()
        ids = ids.astype("<u4").tobytes()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """The ids of different words; short ones are remembered while there is room."""
        found = list(map(self._ids.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        short = [i for i in new if len(words[i]) * 4 <= PIECE_BYTES or len(words[i].encode("utf-8")) <= PIECE_BYTES]
        for start in range(0, len(short), WORDS_AT_ONCE):
            some = short[start : start + WORDS_AT_ONCE]
            for i, ids in zip(some, self._encode_words([words[i] for i in some])):
                found[i] = ids
                if len(self._ids) < REMEMBERED_WORDS:
                    self._ids[words[i]] = ids
        return [self._encode_word(word) if ids is None else ids for word, ids in zip(words, found)]

    def _normalised(self, text: str) -> str | None:
        """The text with its words as they are encoded; None if it is left to the library."""
        if not text.isascii():
            if _UNCOMMON.search(text):
                return None
            # A sigma is lower-cased by itself, not by its place in the word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        elif _CONTROL.search(text):
            return None
        if "<|" in text and self._special.search(text):
            return None
        return text.lower()

    def count(self, text: str) -> int:
        """Number of tokens; special tokens in the text count as one each."""
        plain = self._normalised(text)
        if plain is None:
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self._counts.__getitem__, plain.split()))

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        plain = [self._normalised(text) for text in texts]
        words = pc.utf8_split_whitespace(pa.array([text or "" for text in plain], pa.large_string()))
        coded = words.values.dictionary_encode()
        ids = pa.array(self._ids_of_words(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        _, stops, data = ids.buffers()
        stops = np.frombuffer(stops, np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [
            self._encode_whole(text) if own is None else bytes(data[start:end])
            for text, own, start, end in zip(texts, plain, stops, stops[1:])
        ]

    def encode(self, text: str) -> bytes:
        """The ids of one text, as ``encode_all`` gives them."""
        return self.encode_all([text])[0]


def prove_whole_tokens(content: str) -> tuple[tuple[str, int], ...]:
    """Every piece that encodes alone as a single token, with the token.

    Each vocabulary string is turned back into text, and counts only if the
    whole tokenizer gives exactly that token for it and cuts it nowhere.
    """
    bpe = WordBpe(content)
    byte_of = {letter: b for b, letter in enumerate(bpe._letters)}
    suffix = json.loads(content)["model"]["end_of_word_suffix"]
    found = {}
    for token, number in bpe.tokenizer.get_vocab(with_added_tokens=False).items():
        if token.endswith(suffix) and len(token) > len(suffix):
            try:
                piece = bytes(byte_of[c] for c in token.removesuffix(suffix)).decode("utf-8")
            except (KeyError, UnicodeDecodeError):
                continue
            found[piece] = number
    alone = bpe.tokenizer.encode_batch(list(found), add_special_tokens=False)
    return tuple(
        (piece, number)
        for (piece, number), encoding in zip(found.items(), alone)
        if encoding.ids == [number] and bpe.pieces(piece) == [piece]
    )


@lru_cache(maxsize=2)
def worker_bpe(content: str, whole_tokens: tuple[tuple[str, int], ...] = ()) -> WordBpe:
    """One encoder per Python worker, which keeps what it has remembered."""
    return WordBpe(content, dict(whole_tokens))
