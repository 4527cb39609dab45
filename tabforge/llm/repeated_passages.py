"""Removal of long passages that occur more than once, byte by byte.

A byte goes if it lies in any string of ``PASSAGE_BYTES`` bytes that also
begins at another place in the table. Instead of all suffixes, only anchors are
shuffled: every window of that length has as its anchor the least hashed
stretch of ``ANCHOR_BYTES`` bytes inside it, so equal windows have equal
anchors at equal offsets. Neighbouring windows with the same anchor form a run.

* Runs with equal bytes repeat as a whole, and need no closer look. Those of one
  text are settled on the spot, and only one of them is compared with others.
* Where one anchor has runs that differ, such as at the edges of a copy, the
  windows of one run of each kind are compared singly.

Passages can also be told by their number of words. The search is the same, with
a hash of each word in the place of a byte; the white space between does not matter.

Windows and stretches are compared by 64-bit rolling hashes. Nothing is
gathered by passage: a passage in very many documents is a count per task.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.common import column_ddl, column_values, read_table, slices, with_plain_names
from tabforge.storage import cut_lineage, finish, shuffles_removed

PASSAGE_BYTES = 400
#: A shorter anchor makes longer runs: fewer to shuffle, but more windows to compare singly.
ANCHOR_BYTES = 200
#: Fewest words that tell a passage; with less, common phrases would go.
LEAST_WORDS = 10
#: Words of the passages that the report on documents counts, though shorter than ``PASSAGE_BYTES``.
REPORTED_WORDS = 51
#: Bytes of a text that are hashed at once.
PART_BYTES = 1 << 20
#: Column that tells rows apart beside those of the documents, and its type.
_ROW = "_row_of_text"
_ROW_TYPE = "struct<id:long, text:long>"
_STRETCH = ("first", "length", "in_words")
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Passages(NamedTuple):
    """Length of the passages to find and of their anchors, in bytes or words."""

    size: int = PASSAGE_BYTES
    anchor: int = ANCHOR_BYTES
    in_words: bool = False


BYTE_PASSAGES = Passages()


def word_passages(words: int) -> Passages:
    """Passages of ``words`` words, of which the first and the last may be joined
    to other text, such as a quotation mark: only those between must be equal."""
    if not LEAST_WORDS <= words <= PASSAGE_BYTES:
        raise ValueError(f"words must lie between {LEAST_WORDS} and {PASSAGE_BYTES}")
    return Passages(words - 2, (words - 2) // 2, True)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and the powers of the base and its inverse."""
    size = PART_BYTES + PASSAGE_BYTES + 1
    ones = np.ones(size, dtype=np.uint64)
    powers, inverse = ones.copy(), ones.copy()
    powers[1:], inverse[1:] = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))
    letters = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return letters, np.cumprod(powers), np.cumprod(inverse)


class Hashes:
    """Hashes of any stretch of some bytes or words, from sums over their beginnings."""

    def __init__(self, raw: np.ndarray):
        letters, powers, self._inverse = _tables()
        self._sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        values = letters[raw] if raw.dtype == np.uint8 else raw
        np.cumsum(values * powers[: len(raw)], out=self._sums[1:])

    def every(self, size: int) -> np.ndarray:
        """The hash of the stretch of ``size`` bytes from each place on."""
        n = len(self._sums) - size
        return (self._sums[size:] - self._sums[:n]) * self._inverse[:n]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._inverse[start]


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _parts(raw: np.ndarray, size: int):
    """(offset, bytes) of the text in parts that hold each window once."""
    for at in range(0, max(1, len(raw) - size + 1), PART_BYTES):
        yield at, raw[at : at + PART_BYTES + size - 1]


def anchored_runs(raw: np.ndarray, passages: Passages = BYTE_PASSAGES):
    """(anchor, run hash, first window, number of windows) of a text's runs."""
    found = []
    for offset, part in _parts(raw, passages.size):
        if len(part) < passages.size:
            continue
        hashes = Hashes(part)
        stretches = hashes.every(passages.anchor)
        mixed = stretches ^ (stretches >> np.uint64(29))
        mixed *= _MIX
        # The place in the low bits settles ties for the first stretch.
        mixed &= ~np.uint64((1 << 21) - 1)
        mixed |= np.arange(len(mixed), dtype=np.uint64)
        least = _least_of(mixed, passages.size - passages.anchor + 1)
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        end = np.append(first[1:], len(least))
        anchor = (least[first] & np.uint64((1 << 21) - 1)).astype(np.int64)
        run = hashes.of(first, end + passages.size - 1)
        run = (run ^ (run >> np.uint64(31))) * _MIX + (anchor - first).astype(np.uint64)
        found.append((stretches[anchor], run, first + offset, end - first))
    return [np.concatenate(x) for x in zip(*found)] if found else None


def _raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def _word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word."""
    inside = np.concatenate([[False], ~_IS_SPACE[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of each word, for many neighbouring words at once."""
    starts, ends = _word_bounds(raw)
    found, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        first = starts[at]
        to = int(np.searchsorted(ends, first + PART_BYTES, "right"))
        if to > at:
            found[at:to] = Hashes(raw[first : ends[to - 1]]).of(starts[at:to] - first, ends[at:to] - first)
        else:  # a word longer than a part
            to = at + 1
            found[at] = xxhash.xxh64_intdigest(raw[first : ends[at]].tobytes())
        at = to
    # Sums of sums would not tell to which word a letter belongs.
    found = (found ^ (found >> np.uint64(31))) * _MIX
    return found ^ (found >> np.uint64(29))


def _units(text: str | None, passages: Passages) -> np.ndarray:
    """The bytes of a text, or a hash of each of its words."""
    return _word_hashes(_raw(text)) if passages.in_words else _raw(text)


def _lists(batch: pa.RecordBatch, name: str, *fields: str):
    """For each row the fields of its list of structs, as arrays; a null list is empty."""
    lists = batch.column(batch.schema.get_field_index(name))
    bounds = lists.offsets.to_numpy()
    values = lists.values.slice(bounds[0], bounds[-1] - bounds[0])
    columns = [values.field(f).to_numpy(zero_copy_only=False) for f in fields]
    for start, end in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0]):
        yield [c[start:end] for c in columns]


def _settled(first: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring runs of windows, in order, as one."""
    new = np.concatenate([[True], first[1:] != first[:-1] + windows[:-1]])
    return first[new], np.add.reduceat(windows, np.flatnonzero(new))


def _text_runs(text: str | None, passages: Passages):
    """(anchor, run, first window, windows, copies) of a text's different runs,
    and of the runs that it holds more than once, with no copies to compare."""
    found = anchored_runs(_units(text, passages), passages)
    if found is None:
        return None
    anchor, run, first, windows = found
    _, one, of, copies = np.unique(run, return_index=True, return_inverse=True, return_counts=True)
    out = [anchor[one], run[one], first[one], windows[one], copies]
    again = np.flatnonzero(copies[of] > 1)
    if len(again):
        first, windows = _settled(first[again], windows[again])
        none = np.zeros(len(first), dtype=np.int64)
        more = (none.view(np.uint64), none.view(np.uint64), first, windows, none)
        out = [np.concatenate(x) for x in zip(out, more)]
    return out


def _runs(rows: DataFrame, passages: Passages) -> DataFrame:
    """The anchored runs of every row of ``rows`` (row_id, text)."""
    def runs(batches):
        for batch in slices(batches, 256):
            found = [_text_runs(t, passages) for t in column_values(batch, "text")]
            rows = [(np.full(len(x[0]), i), *x) for i, x in enumerate(found) if x is not None]
            if rows:
                i, anchor, run, first, windows, copies = (np.concatenate(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(i)), pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)),
                     pa.array(first), pa.array(windows), pa.array(copies)],
                    names=["row_id", "anchor", "run", "first", "windows", "copies"],
                )

    return rows.mapInArrow(runs, f"row_id {_ROW_TYPE}, anchor long, run long, first long, windows long, copies long")


def _windows(keyed: DataFrame, passages: Passages) -> DataFrame:
    """(row_id, first, window, alone) for each single window of the given runs,
    whose number of equals tells whether one is alone."""
    def together(row_ids, found):
        i, at, hashes, alone = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays(
            [row_ids.take(pa.array(i)), pa.array(at), pa.array(hashes.view(np.int64)), pa.array(alone)],
            names=["row_id", "first", "window", "alone"],
        )

    def windows(batches):
        for batch in slices(batches, 64):
            row_ids = batch.column(batch.schema.get_field_index(_ROW))
            found, size = [], 0
            runs = _lists(batch, "_runs_of_text", "first", "windows", "n")
            for i, (text, (first, count, n)) in enumerate(zip(column_values(batch, "text"), runs)):
                raw = _units(text, passages)
                places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                alone = np.repeat(n == 1, count)
                for offset, part in _parts(raw, passages.size):
                    own = (places >= offset) & (places < offset + PART_BYTES)
                    if own.any():
                        at = places[own]
                        hashes = Hashes(part).of(at - offset, at - offset + passages.size)
                        found.append((np.full(len(at), i), at, hashes, alone[own]))
                        size += len(at)
                    if size >= PART_BYTES:
                        yield together(row_ids, found)
                        found, size = [], 0
            if found:
                yield together(row_ids, found)

    return keyed.mapInArrow(windows, f"row_id {_ROW_TYPE}, first long, window long, alone boolean")


def _repeated(keyed: DataFrame, passages: Passages) -> DataFrame:
    """(row_id, first, length, in_words): the stretches of each row whose windows
    all occur elsewhere too, in bytes or words."""
    every = cut_lineage(_runs(keyed.select(F.col(_ROW).alias("row_id"), "text"), passages), "runs")
    runs = every.where("copies > 0")
    anchors = runs.groupBy("anchor").agg(
        F.sum("copies").alias("n"), (F.min("run") == F.max("run")).alias("alike")
    ).where("n > 1").drop("n")
    shared = cut_lineage(runs.join(anchors, "anchor"), "shared-runs")
    mixed = shared.where("NOT alike")
    kinds = cut_lineage(
        mixed.groupBy("anchor", "run").agg(
            F.sum("copies").alias("n"), F.min(F.struct("row_id", "first", "windows")).alias("one")
        ),
        "run-kinds",
    )
    unlike = kinds.select("one.*", "n").groupBy(F.col("row_id").alias(_ROW)).agg(
        F.collect_list(F.struct("first", "windows", "n")).alias("_runs_of_text")
    )
    # All columns go along, so that Spark shuffles the texts once for this join and the last.
    windows = _windows(keyed.join(unlike, _ROW), passages)
    again = windows.groupBy("window").count().where("count > 1").select("window")
    found = (
        every.where("copies = 0").select("row_id", "first", "windows")
        .unionByName(shared.where("alike").select("row_id", "first", "windows"))
        .unionByName(mixed.join(kinds.where("n > 1").select("anchor", "run"), ["anchor", "run"], "left_semi")
                     .select("row_id", "first", "windows"))
        .unionByName(windows.where("alone").join(again, "window", "left_semi")
                     .select("row_id", "first", F.lit(1).cast("long").alias("windows")))
    )
    length = F.col("windows") + F.lit(passages.size - 1)
    return found.select("row_id", "first", length.alias("length"), F.lit(passages.in_words).alias("in_words"))


def _inside(size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` bytes lies in any stretch."""
    depth = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(depth[:-1]) > 0


def repeated_bytes(
    raw: np.ndarray, first: np.ndarray, length: np.ndarray, in_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each byte lies in a repeat told by bytes, and whether in any."""
    end = first + length
    if not in_words.any():
        long = _inside(len(raw), first, end)
        return long, long
    long = _inside(len(raw), first[~in_words], end[~in_words])
    starts, ends = _word_bounds(raw)
    return long, long | _inside(len(raw), starts[first[in_words]], ends[end[in_words] - 1])


def row_key(docs: DataFrame) -> Column:
    """The id and a hash of the text, as a hash alone would be shared by chance in a
    very large table. Equal rows share both, and repeat each other anyway."""
    whole = isinstance(docs.schema["doc_id"].dataType, T.IntegralType)
    doc_id = F.col("doc_id").cast("long") if whole else F.xxhash64("doc_id")
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text"))


def _stored_repeats(keyed: DataFrame, passages: Passages) -> DataFrame:
    """``_repeated`` as a stored table. All else that the search wrote is deleted, so
    that it takes no disk from the next search."""
    spark = keyed.sparkSession
    with shuffles_removed(spark):
        return finish(spark, lambda: _repeated(keyed, passages), "repeats")


def _with_repeats(docs: DataFrame, words: int | None, word_search=_repeated) -> DataFrame:
    """``docs`` with the repeats of each row in a last column."""
    keyed = docs.withColumn(_ROW, row_key(docs))
    short = None if words is None else word_search(keyed, word_passages(words))
    found = _repeated(keyed, BYTE_PASSAGES)
    if short is not None:
        found = found.unionByName(short)
    # Equal rows share an id and find the same stretches, which the set holds once.
    repeats = found.groupBy(F.col("row_id").alias(_ROW)).agg(
        F.collect_set(F.struct(*_STRETCH)).alias("_repeats_of_text")
    )
    return keyed.join(repeats, _ROW, "left").select(*docs.columns, "_repeats_of_text")


def cut_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_bytes, n_in_passages) of every row
    of ``docs`` (doc_id, text), all repeated passages of ``PASSAGE_BYTES`` bytes removed.

    ``n_in_passages`` counts the bytes that lie in these passages or, if ``words`` is
    given, in shorter ones of that many words, which are reported but stay.

    Texts are UTF-8 bytes, null texts empty; matches never cross texts, and all
    are judged on the texts as given. Of repeated rows and copies none stays,
    if long enough. Other columns are ignored; an empty table stays empty.
    """
    def removed(batches):
        for batch in slices(batches, 256):
            found = []
            for text, repeats in zip(column_values(batch, "text"), _lists(batch, "_repeats_of_text", *_STRETCH)):
                raw = _raw(text)
                gone, inside = repeated_bytes(raw, *repeats)
                spans = np.count_nonzero(gone & np.diff(gone, prepend=False))
                found.append((len(raw), np.count_nonzero(gone), spans, raw[~gone].tobytes(), np.count_nonzero(inside)))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, kind) for x, kind in zip(zip(*found), kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes", "n_in_passages"],
            )

    return _with_repeats(docs.select("doc_id", "text"), words, _stored_repeats).mapInArrow(
        removed, f"{column_ddl(docs, 'doc_id')}, n_bytes long, n_removed long, n_spans long, kept_bytes binary, "
        "n_in_passages long"
    )


def remove_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """``docs`` with all repeated passages removed from the texts: those of
    ``PASSAGE_BYTES`` bytes and, if ``words`` is given, also shorter ones of that
    many words. A character that loses some of its bytes goes as a whole; null
    texts stay null. Repeated rows repeat each other, so long ones lose all text.
    Other columns stay, whatever their names; an empty table stays empty."""
    names, docs = docs.columns, with_plain_names(docs, "doc_id", "text")
    def removed(batches):
        for batch in slices(batches, 256):
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for i, repeats in enumerate(_lists(batch, "_repeats_of_text", *_STRETCH)):
                if len(repeats[0]):
                    raw = _raw(texts[i])
                    texts[i] = raw[~repeated_bytes(raw, *repeats)[1]].tobytes().decode("utf-8", "ignore")
            columns = [pa.array(texts, batch.schema.field(at).type) if i == at else batch.column(i)
                       for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema.fields])
    return _with_repeats(docs, words).mapInArrow(removed, schema).toDF(*names)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is removed as repeated, a digest of what stays, and
    how many bytes lie in repeated passages, those of ``REPORTED_WORDS`` words included."""
    found = cut_repeats(read_table(spark, data_dir, "documents"), words=REPORTED_WORDS)
    return found.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"), "n_in_passages"
    )
