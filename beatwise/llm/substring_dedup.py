"""Removal of long passages that already occur in an earlier document.

Documents are paths through a sparse De Bruijn graph of word k-mers. Every
window of 50 words is represented by the smallest k-mer hash inside it, so equal
windows always choose the same k-mer. Consecutive windows with one k-mer form a
compacted path. Where all documents through a k-mer share the same path, the
path is judged as a whole. Only where paths branch, at the borders of repeated
passages, single windows are looked up by their coordinates in the sources and
compared. Spark joins find the repeated k-mers, paths and windows; per document
only the removed ranges are gathered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatwise.llm import words as W
from beatwise.session import checkpoint

WINDOW = 50
KMER = 10
SPACE = re.compile(r"[\x20\x09-\x0D]+")
LAST = (1 << 63) - 1  # stands for a null id, which is later than all others


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` keys, by doubling the covered length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys


def paths(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(text, start, windows, kmer, path)`` of the compacted paths: where they start, their windows and hashes."""
    starts = W.window_starts(first, WINDOW)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    place = np.arange(len(hashes) - KMER + 1)
    kmers = W.span_hashes(hashes, place, place + KMER)
    bits = np.uint64(max(len(hashes), 2) - 1).item().bit_length()  # on equal hashes the leftmost k-mer wins
    keys = (kmers >> np.uint64(bits) << np.uint64(bits)) | place.astype(np.uint64)
    chosen = (_smallest(keys, WINDOW - KMER + 1)[starts] & np.uint64((1 << bits) - 1)).astype(np.int64)
    text = np.searchsorted(first, starts, "right") - 1
    begins = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])))
    windows = np.diff(np.append(begins, len(starts)))
    start = starts[begins]
    return (text[begins], start - first[text[begins]], windows, kmers[chosen[begins]],
            W.span_hashes(hashes, start, start + windows + WINDOW - 1))


def find_paths(documents: DataFrame) -> DataFrame:
    """``(doc, copy, start, windows, kmer, path)`` of the documents ``(doc, copy, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in W.text_slices(batch.column(2)):
                words = W.split_words(data, offsets)
                text, start, windows, kmer, path = paths(W.word_hashes(words), words.first)
                rows = pa.array(text + low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(kmer.view(np.int64)), pa.array(path.view(np.int64))],
                    ["doc", "copy", "start", "windows", "kmer", "path"])

    return documents.mapInArrow(run, "doc long, copy long, start int, windows int, kmer long, path long")


def _windows_of(texts: DataFrame) -> DataFrame:
    """``(doc, copy, start, window)``: every window of the ranges ``spans`` of ``(doc, copy, text, spans)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(3)
            for low, data, offsets in W.text_slices(batch.column(2)):
                words = W.split_words(data, offsets)
                here = spans.slice(low, len(offsets) - 1)
                values = here.flatten()
                text = np.repeat(np.arange(len(here)), here.value_lengths().to_numpy())
                count = values.field("windows").to_numpy().astype(np.int64)
                start = W.ranges(values.field("start").to_numpy().astype(np.int64), count)
                text = np.repeat(text, count)
                place = start + words.first[text]
                hashes = W.span_hashes(W.word_hashes(words), place, place + WINDOW)
                rows = pa.array(text + low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start.astype(np.int32)),
                     pa.array(hashes.view(np.int64))], ["doc", "copy", "start", "window"])

    return texts.mapInArrow(run, "doc long, copy long, start int, window long")


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``(doc, copy, spans)``: runs of windows that start in a document with a smaller ``doc`` too."""
    found = checkpoint(find_paths(texts))
    kmers = found.groupBy("kmer").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    shared = checkpoint(found.join(kmers.where("first_doc < last_doc").drop("last_doc"), "kmer"))
    owners = shared.groupBy("kmer", "path").agg(F.min("doc").alias("path_doc"))
    owned = checkpoint(shared.join(owners, ["kmer", "path"]))
    whole = owned.where("doc > path_doc").select("doc", "copy", "start", "windows")
    branching = owned.where("doc = path_doc and first_doc < doc").select("kmer").distinct()
    borders = owned.where("doc = path_doc").join(branching, "kmer", "left_semi")
    spans = F.collect_list(F.struct("start", "windows")).alias("spans")
    windows = _windows_of(texts.join(borders.groupBy("doc", "copy").agg(spans), ["doc", "copy"])
                          .select("doc", "copy", "text", "spans"))
    windows = checkpoint(windows)
    earliest = windows.groupBy("window").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    single = (windows.join(earliest.where("first_doc < last_doc").drop("last_doc"), "window").where("first_doc < doc")
              .select("doc", "copy", "start", F.lit(1).alias("windows")))
    return whole.unionByName(single).groupBy("doc", "copy").agg(spans)


def _identified(documents: DataFrame) -> DataFrame:
    """Documents by a non-null id and a hash of their text, which tells rows with the same id apart."""
    return documents.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.xxhash64("text").alias("copy"), "text")


def removed_words(n_words: int, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which words of a text lie in one of the given runs of windows."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + windows + WINDOW - 1, -1)
    return np.cumsum(change[:-1]) > 0


def deduplicate(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a run of 50 words that also starts in a document
    with a smaller id. ``kept_text`` is the other words joined by single spaces, or
    the unchanged text where nothing was removed. Null ids are later than all
    others; a null text has no words and stays null.
    """
    fixed = documents.drop("n_words", "n_removed", "kept_text")
    marked = fixed.withColumns({"__doc": F.coalesce("doc_id", F.lit(LAST)), "__copy": F.xxhash64("text")})
    spans = repeated_ranges(_identified(fixed))
    spans = spans.select(F.col("doc").alias("__doc"), F.col("copy").alias("__copy"), F.col("spans").alias("__spans"))
    joined = marked.join(spans, ["__doc", "__copy"], "left").select(*fixed.columns, "__spans")
    fixed_names, position = fixed.columns, fixed.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(position), batch.column(len(fixed_names))
            counts, removed, kept = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), texts.to_pylist()
            for low, data, offsets in W.text_slices(texts):
                words = W.split_words(data, offsets)
                counts[low:low + len(offsets) - 1] = np.diff(words.first)
            for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)).tolist():
                ranges = spans[i].values
                gone = removed_words(int(counts[i]), ranges.field("start").to_numpy().astype(np.int64),
                                     ranges.field("windows").to_numpy().astype(np.int64))
                removed[i] = gone.sum()
                kept[i] = " ".join([word for word, out in zip(_words(kept[i]), gone.tolist()) if not out])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts), pa.array(removed), pa.array(kept, pa.string())],
                [*fixed_names, "n_words", "n_removed", "kept_text"])

    added = StructType.fromDDL("n_words long, n_removed long, kept_text string")
    return joined.mapInArrow(run, StructType([*fixed.schema, *added]))


def _words(text: str) -> list[str]:
    return [word for word in SPACE.split(text) if word]


def deduplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of every document before and after, and a digest of the words that stay."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    words = F.filter(F.split(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return deduplicate(documents).select("doc_id", "n_words", "n_removed",
                                         F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
