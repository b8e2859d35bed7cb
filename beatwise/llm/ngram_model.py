"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

The filter holds how frequent words and word pairs are, quantised to powers of
two: an n-gram of level ``q`` is entered as ``q`` keys, and asking for the levels
in turn until one is missing gives it back. Every n-gram is held from its first
occurrence on, so the filter grows with the number of distinct n-grams. It goes to
the tasks in segments of bounded size. Where there are several, a task gathers the
n-grams of many texts and asks one segment after the other, holding one at a time.

Pair frequencies are smoothed with the frequency of the single word. Beside the
model's score every text gets a base score from exact word counts: those of
frequent words, bounded in number in the same way, are sent to the tasks, all
others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatwise.llm import words as W
from beatwise.session import checkpoint

COMMON = 1 << 20        # words this frequent have their exact count sent to every task
ENTRY_BITS = 12         # filter bits for each level of each n-gram
SEGMENT_BYTES = 40_000_000  # filter that a task holds at a time
SHARD_TOKENS = 1 << 21  # training tokens for each shard of the key space
ASKED = 4_000_000       # tokens that a task looks up together if the filter has several segments
PROBES = 4
PAIR_WEIGHT = 0.1       # share of the pair frequency in a token's probability
KEY_BITS = 52
GATHERED = 12_000_000   # n-grams that a task counts together before it hands them on
END = np.uint64(0x5DEECE66D1234567)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: each text's words in lower case (A-Z), then one end token."""
    words = W.split_words(data, offsets)
    return np.insert(W.word_hashes(words, lower=True), words.first[1:], END), words.first + np.arange(len(offsets))


def pair_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A key per token for it and the one before; a text's first token follows an end."""
    before = np.roll(hashes, 1)
    before[first[:-1]] = END
    return W.mix(before * np.uint64(3) + hashes)


def _counted(texts: Iterator[pa.RecordBatch], keys_of) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct keys and their counts, over as many texts at a time as memory allows."""
    held, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(np.concatenate(held))
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[starts], np.diff(np.append(starts, len(keys)))

    for batch in texts:
        for _, data, offsets in W.text_slices(batch.column(0)):
            held.append(keys_of(*tokens(data, offsets)))
            size += len(held[-1])
            if size > GATHERED:
                yield merged()
                held, size = [], 0
    if size:
        yield merged()


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: exact counts of all tokens, by the hash of the word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(batches, lambda hashes, first: hashes):
            for low in range(0, len(keys), 100_000):
                part = slice(low, low + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(counts[part])], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Filter(NamedTuple):
    """A filter in segments; ``places`` has each shard's segment (-1: nothing held), first bit and number of bits."""

    segments: list[Broadcast]
    places: np.ndarray
    total: int


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for one occurrence, then one more for every doubling."""
    return np.frexp(counts.astype(float))[1].astype(np.int64)


def _bits(keys: np.ndarray, level: int, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    """The bit of each key for one level and probe, among the ``size`` bits of its shard."""
    place = W.mix(keys + np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    return ((place >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> np.uint64(KEY_BITS - shards.bit_length() + 1)).astype(np.int64)


def build_filter(texts: DataFrame, total: int, segment_bytes: int = SEGMENT_BYTES) -> Filter:
    """The filter of all words and word pairs of ``texts``, which have ``total`` tokens.

    Tasks hand on sorted keys as differences, ordered by byte, which compress
    well. Each shard of the key space adds up its counts and makes its own part of
    the filter, as large as its n-grams need. Parts are joined to segments.
    """
    spark = texts.sparkSession
    least = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TOKENS)
    shards = 1 << (least - 1).bit_length()

    def ngrams(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.concatenate([W.mix(hashes), pair_keys(hashes, first)]) >> np.uint64(64 - KEY_BITS)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(batches, ngrams):
            bounds = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
            for shard, (low, high) in enumerate(zip(bounds, bounds[1:])):
                if high > low:
                    gaps = np.diff(keys[low:high], prepend=np.uint64(0))
                    packed = [values.view(np.uint8).reshape(high - low, -1).T.tobytes()
                              for values in (gaps, counts[low:high].astype(np.uint32))]
                    yield pa.RecordBatch.from_arrays([pa.array([shard]), *(pa.array([one], pa.binary()) for one in packed)],
                                                     ["shard", "gaps", "counts"])

    def part(rows: pd.DataFrame) -> pd.DataFrame:
        unpack = lambda data, kind: np.frombuffer(data, np.uint8).reshape(kind().itemsize, -1).T.copy().view(kind)[:, 0]
        keys = np.concatenate([np.cumsum(unpack(one, np.uint64)) for one in rows["gaps"]])
        counts = np.concatenate([unpack(one, np.uint32) for one in rows["counts"]])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, level = keys[starts], levels(np.add.reduceat(counts, starts))
        bits = np.zeros(-(-int(level.sum()) * ENTRY_BITS // 8) * 8, bool)
        for q in range(1, int(level.max()) + 1):
            chosen = keys[level >= q]
            for probe in range(PROBES):
                bits[_bits(chosen, q, probe, np.uint64(len(bits)))] = True
        return pd.DataFrame({"shard": [int(rows["shard"].iloc[0])], "bits": [np.packbits(bits).tobytes()]})

    made = checkpoint(texts.select("text").mapInArrow(gather, "shard long, gaps binary, counts binary")
                      .groupBy("shard").applyInPandas(part, "shard long, bits binary"))
    size = made.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0))).first()[0]
    places = np.full((3, shards), -1, np.int64)
    segments, held, used = [], [], 0
    for shard, bits in made.coalesce(max(1, -(-size // segment_bytes))).toLocalIterator():
        if held and used + len(bits) > segment_bytes:
            segments.append(spark.sparkContext.broadcast(np.concatenate(held)))
            held, used = [], 0
        places[:, shard] = len(segments), 8 * used, 8 * len(bits)
        held.append(np.frombuffer(bits, np.uint8))
        used += len(bits)
    if held:
        segments.append(spark.sparkContext.broadcast(np.concatenate(held)))
    return Filter(segments, places, total)


def _loaded(segment: Broadcast, keep: bool) -> np.ndarray:
    """A segment's bytes. Unless ``keep``, they are read anew each time, so that a task never holds all segments."""
    path = getattr(segment, "_path", None)
    return segment.value if keep or path is None else segment.load_from_path(path)


def _find_levels(keys: np.ndarray, level: np.ndarray, held: Filter, number: int, data: np.ndarray) -> None:
    """Set the ``level`` of the n-grams whose shard lies in segment ``number``, which has the bytes ``data``."""
    keys = keys >> np.uint64(64 - KEY_BITS)
    shard = _shard(keys, held.places.shape[1])
    open_keys, q = np.flatnonzero(held.places[0][shard] == number), 0
    while len(open_keys):
        q += 1
        for probe in range(PROBES):
            _, start, size = held.places[:, shard[open_keys]]
            bit = start + _bits(keys[open_keys], q, probe, size.view(np.uint64))
            open_keys = open_keys[(data[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1]
        level[open_keys] = q


def frequency(level: np.ndarray, total: int) -> np.ndarray:
    """The share of ``total`` tokens that n-grams of each level have; 0 for those not held."""
    middle = np.sqrt(2.0 ** (level - 1.0) * (2.0 ** level - 1))  # of the level's smallest and largest count
    return np.where(level > 0, middle / total, 0.0)


class Asked(NamedTuple):
    """Texts of a batch from ``low`` on: their distinct words and word pairs, which of them each token is, and their levels."""

    batch: pa.RecordBatch
    low: int
    first: np.ndarray
    words: np.ndarray
    word: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    word_level: np.ndarray
    pair_level: np.ndarray


def _looked_up(batches: Iterator[pa.RecordBatch], position: int, held: Filter) -> Iterator[Asked]:
    """Slices of texts with the levels of their distinct words and pairs."""
    waiting, size = [], 0

    def answer() -> None:
        for number, segment in enumerate(held.segments):
            data = _loaded(segment, len(held.segments) == 1)
            for one in waiting:
                _find_levels(W.mix(one.words), one.word_level, held, number, data)
                _find_levels(one.pairs, one.pair_level, held, number, data)
            del data

    for batch in batches:
        for low, data, offsets in W.text_slices(batch.column(position)):
            hashes, first = tokens(data, offsets)
            words, word = np.unique(hashes, return_inverse=True)
            pairs, pair = np.unique(pair_keys(hashes, first), return_inverse=True)
            waiting.append(Asked(batch, low, first, words, word.astype(np.int32), pairs, pair.astype(np.int32),
                                 np.zeros(len(words), np.int8), np.zeros(len(pairs), np.int8)))
            size += len(hashes)
            if len(held.segments) < 2 or size > ASKED:
                answer()
                yield from waiting
                waiting, size = [], 0
    if waiting:
        answer()
        yield from waiting


def score(documents: DataFrame, training: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """``documents`` with token counts, the base score and the model's score (log10 probabilities).

    Adds ``n_tokens``, ``n_known`` (tokens that the training texts hold),
    ``train_tokens``, ``base_score`` and ``score``. Null texts are empty: one end
    token. With no training texts every token is equally unlikely. A task holds
    ``segment_bytes`` of the model at a time.
    """
    spark = documents.sparkSession
    fixed = documents.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    counts = checkpoint(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.where(F.col("n") * COMMON >= total).toPandas().sort_values("word")  # at most COMMON rows
    held = build_filter(training, max(total, 1), segment_bytes)
    shared = spark.sparkContext.broadcast((common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))
    scale = np.log10(total + 0.1 * (distinct + 1))
    unseen = 0.1 / max(total, 1)
    position = fixed.columns.index("text")
    names = fixed.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, exact = shared.value
        for asked in _looked_up(batches, position, held):
            batch, low, first, single, number = asked[:5]
            share = frequency(asked.word_level, held.total)
            begin = first[:-1]
            place = np.minimum(np.searchsorted(words, single.view(np.int64)), max(len(words) - 1, 0))
            known = words[place] == single.view(np.int64) if len(words) else np.zeros(len(single), bool)
            base = np.where(known, np.log10(exact[place] + 0.1), 0.0) if len(words) else np.zeros(len(single))
            before = np.roll(share[number], 1)
            before[begin] = share[np.searchsorted(single, END)]
            after = frequency(asked.pair_level, held.total)[asked.pair]
            likely = np.minimum(np.divide(after, before, out=np.zeros(len(after)), where=before > 0), 1)
            chance = (1 - PAIR_WEIGHT) * np.maximum(share[number], unseen) + PAIR_WEIGHT * likely
            rare = ~known[number]
            ends = np.cumsum(np.append(0, rare))[first]
            yield pa.RecordBatch.from_arrays(
                [*(column.slice(low, len(begin)) for i, column in enumerate(batch.columns) if i != position),
                 pa.array(np.diff(first)), pa.array(np.add.reduceat(known[number].astype(np.int64), begin)),
                 pa.array(np.add.reduceat(base[number], begin)), pa.array(np.add.reduceat(np.log10(chance), begin)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(single[number[rare]].view(np.int64)))],
                [*(name for name in names if name != "text"), "n_tokens", "n_common", "common_score", "score", "rare"])

    schema = StructType([*fixed.drop("text").schema, *StructType.fromDDL(
        "n_tokens long, n_common long, common_score double, score double, rare array<long>")])
    scored = checkpoint(fixed.mapInArrow(run, schema)).withColumn("__row", F.monotonically_increasing_id())
    rare = (scored.select("__row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("__row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare_score")))
    whole = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(scale))
    return scored.join(rare, "__row", "left").select(
        *(name for name in names if name != "text"), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        whole.alias("base_score"), "score")


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them; a checksum of the id picks the others.

    Documents without an id are held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True)).alias("held_out")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", held_out, "text")
    return score(documents, documents.where(~F.col("held_out")))
