"""Packing of tokenised documents into sequences, by a grouping genetic algorithm.

A document longer than a sequence is cut into full pieces and one shorter first
piece. Full pieces fill a sequence alone. The others are dealt into blocks of
bounded size, and each block is packed by several islands: populations of
packings that evolve apart. In a crossover a packing takes over whole
well-filled sequences of another one, its own sequences holding the same pieces
are broken up, and the pieces this sets free go where they fit best. Between
epochs each island passes its best packing to the next one of the same block.
Pieces left in badly filled sequences are dealt into fewer blocks and packed
again, until one block holds them.

Spark distributes blocks and islands; a task only sees the lengths of a block.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from beatwise.session import checkpoint

END_OF_TEXT = "<|endoftext|>"
# The vocabulary's words; white space between them follows in the pattern.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"""
RUN_OF_SPACES = r"[\t-\r\x{85}\p{Z}]{2}"

BLOCK = 8192          # pieces packed together
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
WELL_FILLED = 0.97    # sequences filled less are packed again with those of other blocks


class ByteEncoder:
    """Byte-level BPE ids of texts, as little-endian 32-bit numbers.

    Only runs of white space need a pattern that looks ahead. Texts without
    them are split by a plain one, which takes much less time.
    """

    def __init__(self, ranks: bytes):
        from tiktoken import Encoding

        table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.plain, self.ahead = (
            Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
            for pattern in (WORDS + r"\s+", WORDS + r"\s+(?!\S)|\s+"))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; null texts have none."""
        for text, runs in zip(texts.to_pylist(), pc.match_substring_regex(texts, RUN_OF_SPACES).to_pylist()):
            encoding = self.ahead if runs else self.plain
            yield encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()


def cut(documents: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the pieces of every document.

    A document is its ids followed by ``end_id``; a null text is empty, so it is
    ``end_id`` alone. ``ids_crc32`` is the checksum of the piece's ids as
    little-endian 32-bit numbers. The rank file is read here and sent to the workers.
    """
    with open(ranks_path, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ByteEncoder(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, ids in enumerate(encoder.encode(batch.column(1))):
                ids += end
                size = len(ids) // 4
                bounds = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(low)
                    length.append(high - low)
                    crc.append(zlib.crc32(ids[4 * low:4 * high]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                 *(pa.array(values, pa.int64()) for values in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], rooms: list[int], capacity: int) -> list[int]:
    """A sequence for each piece: the fullest that has room, else a new one. ``rooms`` is updated.

    Sequences with the same room are kept together, and the rooms in use are
    the bits of one number, so finding the best fit is one shift and mask.
    """
    by_room, used, placed = {}, 0, []
    for number, room in enumerate(rooms):
        by_room.setdefault(room, []).append(number)
        used |= 1 << room
    for size in sizes:
        fits = used >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            same = by_room[room]
            number = same.pop()
            if not same:
                used ^= 1 << room
        else:
            number, room = len(rooms), capacity
            rooms.append(room)
        room -= size
        rooms[number] = room
        by_room.setdefault(room, []).append(number)
        used |= 1 << room
        placed.append(number)
    return placed


def fitness(packing: np.ndarray, sizes: np.ndarray, capacity: int) -> float:
    """Mean squared filling: fewer and fuller sequences are better."""
    filled = np.bincount(packing, sizes)
    return float(np.mean((filled / capacity) ** 2))


def crossover(taker: np.ndarray, giver: np.ndarray, sizes: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """``taker`` with some of the fullest sequences of ``giver``; pieces displaced by them are fitted in anew."""
    filled = np.bincount(giver, sizes)
    full = np.flatnonzero(filled >= np.median(filled))
    given = np.zeros(len(filled), bool)
    given[full[rng.random(len(full)) < rng.uniform(0.1, 0.4)]] = True
    moved = given[giver]
    broken = np.zeros(taker.max() + 1, bool)
    broken[taker[moved]] = True
    weak = np.bincount(taker, sizes) < 0.9 * capacity  # badly filled sequences gain most from a new start
    loose = (broken | weak)[taker] & ~moved
    child = taker.copy()
    child[moved] = giver[moved] + len(broken)
    settled = np.flatnonzero(~loose)
    _, child[settled] = np.unique(child[settled], return_inverse=True)
    rooms = (capacity - np.bincount(child[settled], sizes[settled]).astype(np.int64)).tolist() if len(settled) else []
    freed = np.flatnonzero(loose)
    freed = freed[np.argsort(-sizes[freed], kind="stable")]
    child[freed] = best_fit(sizes[freed].tolist(), rooms, capacity)
    return child


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after some generations, starting from ``elites`` and shuffled best-fit packings."""
    rng = np.random.default_rng(seed)
    population = [np.asarray(elite) for elite in elites]
    while len(population) < POPULATION:
        blur = sizes * rng.uniform(1 - 0.05 * len(population), 1, len(sizes))  # the first one is best-fit decreasing
        order = np.argsort(-blur, kind="stable")
        packing = np.empty(len(sizes), np.int64)
        packing[order] = best_fit(sizes[order].tolist(), [], capacity)
        population.append(packing)
    value = [fitness(packing, sizes, capacity) for packing in population]
    least = -(-int(sizes.sum()) // capacity)
    for _ in range(GENERATIONS):
        best = int(np.argmax(value))
        if population[best].max() + 1 == least:
            break
        taker, giver = rng.choice(len(population), 2, replace=False)
        child = crossover(population[taker], population[giver], sizes, capacity, rng)
        worst = int(np.argmin(value))
        if (new := fitness(child, sizes, capacity)) > value[worst]:
            population[worst], value[worst] = child, new
    return population[int(np.argmax(value))]


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Every ``(block, island, sizes, elites)`` with the one elite that its evolution gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                best = evolve(np.array(row["sizes"], np.int64), row["elites"], capacity,
                              seed=hash((row["block"], row["island"], epoch)) & 0x7FFFFFFF)
                yield pa.RecordBatch.from_pylist([row | {"elites": [best.tolist()]}], batch.schema)

    return islands.mapInArrow(run, islands.schema)


def _pack_once(pieces: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """``pieces`` with ``block`` and ``bin``, its sequence within the block."""
    names = pieces.columns
    item = F.struct("length", *(name for name in names if name != "length"))
    dealt = checkpoint(pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(blocks)).alias("block"))
                       .agg(F.sort_array(F.collect_list(item)).alias("items")))
    none = F.array().cast("array<array<bigint>>")
    islands = dealt.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.col("items.length").alias("sizes"), none.alias("elites"))
    for epoch in range(EPOCHS):
        islands = _epoch(islands.repartition("block", "island"), capacity, epoch)
        if epoch + 1 < EPOCHS:  # each island keeps its best packing and gets the one of the island before it
            moved = F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS))))
            islands = (islands.select("block", moved.alias("island"), "sizes", F.explode("elites").alias("elite"))
                       .groupBy("block", "island").agg(F.first("sizes").alias("sizes"), F.collect_list("elite").alias("elites")))
    best = islands.select("block", F.col("elites")[0].alias("elite")).groupBy("block").agg(
        F.min_by("elite", F.struct(F.array_max("elite"), "elite")).alias("elite"))
    return (dealt.join(best, "block").select("block", F.explode(F.arrays_zip("items", "elite")).alias("one"))
            .select("block", F.col("one.elite").alias("bin"), *(F.col(f"one.items.{name}").alias(name) for name in names)))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (as from ``cut``) with ``sequence_id`` and ``offset``, the place of each piece in its sequence.

    Every piece is packed, repeated rows too; offsets of a sequence are gapless
    from 0. Sequence ids are unique but not consecutive.
    """
    pieces = checkpoint(pieces)
    done = [pieces.where(F.col("length") >= capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    rest, level = pieces.where(F.col("length") < capacity), 0
    count = rest.count()
    while count:
        blocks = -(-count // BLOCK)
        placed = checkpoint(_pack_once(rest, blocks, capacity))
        size = F.sum("length").over(_sequence())
        ahead = F.sum("length").over(_sequence().orderBy("doc_id", "piece", "start", "ids_crc32").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)) - F.col("length")
        number = (F.lit(level) * (1 << 56) + F.col("block") * (1 << 20) + F.col("bin")).alias("sequence_id")
        judged = placed.select("*", size.alias("filled"), ahead.alias("offset"))
        full = (F.col("filled") >= WELL_FILLED * capacity) | F.lit(blocks == 1)
        done.append(judged.where(full).select(*pieces.columns, number, "offset"))
        if blocks == 1:
            break
        rest, level, before = judged.where(~full).select(*pieces.columns), level + 1, count
        count = rest.count()
        if count > before // 2:  # little was filled well, so packing again would not help
            done.append(judged.where(~full).select(*pieces.columns, number, "offset"))
            break
    packed = done[0]
    for part in done[1:]:
        packed = packed.unionByName(part)
    return packed


def _sequence() -> WindowSpec:
    return Window.partitionBy("block", "bin")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the rank file in the tokenizer folder."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return pack(cut(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
