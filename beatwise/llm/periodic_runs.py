"""Periodic runs of words in texts: stretches that say the same thing over and over.

A run is a stretch of words that repeats with some period at least twice over
and cannot be extended. Runs are found from a dictionary of basic factors: for
each power of two, every stretch of that many words has a name, equal for
equal stretches, made from the names of its halves. Stretches that occur once
in their text are forgotten at once, so ordinary prose leaves the dictionary
almost empty after two or three doublings.

Occurrences of a stretch that overlap lie in arithmetic progressions. The
distance from an occurrence to its successor, and to the start of the next
progression, proposes a period if it is at most twice the stretch's length.
Each proposal is extended as far as the words repeat, and proposals that
extend to the same run count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatwise.llm import words as W

SHORTEST = 12  # words of a run, at least


class Runs(NamedTuple):
    """Runs ordered by start and period; ``starts`` counts the words of all texts together."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def _renamed(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names (small numbers) of the keys that occur more than once, and their places."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[names] > 1
    return names[again], places[again]


def _proposed(names: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)`` proposals from the repeated stretches of ``size`` words."""
    order = np.argsort(names, kind="stable")
    names, places = names[order], places[order]
    same = names[1:] == names[:-1]
    gaps = np.where(same, np.diff(places), 4 * size)
    bounds = np.flatnonzero(np.append(True, ~same))
    smallest = np.minimum.reduceat(np.append(gaps, 4 * size), bounds)
    step = np.repeat(smallest, np.diff(np.append(bounds, len(names))))[:-1]
    heads = np.flatnonzero(np.append(True, (gaps != step) | (gaps > size)))  # where progressions start
    following = np.searchsorted(heads, np.arange(len(names)), "right")
    head = np.append(heads, len(names) - 1)[following]
    jumps = np.where(names[head] == names, places[head] - places, 0)
    near, far = gaps <= 2 * size, (jumps > 0) & (jumps <= 2 * size)
    return np.concatenate([places[:-1][near], places[far]]), np.concatenate([gaps[near], jumps[far]])


def _common(values: np.ndarray, left: np.ndarray, right: np.ndarray, room: np.ndarray, direction: int) -> np.ndarray:
    """How many values are equal from ``left`` and ``right`` on, at most ``room``, forwards (1) or backwards (-1)."""
    found = np.zeros(len(left), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step := step >> 1:
        open_ = np.flatnonzero(found + step <= room)
        begins = [side[open_] + direction * found[open_] - (step if direction < 0 else 0) for side in (left, right)]
        one, two = (W.span_hashes(values, begin, begin + step) for begin in begins)
        found[open_[one == two]] += step
    return found


def find_runs(values: np.ndarray, first: np.ndarray, shortest: int = SHORTEST) -> Runs:
    """The runs of texts whose word hashes ``values`` lie one after the other; text ``t`` starts at ``first[t]``."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    names, places = _renamed(values + W.mix(text + np.uint64(1)), np.arange(len(values)))
    starts, periods, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    while len(names):
        if 6 * size > shortest:  # shorter stretches propose no run that longer ones miss
            for kept, new in zip((starts, periods), _proposed(names, places, size)):
                kept.append(new)
        second = np.searchsorted(places, places + size)
        whole = np.flatnonzero(places[np.minimum(second, len(places) - 1)] == places + size)
        names, places = _renamed(names[whole] * (names.max() + 1) + names[second[whole]], places[whole])
        size *= 2
    starts, periods = np.concatenate(starts), np.concatenate(periods)
    keys = np.unique(periods * (len(values) + 1) + starts)
    keys = keys[~np.isin(keys - 1, keys)]  # the place before proposes the same run
    periods, starts = np.divmod(keys, len(values) + 1)
    owner = np.searchsorted(first, starts, "right") - 1
    after = _common(values, starts, starts + periods, first[owner + 1] - starts - periods, 1)
    before = _common(values, starts, starts + periods, starts - first[owner], -1)
    starts, lengths = starts - before, before + periods + after
    good = np.flatnonzero(lengths >= np.maximum(shortest, 2 * periods))
    order = good[np.lexsort((periods[good], lengths[good], starts[good]))]
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    new = np.append(True, (np.diff(starts) != 0) | (np.diff(lengths) != 0))[:len(starts)]  # keeps the smallest period
    order = np.flatnonzero(new)[np.lexsort((periods[new], starts[new]))]
    return Runs(starts[order], lengths[order], periods[order])


def _collapsed(words: W.Words, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """The words outside of repetitions, joined by single spaces, and each text's length in bytes."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, runs.starts + runs.periods, 1)
    np.add.at(change, runs.starts + runs.lengths, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    starts, ends, text = words.starts[kept], words.ends[kept], words.text_of()[kept]
    spaced = np.append(text[1:] == text[:-1], False)[:len(kept)]  # another word of the text follows
    data = words.data.copy()
    data[ends[spaced]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends + spaced] -= 1
    lengths = np.bincount(text, ends + spaced - starts, len(words.first) - 1)
    return data[np.cumsum(edges[:-1], dtype=np.int8) > 0], lengths.astype(np.int64)


def collapse(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``documents`` with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists the periodic runs of at least ``shortest`` words as (start,
    length, period), counted in words from 0 and ordered by start and period.
    ``collapsed`` is the text with each run cut down to its first period, its
    words joined by single spaces. Null and empty texts have no words, no runs
    and an empty ``collapsed``; rows repeated in the input are repeated in the
    result, and input columns with the names of new ones are replaced.
    """
    kept = documents.drop("n_words", "runs", "collapsed")
    added = StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    position = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, sizes, pieces, lengths = [], [], [], [], []
            for _, data, offsets in W.text_slices(batch.column(position)):
                words = W.split_words(data, offsets)
                runs = find_runs(W.word_hashes(words), words.first, shortest)
                owner = np.searchsorted(words.first, runs.starts, "right") - 1
                piece, length = _collapsed(words, runs)
                counts.append(np.diff(words.first))
                sizes.append(np.bincount(owner, minlength=len(offsets) - 1))
                found.append(np.stack([runs.starts - words.first[owner], runs.lengths, runs.periods]))
                pieces.append(piece)
                lengths.append(length)
            if not counts:
                continue
            spans = pa.StructArray.from_arrays([*map(pa.array, np.concatenate(found, axis=1))], ["start", "length", "period"])
            ends = [np.append(0, np.cumsum(np.concatenate(part))) for part in (sizes, lengths)]
            texts = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(ends[1].astype(np.int64)),
                                                     pa.py_buffer(np.concatenate(pieces)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(ends[0].astype(np.int32), spans),
                 texts.cast(pa.string())], [*batch.schema.names, *added.names])

    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def summary(documents: DataFrame) -> DataFrame:
    """Per document ``(doc_id, text)``: the number of its runs, its longest run, and digests of runs and collapsed text.

    The longest run's ``exponent_milli`` is a thousand times its length over its
    period. Without runs the columns of the longest run are null.
    """
    found = collapse(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"], (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
