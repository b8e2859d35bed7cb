"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every word is the average of the vectors of its character n-grams (with the
spaces around it) and of the whole word, so a misspelt or unseen word shares
the vectors of the words it resembles. Word vectors are averaged over short
windows of a text, and a linear softmax scores each window. Embeddings and softmax are
trained jointly with Adam, on the odds that a text has a toxic window.

A text's own score follows from the share of its windows that are toxic, so it does
not grow with the text's length. Which share tells toxic texts from others is
fitted to the training texts as well.

The tasks hold the training texts and work out the slopes of each step; the driver
only adds them up, so its memory depends on the model and not on the texts. With two
classes the softmax needs only the difference of its two rows, and averaging is linear,
so each n-gram is reduced to one number before windows are scored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from beatwise.llm import words as W
from beatwise.session import checkpoint

BUCKETS = 1 << 17
DIMENSIONS = 4
NGRAMS = (5,)
WINDOW = 4
LEAST = 1e-5   # added to the share of toxic windows, of which logarithms are taken
PARTS = 8      # tasks that share the training texts; the driver gets the slopes of each at every step


class Model(NamedTuple):
    """A score per n-gram bucket and the windows' bias; then what the share of toxic windows means for a text."""

    scores: np.ndarray
    bias: float
    slope: float
    offset: float


class Slice(NamedTuple):
    """Training texts as numbers: each word's place in a vocabulary, each text's first word, the vocabulary's n-grams."""

    number: np.ndarray
    first: np.ndarray
    bucket: np.ndarray
    owner: np.ndarray
    toxic: np.ndarray


def _ngram_buckets(words: W.Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the n-grams of the chosen words, and how many each word has."""
    lengths = words.ends[chosen] - words.starts[chosen]
    begins = np.cumsum(lengths + 1) - lengths  # each word after one space, one more at the end
    packed = np.full(int(lengths.sum()) + len(lengths) + 1, 32, np.uint8)
    packed[W.ranges(begins, lengths)] = words.data[W.ranges(words.starts[chosen], lengths)]
    values = W.LOWER_VALUES[packed]
    starts, ends, owner = [begins - 1], [begins + lengths + 1], [np.arange(len(chosen))]
    for n in NGRAMS:
        counts = np.maximum(lengths + 3 - n, 0)
        starts.append(W.ranges(begins - 1, counts))
        ends.append(starts[-1] + n)
        owner.append(np.repeat(np.arange(len(chosen)), counts))
    hashes = W.span_hashes(values, np.concatenate(starts), np.concatenate(ends))
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owner)


def _distinct(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """One position for each distinct word, and each word's number among the distinct ones."""
    _, chosen, number = np.unique(W.word_hashes(words, lower=True), return_index=True, return_inverse=True)
    return chosen, number


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window; a text's last window may be shorter."""
    lengths = np.diff(first)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    begin = np.repeat(first[:-1] - (np.cumsum(counts) - counts) * WINDOW, counts) + np.arange(counts.sum()) * WINDOW
    return begin, np.minimum(first[1:][text] - begin, WINDOW), text


def _log_odds(per_window: np.ndarray, text: np.ndarray, texts: int, empty: float) -> tuple[np.ndarray, np.ndarray]:
    """Log of the summed odds of each text's windows, and each window's share of that sum."""
    top = np.full(texts, -np.inf)
    np.maximum.at(top, text, per_window)
    parts = np.exp(per_window - top[text])
    total = np.bincount(text, parts, texts)
    odds = np.full(texts, empty)
    some = total > 0
    odds[some] = top[some] + np.log(total[some])
    return odds, parts / total[text]


def _slices(texts: pa.Array, toxic: np.ndarray) -> Iterator[Slice]:
    for low, data, offsets in W.text_slices(texts):
        words = W.split_words(data, offsets)
        chosen, number = _distinct(words)
        bucket, owner = _ngram_buckets(words, chosen)
        yield Slice(number.astype(np.int32), words.first, bucket.astype(np.int32), owner.astype(np.int32),
                    toxic[low:low + len(offsets) - 1])


def _per_window(part: Slice, scores: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds, number of words and text of every window."""
    own = np.maximum(np.bincount(part.owner), 1)
    per_word = np.bincount(part.owner, scores[part.bucket], len(own)) / own
    begin, length, text = _windows(part.first)
    odds = np.add.reduceat(per_word[part.number], begin) if len(begin) else np.zeros(0)
    return odds + bias, length, text


def slopes(part: Slice, scores: np.ndarray, bias: float, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Slope of the loss by n-gram score and by bias; ``weights`` balance the two labels."""
    per_window, length, text = _per_window(part, scores, bias)
    odds, share = _log_odds(per_window, text, len(part.toxic), bias)
    error = (1 / (1 + np.exp(-odds)) - part.toxic) * weights[part.toxic.astype(int)]
    by_window = error[text] * share
    by_word = np.bincount(part.number, np.repeat(by_window, length), part.owner.max(initial=-1) + 1)
    by_word /= np.maximum(np.bincount(part.owner), 1)
    return np.bincount(part.bucket, by_word[part.owner], BUCKETS), float(by_window.sum())


def toxic_share(part: Slice, scores: np.ndarray, bias: float) -> np.ndarray:
    """The average probability of each text's windows to be toxic."""
    per_window, _, text = _per_window(part, scores, bias)
    windows = np.bincount(text, minlength=len(part.first) - 1)
    return np.bincount(text, 1 / (1 + np.exp(-np.clip(per_window, -50, 50))), len(windows)) / np.maximum(windows, 1)


def _fit_line(shares: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the log odds of being toxic by the logarithm of the share (logistic regression)."""
    given = np.stack([np.log(shares + LEAST), np.ones(len(shares))], axis=1)
    line, weight = np.zeros(2), 1 / len(toxic)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(given @ line, -30, 30)))
        slope = given.T @ (chance - toxic) * weight + [1e-4 * line[0], 0]
        bend = (given * (weight * chance * (1 - chance))[:, None]).T @ given + 1e-4 * np.eye(2)
        line -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(line[0]), float(line[1])


def _train(parts: DataFrame, clean: int, toxic: int, steps: int = 60, rate: float = 0.5, seed: int = 7) -> Model:
    """Fit the model to training texts held as pickled slices."""
    context = parts.sparkSession.sparkContext
    weights = np.array([0.5 / clean, 0.5 / toxic])
    rng = np.random.default_rng(seed)
    params = {"vectors": rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)), "softmax": rng.normal(0, 1, DIMENSIONS),
              "bias": np.array([np.log(toxic / clean) - 3.0])}
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in params.items()}
    for step in range(1, steps + 1):
        sent = context.broadcast((params["vectors"] @ params["softmax"], params["bias"][0]))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            by_bucket, by_bias = np.zeros(BUCKETS), 0.0
            for batch in batches:
                for data in batch.column(0):
                    found = slopes(pickle.loads(data.as_py()), *sent.value, weights)
                    by_bucket += found[0]
                    by_bias += found[1]
            yield pa.RecordBatch.from_arrays([pa.array([by_bucket.astype(np.float32).tobytes()]), pa.array([by_bias])], ["slopes", "bias"])

        by_bucket, by_bias = np.zeros(BUCKETS), 0.0
        for row in parts.mapInArrow(add_up, "slopes binary, bias double").collect():
            by_bucket += np.frombuffer(row.slopes, np.float32)
            by_bias += row.bias
        sent.destroy()
        found = {"vectors": by_bucket[:, None] * params["softmax"] + 1e-6 * params["vectors"],
                 "softmax": by_bucket @ params["vectors"], "bias": np.array([by_bias])}
        for name, slope in found.items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            params[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square.max() / (1 - 0.99 ** step)) + 1e-12)
    scores, bias = (params["vectors"] @ params["softmax"]).astype(np.float32), float(params["bias"][0])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                part = pickle.loads(data.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(toxic_share(part, scores, bias)), pa.array(part.toxic)], ["share", "toxic"])

    shares = parts.mapInArrow(measure, "share double, toxic double").toPandas()
    return Model(scores, bias, *_fit_line(shares["share"].to_numpy(), shares["toxic"].to_numpy()))


def fit(documents: DataFrame, labels: DataFrame, per_label: int = 4000) -> Model | None:
    """Train on a bounded sample of labelled documents; None without documents of both labels.

    ``labels`` holds ``(doc_id, toxic)``; rows with a null in either are left
    out, and a document labelled twice counts as toxic if any label says so.
    At most ``per_label`` documents of each label are taken, in the order of a
    hash of their id, each with its whole text.
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    order = F.xxhash64("doc_id")
    sample = (known.where("toxic = 1").orderBy(order, "doc_id").limit(per_label)
              .unionByName(known.where("toxic = 0").orderBy(order, "doc_id").limit(per_label)))
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch.column(0), batch.column(1).to_numpy()):
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(part)]), pa.array([part.toxic.sum()]),
                                                  pa.array([len(part.toxic)])], ["data", "toxic", "texts"])

    parts = checkpoint(rows.repartition(PARTS, "doc_id").select("text", F.col("toxic").cast("double"))
                       .mapInArrow(prepare, "data binary, toxic double, texts long"))
    toxic, texts = parts.agg(F.sum("toxic"), F.sum("texts")).first()
    return _train(parts.select("data").coalesce(PARTS), texts - toxic, toxic) if texts and 0 < toxic < texts else None


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """``documents`` with a column ``toxicity`` from 0 to 1, computed on whole texts.

    Null and empty texts get the score of a text without any toxic window. Without
    a model nothing is known to be toxic, and every text scores 0.
    """
    kept = documents.drop("toxicity")
    if model is None:
        return kept.withColumn("toxicity", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*kept.schema, StructField("toxicity", DoubleType())])
    position = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, bias, slope, offset = shared.value
        for batch in batches:
            shares = [toxic_share(part, scores, bias) for part in _slices(batch.column(position), np.zeros(batch.num_rows))]
            odds = slope * np.log(np.concatenate([np.zeros(0), *shares]) + LEAST) + offset
            found = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "toxicity"])

    return kept.mapInArrow(run, schema)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones.

    The other fifth (by a checksum of the id) is held out to measure accuracy;
    documents without an id are held out too.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = fit(documents, labels.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
