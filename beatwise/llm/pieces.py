"""Encoding and decoding with a SentencePiece BPE model, by vectorised merge rounds.

Texts are cut before spaces and after line feeds, which no piece of such a model
crosses, and each distinct word is encoded once. A word is also cut wherever no
piece can cross, so long strings without spaces fall into short parts. All new
words of a batch lie in one flat array of symbols. In every round each part finds its
best-ranked neighbouring pair and merges it wherever it stands, from left to right, and
all parts do so at once. The array is compacted, and the rounds end when no part has a
pair left to merge. Characters outside the vocabulary become byte pieces.

This equals one merge at a time because a merge never brings up a better pair, which
is checked for every piece when a model is loaded. Where pieces share a rank, as
those of spaces do, a part merges one pair in a round.

The model file is read with the sentencepiece library; the merges are numpy.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
NONE = np.int64(1 << 40)   # rank of a pair that never merges
REMEMBERED = 400_000       # distinct words whose encoding a worker keeps at a time
WORDS = re.compile(r" *[^ \n]+\n*| +\n*|\n+")


def _key(*characters: str) -> int:
    """One number for a few characters in a row."""
    return sum(ord(c) << 21 * i for i, c in enumerate(reversed(characters)))


class PieceModel:
    """Vocabulary, merge ranks and byte pieces of a BPE model with an identity normaliser."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=data)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.bytes = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.byte_of = {piece: value for value, piece in enumerate(self.bytes)}
        self.special = special
        self.control = {i for i in ids if model.is_control(i)}
        normal = {self.pieces[i]: i for i in ids if i not in special}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece[:-1] for piece in normal):
            raise ValueError("the vocabulary has pieces that cross a space or a line feed")
        self.symbols = dict(normal)  # pieces, and characters that occur only inside pieces
        for piece in normal:
            for character in piece:
                self.symbols.setdefault(character, len(self.pieces) + len(self.symbols))
        self.first_symbol = -1 - np.arange(0x110000, dtype=np.int32)  # of every code point; unknown ones are negative
        for text, i in self.symbols.items():
            if len(text) == 1:
                self.first_symbol[ord(text)] = i
        order = sorted(normal.values(), key=lambda i: -model.get_score(i))
        rank, scores = {}, {}
        for i in order:
            rank[i] = scores.setdefault(model.get_score(i), len(scores))
        pairs = {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank[i], i)
        # Pieces of two characters, and all three characters in a row inside longer ones.
        self.joined = [np.array(sorted({_key(*piece[i:i + n]) for piece in normal if n == len(piece) or n == 3
                                        for i in range(len(piece) - n + 1)}), np.int64) for n in (2, 3)]
        keys = np.array(sorted(pairs), np.int64)
        self.bits = 20
        self.slots = np.full(1 << self.bits, -1, np.int64)
        self.slot_rank = np.full(1 << self.bits, NONE, np.int64)
        self.slot_piece = np.zeros(1 << self.bits, np.int64)
        self.probes = 0
        slot, waiting = self._slot(keys), np.arange(len(keys))
        while len(waiting):  # open addressing: whoever finds its slot taken goes on to the next
            free = self.slots[slot[waiting]] == -1
            self.slots[slot[waiting[free]]] = keys[waiting[free]]
            waiting = waiting[self.slots[slot[waiting]] != keys[waiting]]
            slot[waiting] = (slot[waiting] + 1) & ((1 << self.bits) - 1)
            self.probes += 1
        self.slot_rank[slot] = [pairs[key][0] for key in keys.tolist()]
        self.slot_piece[slot] = [pairs[key][1] for key in keys.tolist()]
        ranks, times = np.unique([rank[i] for i in normal.values()], return_counts=True)
        self.shared, self.spaces = ranks[times > 1], 0
        self.encode_words(list(normal))
        if not any(piece.startswith(2 * SPACE) and piece.strip(SPACE) for piece in normal):
            sizes = [len(self.pieces[i]) for i in self.encode_words([SPACE * 999])[0]]
            self.spaces = sizes[0] if len(set(sizes[:-1])) == 1 else 0

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of symbol pairs."""
        keys = left << 32 | right
        slot = self._slot(keys)
        for _ in range(self.probes):
            held = self.slots[slot]
            missed = np.flatnonzero((held != keys) & (held != -1))
            if not len(missed):
                break
            slot[missed] = (slot[missed] + 1) & ((1 << self.bits) - 1)
        good = self.slots[slot] == keys
        return np.where(good, self.slot_rank[slot], NONE), self.slot_piece[slot]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Piece ids of words whose spaces are written as ``SPACE``."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.first_symbol[characters].astype(np.int64)
        ends = np.cumsum(lengths)
        starts = np.ones(len(characters), bool)
        starts[1:] = ~np.isin(characters[:-1] << 21 | characters[1:], self.joined[0])
        inside = np.isin(characters[:-2] << 42 | characters[1:-1] << 21 | characters[2:], self.joined[1])
        starts[1:-1] &= ~inside
        starts[2:] &= ~inside
        starts[ends[:-1][ends[:-1] < len(characters)]] = True
        if self.spaces:  # the leftmost pieces of a long run of spaces are all alike
            at = np.arange(len(characters))
            blank = characters == ord(SPACE)
            run = np.maximum.accumulate(np.where(~blank | starts, at + ~blank, 0))
            starts |= blank & (at > run) & ((at - run) % self.spaces == 0)
        word = np.cumsum(starts)  # parts of words that no piece crosses
        done_symbol, done_place = [], []
        place = np.arange(len(symbols))
        known = np.maximum(symbols, 0)
        reached = np.full(word[-1] + 1 if len(word) else 0, -1)  # rank of each part's last merge
        while len(symbols):
            rank, merged = self._ranked(known[:-1], known[1:])
            rank[(word[:-1] != word[1:]) | (symbols[:-1] < 0) | (symbols[1:] < 0)] = NONE
            rank = np.append(rank, NONE)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, starts)
            single = np.isin(best, self.shared)  # pieces of equal rank, which may follow from each other
            if ((best <= reached[word[starts]]) & ~single).any():
                raise ValueError("a merge brings up a better pair than the one before")
            reached[word[starts]] = best
            sizes = np.diff(np.append(starts, len(word)))
            hits = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank < NONE))
            apart = np.append(True, np.diff(hits) > 1)[:len(hits)]
            order = np.arange(len(hits))
            chosen = (order - np.maximum.accumulate(np.where(apart, order, 0))) % 2 == 0  # every other one of neighbours
            leftmost = np.append(True, word[hits[1:]] != word[hits[:-1]])[:len(hits)]
            hits = hits[np.where(np.repeat(single, sizes)[hits], leftmost, chosen)]
            symbols[hits] = merged[hits]
            alive = np.repeat(best < NONE, sizes)
            done_symbol.append(symbols[~alive])
            done_place.append(place[~alive])
            alive[hits + 1] = False
            symbols, word, place = symbols[alive], word[alive], place[alive]
            known = np.maximum(symbols, 0)
        if not done_symbol:
            return [[] for _ in words]
        order = np.argsort(np.concatenate(done_place))
        symbols, place = np.concatenate(done_symbol)[order], np.concatenate(done_place)[order]
        bounds = np.searchsorted(place, np.append(0, ends)).tolist()
        ids = symbols.tolist()
        if len(symbols) and (symbols.min() < 0 or symbols.max() >= len(self.pieces)):
            extra = {i: c for c, i in self.symbols.items() if i >= len(self.pieces)}
            return [[piece for i in ids[a:b] for piece in (
                [i] if 0 <= i < len(self.pieces)
                else [self.bytes[value] for value in (extra[i] if i >= 0 else chr(-1 - i)).encode()])]
                for a, b in zip(bounds, bounds[1:])]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that are not UTF-8 become replacement characters."""
        if self.special.isdisjoint(ids):
            return "".join(map(self.pieces.__getitem__, ids)).replace(SPACE, " ")
        text, run = [], bytearray()
        for i in [*ids, None]:
            if i in self.byte_of:
                run.append(self.byte_of[i])
                continue
            if run:
                text.append(run.decode(errors="replace"))
                run.clear()
            if i is not None and i not in self.control:
                text.append(self.pieces[i])
        return "".join(text).replace(SPACE, " ")


def split(text: str) -> list[str]:
    """Words with the spaces before and line feeds after them; one more space comes first, as the model expects."""
    return WORDS.findall(" " + text) if text else []


class Encoder:
    """Encodes texts, keeping the words met lately: their ids, and their decoded text where it differs.

    Words are kept in two generations. When the younger is full it replaces the
    older, so words in frequent use stay and memory is bounded.
    """

    def __init__(self, data: bytes):
        self.model = PieceModel(data)
        self.ids, self.older, self.decoded = {}, {}, {}

    def _learn(self, words: set[str]) -> None:
        if len(self.ids) > REMEMBERED:
            self.older, self.ids = self.ids, {}
        words = {word for word in words if word not in self.ids}
        known = self.older.keys() & words
        self.ids.update({word: self.older[word] for word in known})
        new = list(words - known)
        for word, ids in zip(new, self.model.encode_words([word.replace(" ", SPACE) for word in new])):
            self.ids[word] = repr(ids)[1:-1].replace(" ", "")
            if (decoded := self.model.decode(ids)) != word:
                self.decoded[word] = decoded

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """``(ids as decimal text joined by commas, text decoded from them)`` for each text."""
        for low in range(0, len(texts), 256):
            split_texts = [split(text.replace(SPACE, " ")) for text in texts[low:low + 256]]
            self._learn(set().union(*split_texts))
            for words in split_texts:
                decoded = "".join(map(self.decoded.get, words, words) if self.decoded else words)
                yield ",".join(map(self.ids.__getitem__, words)), decoded[1:]


def encode_ids(encoder: Encoder, text: str) -> list[int]:
    """The piece ids of one text."""
    ((ids, _),) = encoder.encode([text])
    return [int(i) for i in ids.split(",")] if ids else []


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of each text's ids and of their decoded text.

    Whole texts are encoded; a null text is an empty one and has no ids. The
    model file is read here and sent to the workers (its size is a vocabulary's).
    """
    with open(model_path, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for ids, decoded in encoder.encode(texts):
                counts.append(ids.count(",") + 1 if ids else 0)
                id_digests.append(hashlib.sha256(ids.encode()).hexdigest())
                text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", F.col("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document, with the model in the tokenizer folder."""
    return round_trip(spark.read.parquet(f"{tables}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
