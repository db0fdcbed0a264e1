"""Encoding of whole texts by a SentencePiece BPE model, with the source bytes of every piece.

A text is first normalised: at each place the longest entry of the model's compiled
character map is replaced, and each byte of the result keeps the bounds of the source
characters it came from.  Pieces are then merged by the model's scores and mapped back to
source bytes through these bounds.  Since no piece holds a space after another character,
words are merged one by one, and a worker remembers the frequent ones.  Where no piece
mixes letters with other characters, these are parted too.
"""

from __future__ import annotations

import codecs
import hashlib
import math
import os
import re
import struct
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.tables import read_documents, texts_of

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
KEPT_WORDS = 1 << 18  # words a worker remembers at a time, of up to KEPT_CHARACTERS
KEPT_CHARACTERS = 32
ROWS = 256  # texts encoded at a time

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_LETTERS_APART = re.compile(f"{SPACE}*(?:[{_LETTERS}]+|[^{SPACE}{_LETTERS}]+)|{SPACE}+")
_MIXED = re.compile(f"[{_LETTERS}][^{_LETTERS}]|[^{_LETTERS}{SPACE}][{_LETTERS}]")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a serialized protocol buffer."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """The compiled map: a double-array trie of source strings and the strings that replace them."""

    def __init__(self, blob: bytes):
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self._units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self._values = blob[4 + size :]
        starts = [b for b in range(1, 256) if self._units and self._child(self._root(), b)]
        self.starts = re.compile(b"[" + b"".join(b"\\x%02x" % b for b in starts) + b"]") if starts else None

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def _root(self) -> int:
        return self._offset(self._units[0])

    def _child(self, node: int, byte: int) -> int:
        """The unit for ``byte`` below a node, or 0."""
        place = node ^ byte
        unit = self._units[place] if place < len(self._units) else 0
        return unit if unit & 0x800000FF == byte else 0

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that starts at ``at``."""
        node, found = self._root(), None
        for k in range(at, len(text)):
            unit = self._child(node, text[k])
            if not text[k] or not unit:
                break
            node ^= text[k] ^ self._offset(unit)
            if unit >> 8 & 1:
                found = k + 1 - at, self._units[node] & 0x7FFFFFFF
        return found and (found[0], self._values[found[1] : self._values.index(b"\0", found[1])])


class Normaliser:
    """Normalises texts as a model's settings say and records where each byte came from."""

    def __init__(self, spec: bytes):
        fields = dict(_fields(spec))
        self._map = CharacterMap(fields.get(2, b""))
        self._prefix = bool(fields.get(3, 1))
        self._trim = bool(fields.get(4, 1))
        if not fields.get(5, 1):
            raise ValueError("models that keep spaces as they are can't be used")

    def _mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        out, first, last, at, done = [], [], [], 0, 0
        while self._map.starts and (hit := self._map.starts.search(text, at)):
            at = hit.start()
            if (entry := self._map.longest(text, at)) is None:
                at += 1
                while at < len(text) and text[at] & 0xC0 == 0x80:  # to the next character
                    at += 1
                continue
            size, value = entry
            out += [text[done:at], value]
            first += [np.arange(done, at), np.full(len(value), at)]
            last += [np.arange(done + 1, at + 1), np.full(len(value), at + size)]
            at = done = at + size
        out.append(text[done:])
        first.append(np.arange(done, len(text)))
        last.append(np.arange(done + 1, len(text) + 1))
        return np.frombuffer(b"".join(out), np.uint8), np.concatenate(first), np.concatenate(last)

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text and, for each of its bytes, the first and last source byte (exclusive)."""
        data, first, last = self._mapped(text.encode())
        if self._trim:
            solid = np.flatnonzero(data != 32)
            keep = data != 32
            keep[1:] |= data[:-1] != 32  # one space of several
            keep[: solid[0] if len(solid) else None] = False
            data, first, last = data[keep], first[keep], last[keep]
        if not len(data):
            return "", first, last
        widths = np.where(data == 32, 3, 1)  # bytes of SPACE
        plain = data.tobytes().decode().replace(" ", SPACE)
        first, last = np.repeat(first, widths), np.repeat(last, widths)
        if self._prefix:
            start = np.full(3, first[0])
            plain, first, last = SPACE + plain, np.concatenate([start, first]), np.concatenate([start, last])
        if self._trim:
            plain = plain.rstrip(SPACE)
            size = len(plain.encode())
            first, last = first[:size], last[:size]
        return plain, first, last


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)


class _Remembered(dict):
    """Results of ``make`` for the words seen of late."""

    def __init__(self, make):
        self._make = make

    def __missing__(self, word: str) -> bytes:
        found = self._make(word)
        if len(word) <= KEPT_CHARACTERS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found


class Encoder:
    """Encodes and decodes texts; ``model`` is the content of a model file.

    The model must be of the BPE kind, with byte pieces for unknown characters and
    without pieces added by hand.
    """

    def __init__(self, model: bytes):
        normal, control, byte = 1, 3, 6  # kinds of pieces
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._bytes: dict[int, int] = {}
        self._surface: list[bytes] = []
        self._starts_with_space: list[bool] = []
        spec = trainer = b""
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                name, kind, k = piece[1].decode(), piece.get(3, normal), len(self._surface)
                self._starts_with_space.append(kind == normal and name.startswith(SPACE))
                self._surface.append(name.replace(SPACE, " ").encode())
                if kind == normal:
                    self._ids[name], self._scores[name] = k, struct.unpack("<f", piece.get(2, b"\0" * 4))[0]
                elif kind == byte:
                    self._bytes[int(name[3:5], 16)] = k
                    self._surface[k] = bytes([int(name[3:5], 16)])
                elif kind == control:
                    self._surface[k] = b""
                elif kind == 2:  # unknown
                    self._unknown = k
                else:
                    raise ValueError(f"piece {name!r} was added by hand or is unused")
            elif number == 2:
                trainer = value
            elif number == 3:
                spec = value
        settings = dict(_fields(trainer))
        if settings.get(3) != 2 or len(self._bytes) < 256:
            raise ValueError("not a BPE model with byte pieces")
        if any(SPACE in name.lstrip(SPACE) for name in self._ids):
            raise ValueError("pieces reach over several words")
        self._words = _WORD if any(map(_MIXED.search, self._ids)) else _LETTERS_APART
        self._surface[self._unknown] = settings.get(44, " ⁇ ".encode())
        self._prefix = bool(dict(_fields(spec)).get(3, 1))
        self._trim = bool(dict(_fields(spec)).get(4, 1))
        self.size = len(self._surface)
        self.normalise = Normaliser(spec)
        self._known = _Remembered(self.spell)

    def merge(self, word: str) -> list[str]:
        """The pieces of one word: the pair of the best score is joined first, the leftmost of equals."""
        if len(word) > KEPT_CHARACTERS:
            return self._merge_long(word)
        parts, score = list(word), self._scores.get
        none = -math.inf
        pairs = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > none:
            k = pairs.index(best)
            parts[k] += parts.pop(k + 1)
            del pairs[k]
            if k:
                pairs[k - 1] = score(parts[k - 1] + parts[k], none)
            if k < len(pairs):
                pairs[k] = score(parts[k] + parts[k + 1], none)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        """As ``merge``, in time that hardly grows faster than the word."""
        parts, scores = list(word), self._scores
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [
            (-scores[pair], k, k + 1, 2) for k in range(size - 1) if (pair := parts[k] + parts[k + 1]) in scores
        ]
        heapify(queue)
        while queue:
            _, a, b, length = heappop(queue)
            if not parts[a] or not parts[b] or len(parts[a]) + len(parts[b]) != length:
                continue  # one of them has been joined with another since
            parts[a] += parts[b]
            parts[b] = ""
            after[a] = after[b]
            if after[a] < size:
                before[after[a]] = a
            for x, y in ((before[a], a), (a, after[a])):
                if x >= 0 and y < size and (pair := parts[x] + parts[y]) in scores:
                    heappush(queue, (-scores[pair], x, y, len(pair)))
        return [p for p in parts if p]

    def spell(self, word: str) -> bytes:
        """Pairs of id and length in bytes, for all pieces of a word."""
        pairs = array("i")
        for piece in self.merge(word):
            if piece in self._ids:
                pairs.extend((self._ids[piece], len(piece.encode())))
            else:
                pairs.extend(x for b in piece.encode() for x in (self._bytes[b], 1))
        return pairs.tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text and the first and last source byte (exclusive) of each piece."""
        plain, first, last = self.normalise(text)
        ids, sizes = np.frombuffer(b"".join(map(self._known.__getitem__, self._words.findall(plain))), np.int32).reshape(-1, 2).T
        ends = np.cumsum(sizes)
        return ids, first[ends - sizes], last[ends - 1]

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces; the space before the first word goes."""
        text = b"".join(map(self._surface.__getitem__, ids))
        if self._prefix or self._trim:
            first = next((k for k in ids if self._surface[k]), None)
            if first is not None and self._starts_with_space[first]:
                text = text.lstrip(b" ") if self._trim else text[1:]
        return text.decode("utf-8", "each-byte")


_worker: dict[int, Encoder] = {}


def _worker_encoder(model) -> Encoder:
    """The encoder of this Python worker for a broadcast model."""
    if id(model.value) not in _worker:
        _worker.clear()
        _worker[id(model.value)] = Encoder(model.value)
    return _worker[id(model.value)]


def _broadcast_model(spark: SparkSession, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, starts, ends) of every text; ``starts`` and ``ends`` bound each piece in the text's UTF-8 bytes.

    ``model`` is the path of a model file, by default one in the folder that TOKENIZER_DIR
    names.  A null or empty text has no ids; repeated rows give repeated results.
    """
    given = _broadcast_model(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(given)
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                rows = batch.slice(k, ROWS)
                found = [encoder.encode(text) for text in rows.column(1).to_pylist()]
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
                columns = [
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts), pa.int32())) for parts in zip(*found)
                ]
                yield pa.record_batch([rows.column(0), *columns], ["doc_id", "ids", "starts", "ends"])

    return texts_of(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for rows with doc_id and ids; null ids count as none."""
    given = _broadcast_model(encoded.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(given)
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                rows = batch.slice(k, ROWS)
                ids = rows.column(1).fill_null([])
                bounds, flat = ids.offsets.to_numpy().tolist(), ids.values.to_numpy().tolist()
                texts = pa.array([encoder.decode(flat[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string())
                yield pa.record_batch([*rows.columns, texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document its number of pieces and digests of its ids, of the decoded text and of the pieces' source bytes.

    For comparing two encodings of a corpus without moving the ids.  Null texts count as
    empty; repeated rows give repeated results.
    """
    given = _broadcast_model(docs.sparkSession, model)

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(given)
        decimal = [str(k) for k in range(encoder.size)]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids, starts, ends = encoder.encode(text.as_py())
                ids = ids.tolist()
                spans = crc32(np.concatenate([starts, ends]).astype("<i8"))
                rows.append((len(ids), sha256(",".join([decimal[k] for k in ids])), sha256(encoder.decode(ids)), spans))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64()))]
            if rows:
                yield pa.record_batch([batch.column(0), *columns], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_crc32"]
    return texts_of(docs).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_crc32 long"
    )


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece digests of the whole ``documents`` table."""
    return piece_digests(read_documents(spark, base_dir))
