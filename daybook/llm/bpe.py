"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

The ids equal those of the tokenizers library for a vocabulary file that
normalises to NFC and lower case and splits into words, digits and symbols.
Frequent words of the corpus are compiled with their ids into a lexicon (see
``lexicon``), which every worker maps into memory; other words are merged exactly
by the vocabulary's rules.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import lexicon
from daybook.llm.tables import read_documents, texts_of
from daybook.llm.words import blocks, hash_runs
from daybook.session import work_dir

VOCABULARY = "word_bpe_49k.json"
FREQUENT_WORDS = 1 << 16  # words in the lexicon: about 3 MB, whatever the corpus

SLOTS = 1 << 20  # words whose ids a worker remembers at a time
POOL = 1 << 22  # ids it holds for them: 16 MB

SPACE, LETTER, NUMBER, SYMBOL = range(4)


def _character_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Kinds of the characters below U+0180, for one byte and for two bytes in UTF-8."""
    kinds = np.full(0x180, SYMBOL, np.uint8)
    for c in range(0x180):
        if chr(c).isalpha():
            kinds[c] = LETTER
        elif unicodedata.category(chr(c)).startswith("N"):
            kinds[c] = NUMBER
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0]] = SPACE
    return np.concatenate([kinds[:128], np.zeros(128, np.uint8)]), kinds[128:]


_ONE_BYTE, _TWO_BYTES = _character_kinds()


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in texts of characters below U+0180.

    A word is a run of letters, one digit, a run of symbols, or an English ending
    such as 's or 'll after anything but a symbol.
    """
    n = len(data)
    kind = _ONE_BYTE[data]
    lead = np.flatnonzero(data >= 0xC2)
    kind[lead] = kind[lead + 1] = _TWO_BYTES[(data[lead].astype(np.int64) - 0xC2) * 64 + data[lead + 1] - 0x80]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    start = edge[:n] | (kind == NUMBER)
    start[1:] |= kind[1:] != kind[:-1]
    start &= (kind != SPACE) & ((data & 0xC0) != 0x80)
    quote = np.flatnonzero((data == ord("'")) & start)
    after = np.concatenate([data, np.zeros(2, np.uint8)])
    one, two = after[quote + 1], after[quote + 2]
    single = np.isin(one, list(b"stmd")) & ~edge[quote + 1]
    double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    double &= ~edge[quote + 1] & ~edge[np.minimum(quote + 2, n)]
    start[quote[single | double] + 1] = False
    rest = np.concatenate([quote[single] + 2, quote[double] + 3])
    rest = rest[rest < n]
    start[rest[kind[rest] != SPACE]] = True
    stop = edge.copy()
    stop[:n] |= start | (kind == SPACE)
    return np.flatnonzero(start), np.flatnonzero((kind != SPACE) & stop[1:]) + 1


def vocabulary_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Encoder:
    """Encodes and decodes texts; ``definition`` is the text of a vocabulary file."""

    def __init__(self, definition: str, words: lexicon.Lexicon | None = None):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(definition)
        self._lexicon = words
        symbols = _byte_symbols()
        self._bytes = {ord(c): b for c, b in symbols.items()}
        self._symbols = "".join(sorted(symbols, key=symbols.get))
        self._special = {t.content: i for i, t in self._library.get_added_tokens_decoder().items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        size = max([*self._library.get_vocab().values(), 0]) + 1
        self.tokens = [self._library.id_to_token(i) or "" for i in range(size)]
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(SLOTS, np.uint64)
        self._at = np.zeros(SLOTS, np.int64)
        self._length = np.zeros(SLOTS, np.int64)
        self._pool, self._used = np.zeros(POOL, np.uint32), 0

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word by the vocabulary's merge rules."""
        return [t.id for t in self._library.model.tokenize(word.decode("latin-1").translate(self._symbols))]

    def _ids(self, words: list[bytes]) -> list[np.ndarray | list[int]]:
        found = self._lexicon.find(words) if self._lexicon and words else [None] * len(words)
        return [self.merge(w) if ids is None else ids for w, ids in zip(words, found)]

    def _encode_plain(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Ids of lower-case texts of characters below U+0180, all words at once."""
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(bounds) - 1)
        starts, ends = word_bounds(data, bounds)
        hashes = hash_runs(data, starts, ends)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self._hashes[slot] != hashes)
        fresh, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        raw, spans = data.tobytes(), missing[first]
        ids = self._ids([raw[a:b] for a, b in zip(starts[spans].tolist(), ends[spans].tolist())])
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        if self._used + lengths.sum() > len(self._pool):
            if self._used:
                self._forget()
                return self._encode_plain(data, bounds)
            self._pool = np.zeros(int(lengths.sum()), np.uint32)
        at = self._used + np.cumsum(lengths) - lengths
        if len(ids):
            self._pool[self._used : self._used + lengths.sum()] = np.concatenate(ids)
        self._used += int(lengths.sum())
        word_at, word_length = self._at[slot], self._length[slot]
        word_at[missing], word_length[missing] = at[which], lengths[which]
        slot = slot[spans]
        self._hashes[slot], self._at[slot], self._length[slot] = fresh, at, lengths
        ends = np.cumsum(word_length)
        out = self._pool[np.repeat(word_at - ends + word_length, word_length) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]
        return [out[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _split_other(self, text: str) -> Iterator[bytes | int]:
        """Words, and ids of special tokens, of a text that needs the library's own rules."""
        for part in self._cut.split(text):
            if part in self._special:
                yield self._special[part]
                continue
            normal = self._library.normalizer.normalize_str(part)
            for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(normal):
                yield piece.translate(self._bytes).encode("latin-1")

    def _parted(self, texts: pa.Array) -> Iterator[tuple[dict[int, list[bytes | int]], np.ndarray, np.ndarray]]:
        """Blocks of texts: the words of unusual ones by row, and the others in lower case with their bounds."""
        for _, data, bounds in blocks(texts):
            raw = data.tobytes()
            rows = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            other = {}
            if len(data) and data.max() >= 0xC6 or b"<|" in raw or "İ".encode() in raw:
                for k, row in enumerate(rows):
                    if max(row, default=0) >= 0xC6 or b"<|" in row or "İ".encode() in row:
                        other[k], rows[k] = list(self._split_other(row.decode())), b""
            plain = np.frombuffer(b"".join(rows).decode().lower().encode(), np.uint8)
            yield other, plain, np.cumsum([0, *map(len, rows)])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of whole texts, in order; the strings of special tokens get their own ids."""
        for other, plain, bounds in self._parted(texts):
            for k, ids in enumerate(self._encode_plain(plain, bounds)):
                if k in other:
                    own = iter(self._ids([w for w in other[k] if isinstance(w, bytes)]))
                    parts = [next(own) if isinstance(w, bytes) else [w] for w in other[k]]
                    ids = np.concatenate([np.zeros(0, np.uint32), *parts]).astype(np.uint32)
                yield ids

    def count_words(self, texts: pa.Array) -> Iterator[Counter[bytes]]:
        """How often each word occurs, block by block."""
        for other, plain, bounds in self._parted(texts):
            counts = Counter(w for words in other.values() for w in words if isinstance(w, bytes))
            if len(plain):
                starts, ends = word_bounds(plain, bounds)
                _, first, n = np.unique(hash_runs(plain, starts, ends), return_index=True, return_counts=True)
                raw = plain.tobytes()
                for a, b, k in zip(starts[first].tolist(), ends[first].tolist(), n.tolist()):
                    counts[raw[a:b]] += k
            yield counts

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, joined by spaces."""
        return " ".join([self.tokens[i] for i in ids.tolist()])


_encoders: dict[str, Encoder] = {}


def worker_encoder(definition, words_file: str | None = None) -> Encoder:
    """This worker's encoder for a broadcast vocabulary, made once."""
    key = f"{hashlib.sha1(definition.value.encode()).hexdigest()}{words_file}"
    if key not in _encoders:
        _encoders.clear()
        words = lexicon.Lexicon.open(SparkFiles.get(words_file)) if words_file else None
        _encoders[key] = Encoder(definition.value, words)
    return _encoders[key]


def _word_counts(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = worker_encoder(definition), Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for found in encoder.count_words(batch.column(0)):
                counts.update(found)
                if len(counts) > SLOTS // 2:
                    yield flush()
        yield flush()

    return run


def compile_lexicon(texts: DataFrame, definition, size: int = FREQUENT_WORDS) -> str:
    """Compile the most frequent words of all texts and hand the file to every executor.

    Returns the name under which workers find the file.  The file itself lies in
    the shared work folder, from which executors that join later fetch it too.
    """
    spark = texts.sparkSession
    counts = texts.select("text").mapInArrow(_word_counts(definition), "word binary, n long")
    frequent = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    encoder = Encoder(definition.value)
    blob = lexicon.build({bytes(r["word"]): encoder.merge(bytes(r["word"])) for r in frequent.collect()})
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(blob))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _digests(definition, words_file: str):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition, words_file)
        decimal = [str(i) for i in range(len(encoder.tokens))]
        for batch in batches:
            rows = []
            for ids in encoder.encode(batch.column(1)):
                rows.append((len(ids), sha256(" ".join([decimal[i] for i in ids.tolist()])), sha256(encoder.decode(ids))))
            n, i, d = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(i, pa.string()), pa.array(d, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def _ids(definition, words_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition, words_file)
        for batch in batches:
            ids = [x.astype(np.int32) for x in encoder.encode(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return run


def encode(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every text; a null or empty text has no ids, an empty table gives no rows."""
    texts = texts_of(docs, id_col, text_col)
    with open(vocabulary_file(vocabulary), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return texts.mapInArrow(_ids(definition, compile_lexicon(texts, definition)), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, decoded) for rows of ``encode``: the tokens joined by spaces; null ids count as none."""
    with open(vocabulary_file(vocabulary), encoding="utf-8") as f:
        definition = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for batch in batches:
            texts = [encoder.decode(np.array(x.as_py() or [], np.int64)) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, decoded string")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text decoded from them.

    For comparing two encodings of a corpus without moving the ids.  Null texts
    count as empty; repeated rows give repeated results.
    """
    texts = texts_of(docs)
    with open(vocabulary_file(vocabulary), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return texts.mapInArrow(
        _digests(definition, compile_lexicon(texts, definition)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token digests of the whole ``documents`` table."""
    return token_digests(read_documents(spark, base_dir))
