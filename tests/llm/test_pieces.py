"""Piece encoding against the sentencepiece library, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import sentencepiece
from daybook.llm.pieces import MODEL, Encoder, Normaliser, _fields, decode, encode, piece_digests

r = random.Random(5)
TEXTS = [
    None, "", " ", "  two  spaces ", "▁x ▁▁", "日本語 text’s İx <s>\0 \t\n 😀😀", "a" * 3000, "</s><unk> <0x41>", "end.\n\nStart", "é ﬁ Å ①　ｶﾞ",
    *("".join(r.choice("abcé ▁\n日😀0.<") for _ in range(r.randint(1, 90))) for _ in range(300)),
]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_ids_spans_and_round_trip(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(3)
    encoded = encode(docs.union(docs.where("doc_id = 3")))
    rows = encoded.collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = (TEXTS[row.doc_id] or "")
        source = text.encode()
        assert row.ids == library.encode(text)
        # The spans of all pieces follow each other and cover the text.
        assert [*row.starts, len(source)] == [0, *row.ends]
        for piece, start, end in zip(row.ids, row.starts, row.ends):
            if not library.is_byte(piece):
                shown = library.id_to_piece(piece).replace("▁", " ").encode()
                assert source[start:end].replace("▁".encode(), b" ") in (shown, shown[1:])
    for row in decode(encoded).collect():
        assert row.decoded == library.decode(library.encode(TEXTS[row.doc_id] or ""))
    for row in piece_digests(docs).collect():
        ids = library.encode(TEXTS[row.doc_id] or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert [x.decoded for x in decode(nothing).collect()] == [""]
    assert encode(docs.where("false")).collect() == []


def test_decoding_of_any_ids():
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    with open(model_file(), "rb") as f:
        encoder = Encoder(f.read())
    for _ in range(2000):
        ids = [r.choice([r.randrange(32000), r.randrange(300)]) for _ in range(r.randint(0, 6))]
        assert encoder.decode(ids) == library.decode(ids)


def test_compiled_character_maps():
    for rule in ("nmt_nfkc", "nfkc_cf", "identity"):
        for trim in (True, False):
            library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=trim)
            ours = Normaliser(dict(_fields(library.serialized_model_proto()))[3])
            for text in filter(None, TEXTS):
                plain, first, last = ours(text)
                assert plain == library.normalize(text).replace(" ", "▁")
                assert len(first) == len(last) == len(plain.encode())
                assert (first <= last).all() and (first[1:] >= first[:-1]).all()
    ligature = Normaliser(dict(_fields(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()))[3])
    plain, first, last = ligature("aﬁ")
    at = plain.encode().index(b"f")
    assert (first[at:].tolist(), last[at:].tolist()) == ([1, 1], [4, 4])  # both letters come from the three bytes of one
