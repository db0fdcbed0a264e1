"""The whole pipeline over a few documents, against the same stages done by hand.

All texts, the credential among them, are made up for the test.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from daybook.llm import bpe, packing

COMMON = "the of and to in is that it for was with as be on not this by at from are".split()


def line(r, n=14):
    made = ["".join(r.choice("abcdefghilmnoprstu") for _ in range(r.randint(3, 8))) for _ in range(n)]
    return " ".join(r.choice(COMMON) if k % 3 == 1 else w for k, w in enumerate(made)).capitalize() + "."


def test_packed_sequences_hold_what_the_stages_keep(spark, tmp_path):
    r = random.Random(4)
    first, second, third, own = ([line(r) for _ in range(n)] for n in (12, 12, 12, 6))
    secret = "password=" + "hunter2hunter2"
    texts = {
        1: "\n".join(first),
        2: "\n".join(first[:-1] + [first[-1] + " More"]),  # a near duplicate goes
        3: "\n".join(second[:6] + [f"{line(r)[:-1]} {secret} then more words."] + second[6:]),  # the credential is masked
        4: "\n".join(own[:3] + third[:1] + own[3:]),
        5: "\n".join(third),  # its first line stands in document 4
        6: "too short",
        7: None,
    }
    rows = [(k, t, "en", "made-up", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")

    pieces = defaultdict(list)
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    found = {k: [i for _, ids in sorted(parts) for i in ids] for k, parts in pieces.items()}

    want = {1: texts[1], 3: texts[3].replace(secret, "[secret]"), 4: texts[4], 5: "\n".join(third[1:])}
    library = Tokenizer.from_file(bpe.vocabulary_file())
    assert found == {k: [*library.encode(t, add_special_tokens=False).ids, packing.END_ID] for k, t in want.items()}
