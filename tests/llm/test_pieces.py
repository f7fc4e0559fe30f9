import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from cairn.llm import pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "\n", "▁", "  two  spaces ", "<s>x</s><unk><0x0A>", "ﬁ ẞ İ", "日本語🙂🙂́", "a" * 5000, " " * 70 + "x", "x\t\ty\r\n"]


def test_ids_equal_the_library():
    with open(FILE, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    rng, known = random.Random(4), [p.replace("▁", " ") for p in encoder.turn]
    texts = [t or "" for t in ODD]
    for _ in range(4000):
        texts.append("".join(rng.choice(known) for _ in range(rng.randrange(9))))
        texts.append("".join(rng.choice("aeinorst ETA.,'-=_*\n") for _ in range(rng.randrange(40))))
        texts.append("".join(chr(rng.choice([rng.randrange(32, 0x600), rng.randrange(0x900, 0xD7FF), rng.randrange(0x1F300, 0x1F700)]))
                             for _ in range(rng.randrange(12))))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.model.encode(text), text
    assert encoder.encode([" "])[0].tolist() == encoder.model.encode(" ") and encoder.encode([""])[0].tolist() == []


def test_documents_round_trip(spark):
    library = SentencePieceProcessor(model_file=FILE)
    rows = [(i, text, i) for i, text in enumerate(ODD)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    tokens = pieces.encode_pieces(docs, FILE)
    assert tokens.columns == ["doc_id", "text", "ids"]
    back = pieces.decode_pieces(tokens.drop("text"), FILE).collect()
    assert len(back) == len(rows)
    for row in back:
        ids = library.encode(ODD[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<i4").tolist() == ids
        assert row.text == library.decode(ids)
    assert pieces.decode_pieces(pieces.encode_pieces(docs.limit(0), FILE), FILE).count() == 0
