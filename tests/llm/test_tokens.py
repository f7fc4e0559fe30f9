import os
import random
import unicodedata
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from cairn.llm import tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "a", "It's   Paris,\n\tété ÉTÉ 12½", "été ́x", "ΟΔΟΣ ΣΑΣ İstanbul", "<|endoftext|> end <|startoftext|>x",
       "日本語 テスト🙂🙂", "a\x1cb\x85c d​e", "x" * 3000, "ﬁ ǅ ß ẞ", "1234 !!?? they're 'S"]


def test_encoder_equals_the_library():
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    assert encoder.by_word
    texts = [*ODD, "'s 's'd it''s !'s 'tis 'really 'l 'll' they'd've", "'", "x'", "1'm 22"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_encoder_knows_the_characters_that_the_library_knows():
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    every = [chr(c) for c in range(0x20000) if unicodedata.category(chr(c)) not in ("Cs", "Co")]
    marks, rng = [c for c in every if unicodedata.combining(c)], random.Random(5)
    texts = [f"a{c}b {c}{c} 1{c}" for c in every] + ["".join(rng.choice([*"aeAOÅΣς ", rng.choice(marks)]) for _ in range(6)) for _ in range(20_000)]
    for text, ids, right in zip(texts, encoder.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == right.ids, ascii(text)


def test_other_tokenizers_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    library = Tokenizer.from_file(path)
    for text, ids in zip(ODD, encoder.encode(ODD)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_files_hold_every_id_in_order(spark, tmp_path):
    rows = [(7 * i % 101, ODD[i % len(ODD)] + f" {i}") for i in range(100)] + [(200, None), (201, "")]
    path = str(tmp_path / "tokens")
    tokens.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), path, FILE)
    library, start = Tokenizer.from_file(FILE), 0
    read = {r.doc_id: r for r in tokens.read_tokens(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in tokens.with_checksums(tokens.read_tokens(spark, path)).collect()}
    for doc_id, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        got = read[doc_id]
        assert (got.ids, got.start, got.n_tokens) == (ids, start, len(ids))
        assert sums[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    files = [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".parquet")]
    column = pq.ParquetFile(files[0]).metadata.row_group(0).column(0)
    assert column.has_column_index and column.has_offset_index
    plan = tokens.read_tokens(spark, path).where("doc_id = 5").select("n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,5)" in plan and "ids" not in plan.split("ReadSchema")[1].splitlines()[0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.with_checksums(tokens.token_dataset(docs, FILE)).count() == 0
