from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from zoneflow.llm.entropy import LANES, SECTION, FrequencyTable
from zoneflow.llm.queries import coded_token_files
from zoneflow.llm.token_files import read_token_files, read_token_range, write_token_files
from zoneflow.llm.tokens import word_encoder

# Invented texts with white space, letters and marks that tokenizers treat differently.
ODD_TEXTS = [
    None, "", " ", "a   b", "  x", "x  ", " \n  b\n\n c", "!\x1c a\x1c", "  a　b", "it's <|endoftext|> ok", "é e ́x",
    "İI ΣΑΣ Σ x", "a\r\n b\t \tc", "\u0085x  y", "１２ 3½²", "'s 'S '", "日本 語", "# # end", "Don't (foo) e.g. x1,5% _a_b. \nIT'S\n\nA a\n a½, e\u0301. ı,", "long" * 3000, "word " * 5000,
    "a\n \nb", "a \n b\n ", "a\n  ", "x \0 y\0 z", "Éß ªµ ÀÿÞ× \nÖl Ǆ é\u0301", " . a, (b) c). d",
]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_are_those_of_the_whole_text(name):
    whole = Tokenizer.from_file(_path(name))
    whole.encode_special_tokens = True
    with open(_path(name), "rb") as file:
        encoder = word_encoder(file.read())
    for text in ODD_TEXTS * 2:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [1, LANES - 1, LANES, LANES + 1, SECTION, 2 * SECTION + 5])
def test_coding_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.4, n) % 5000).astype(np.uint32)
    table = FrequencyTable(*np.unique(ids, return_counts=True))
    coded = table.encode(ids)
    assert (table.decode(n, *coded) == ids).all()
    assert (table.decode(n, *coded, first=n // 2, end=n // 2 + 9) == ids[n // 2 : n // 2 + 9]).all()
    with pytest.raises(ValueError, match="checksum"):
        table.decode(n, *coded[:3], [coded[3][0] ^ 1, *coded[3][1:]])


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(i * 7 % 20, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (3, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    write_token_files(docs, _path("byte_bpe_50k.json"), f"{tmp_path}/files")
    found = sorted(read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    encoded = sorted((-1 if d is None else d, np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for d, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in found) == encoded
    order = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert order == sorted(order)
    stream = b"".join(bytes(r.ids) for r in found)
    assert [r.start for r in found] == [int(s) for s in np.cumsum([0, *(r.n_tokens for r in found)])[:-1]]
    pieces = sorted(read_token_range(spark, f"{tmp_path}/files", 5, 12_000).collect(), key=lambda r: r.start)
    assert b"".join(bytes(p.ids) for p in pieces) == stream[20:48_000]
    write_token_files(docs.where("false"), _path("byte_bpe_50k.json"), f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_each_block_is_coded_once(spark, tmp_path, monkeypatch):
    log = f"{tmp_path}/coded"

    class Logged(FrequencyTable):
        def encode(self, ids):
            with open(log, "a") as file:
                file.write(f"{len(ids)}\n")
            return FrequencyTable.encode(self, ids)

    table = lambda counts: Logged(*counts.toPandas()[["token", "n"]].to_numpy().T)
    monkeypatch.setattr("zoneflow.llm.token_files._frequency_table", table)
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    write_token_files(docs, _path("byte_bpe_50k.json"), f"{tmp_path}/files")
    with open(log) as file:
        assert len(file.readlines()) == spark.read.parquet(f"{tmp_path}/files/blocks").count()


def test_query_over_a_delivered_table(spark, data_dir):
    result = coded_token_files(spark, f"{data_dir}/odd")
    assert result.dtypes == [("doc_id", "bigint"), ("start", "bigint"), ("n_tokens", "bigint"), ("ids_crc32", "bigint")]
    found = {r.doc_id: r for r in result.collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    assert found.keys() == texts.keys()
    whole, start = Tokenizer.from_file(_path("byte_bpe_50k.json")), 0
    for doc_id in sorted(texts):
        ids = np.array([*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
