from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from zoneflow.llm.packing import pack, plan_sequences, token_pieces


def test_ids_are_those_of_the_whole_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's 12 o'clock,\n\nISN'T it? Jä ΣΣ x", "word " * 30, "don't\tstop 'll"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = token_pieces(docs, path, capacity=16).orderBy("doc_id", "piece").collect()
    encoder = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == doc_id]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == [16 * i for i in range(len(own))]


def test_plan_places_every_piece_once():
    draw = random.Random(3)
    counts = Counter(draw.randint(1, 100) for _ in range(5000))
    placed = Counter()
    for length, first, end, *_ in plan_sequences(counts, 100):
        assert first == placed[length]
        placed[length] = end
    assert placed == counts


def test_sequences_have_no_gap_or_overflow(spark):
    rows = spark.range(3000).selectExpr("id", "CAST(IF(id % 3 = 0, 7, 1 + id % 64) AS INT) AS length", "'x' AS offset")
    placed = pack(rows, 64).toPandas().sort_values(["sequence_id", "offset"])
    assert len(placed) == 3000 and placed["id"].is_unique
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 64
    assert placed["sequence_id"].nunique() <= 1.02 * placed["length"].sum() / 64 + 1
    assert pack(rows.where("false"), 64).count() == 0
