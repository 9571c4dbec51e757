"""Byte-pair encoding and decoding against the tokenizer library."""
import random

import numpy as np
from tokenizers import Tokenizer

from nordscreen.llm.merges import MergeRules, decode_ids, encode_texts
from nordscreen.llm.tokens import read_definition

PARTS = [*"aeinst hx 12.,!'\n\té中　 \U0001f600", "<|endoftext|>", "'ll", "the", "ing", "  ", "\r\n"]


def test_merges_equal_the_library(tokenizer):
    rng = random.Random(1)
    library, rules = Tokenizer.from_file(tokenizer), MergeRules(read_definition(tokenizer))
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(4000)] + ["ab" * 20_000, "x" * 20_001]
    for text in texts:
        assert rules.encode(text) == library.encode(text, add_special_tokens=False).ids, text


def test_texts_survive_the_round_trip(spark, odd_docs, odd_rows, no_docs, tokenizer):
    library, texts = Tokenizer.from_file(tokenizer), {r[0]: r[1] or "" for r in odd_rows}
    got = decode_ids(encode_texts(odd_docs, tokenizer), tokenizer).collect()
    assert {r.doc_id: r.text for r in got} == texts and len(got) == len(texts)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids
    assert decode_ids(encode_texts(no_docs, tokenizer), tokenizer).count() == 0


def test_decoding_cut_and_unknown_ids(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    ids = library.encode("中 text", add_special_tokens=False).ids
    rows = [(1, np.array(ids[1:], "<u4").tobytes()), (2, None), (3, np.array([*ids, 4_000_000_000], "<u4").tobytes())]
    got = {r[0]: r.text for r in decode_ids(spark.createDataFrame(rows, "doc_id long, ids binary"), tokenizer).collect()}
    assert got == {1: library.decode(ids[1:], skip_special_tokens=False), 2: "", 3: "中 text"}
