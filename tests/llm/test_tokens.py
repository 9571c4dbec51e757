"""Token counts and files against the tokenizer itself."""
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from nordscreen.llm.token_counts import bytes_within, n_tokens, prefix_counts
from nordscreen.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files


def encoded(tokenizer, rows):
    library = Tokenizer.from_file(tokenizer)
    return {r[0]: library.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_counts_at_every_prefix(odd_docs, odd_rows, no_docs, tokenizer):
    library, texts = Tokenizer.from_file(tokenizer), {r[0]: (r[1] or "").encode() for r in odd_rows}
    for row in prefix_counts(odd_docs, tokenizer).collect():
        text = texts[row.doc_id]
        assert row.n_bytes == len(text) and (row.ends[-1:] or [0]) == [len(text)]
        for end, count in list(zip(row.ends, row.counts))[::97] + list(zip(row.ends, row.counts))[-1:]:
            assert count == len(library.encode(text[:end].decode(), add_special_tokens=False).ids)
    want = encoded(tokenizer, odd_rows)
    got = prefix_counts(odd_docs, tokenizer).select("doc_id", n_tokens(), bytes_within(50)).collect()
    assert {r[0]: r[1] for r in got} == {i: len(x) for i, x in want.items()}
    assert all(len(library.encode(texts[r[0]][:r[2]].decode(), add_special_tokens=False).ids) <= 50 for r in got)
    assert prefix_counts(no_docs, tokenizer).count() == 0


def test_counts_inside_words(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    texts = ["incomprehensibilities", "  \n they'll've  <|endoftext|> <|endof", "日本語のテキスト\t\t x", "qzxj" * 900]
    rows = prefix_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer)
    for row in rows.select("*", bytes_within(40).alias("fitting")).collect():
        text = texts[row.doc_id]
        assert row.ends == [len(text[:i].encode()) for i in range(1, len(text) + 1)]
        want = {i: len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, min(len(text), 400) + 1)}
        assert row.counts[:400] == list(want.values())
        assert row.fitting == len(text[:max(i for i, n in want.items() if n <= 40)].encode())


def test_packed_ids_round_trip():
    rng = np.random.default_rng(8)
    rows = [rng.integers(0, top, n).astype(np.uint32) for n, top in ((0, 9), (1, 9), (128, 2), (129, 50_000), (1000, 2 ** 32), (300, 1))]
    rows[3][::20] = 2 ** 32 - 1
    starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    batch = pa.RecordBatch.from_pydict({"n_tokens": pa.array(np.diff(starts))} | pack_ids(np.concatenate(rows), starts))
    ids, found = unpack_ids(batch.slice(1, 5))
    assert ids.tolist() == np.concatenate(rows).tolist() and found.tolist() == starts[1:].tolist()


def test_token_files_hold_all_ids_in_order(spark, odd_docs, odd_rows, no_docs, tokenizer, scratch):
    write_token_files(odd_docs, f"{scratch}/tokens", tokenizer, 0)
    got = {r.key: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"{scratch}/tokens").collect()}
    before = 0
    for key, ids in sorted(encoded(tokenizer, odd_rows).items()):
        ids = [*ids, 0]
        assert got.pop(key) == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)
    assert not got
    write_token_files(no_docs, f"{scratch}/none", tokenizer, 0)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
