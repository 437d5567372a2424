"""What the runnable corpus jobs return, recomputed in plain Python from small made-up documents."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import jobs
from pitwall.llm.token_ids import default_tokenizer

PASSAGE = " ".join(f"shared{k}" for k in range(40))
TEXTS = {3: "The Cat sat. É!", 8: None, 5: f"six {PASSAGE} two", 6: f"three {PASSAGE} four", 7: "token: abcdef123 " + "deadbeef" * 4,
         9: "long words and more words " * 3000}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(3).write.parquet(f"{out}/documents.parquet")
    return out


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(default_tokenizer())
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_sequences(spark, folder, ids):
    found = jobs.packed_sequences(spark, folder).collect()
    for r in found:
        whole = [*ids[r.doc_id], 1]
        assert (r.doc_tokens, r.ids_crc32) == (len(whole), _crc(whole[r.start:r.start + r.length])) and r.offset + r.length <= 2048
    assert sum(r.length for r in found) == sum(len(x) + 1 for x in ids.values())


def test_bpe_round_trip(spark, folder, ids):
    library = Tokenizer.from_file(default_tokenizer())
    expected = {(i, len(x), hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest(),
                 hashlib.sha256(library.decode(x, skip_special_tokens=False).encode()).hexdigest()) for i, x in ids.items()}
    assert set(map(tuple, jobs.bpe_round_trip(spark, folder).collect())) == expected


def test_token_file_index(spark, folder, ids):
    expected, start = set(), 0
    for i in sorted(ids):
        expected.add((i, start, len(ids[i]) + 1, _crc([*ids[i], 2])))
        start += len(ids[i]) + 1
    assert set(map(tuple, jobs.token_file_index(spark, folder).collect())) == expected


def test_secret_spans(spark, folder):
    found = {r.doc_id: r for r in jobs.secret_spans(spark, folder).collect()}
    assert tuple(found[7])[1:4] == (1, 0, 1)
    assert found[7].base_sha256 == hashlib.sha256(b"assign:0:16,hex:17:49").hexdigest() and found[7].spans == "assign:0:16,hex:17:49"
    assert all(r.spans == "" and r.base_sha256 == hashlib.sha256(b"").hexdigest() for i, r in found.items() if i != 7)


def test_repeated_passages(spark, folder):
    found = {r.doc_id: r for r in jobs.repeated_passages_removed(spark, folder).collect()}
    shared = len(f" {PASSAGE} ")
    for i, kept in ((5, "sixtwo"), (6, "threefour")):
        assert found[i].n_removed == shared and found[i].n_spans == 1
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest() and found[i].n_bytes == len(TEXTS[i])
    assert (found[8].n_bytes, found[8].n_removed) == (0, 0)
