"""Token alignment against pairing all tokens of each text, on small made-up rows."""

import collections
import hashlib
import os

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from pitwall.llm.token_alignment import align_documents
from pitwall.llm.token_ids import byte_letters

TEXTS = [
    None, "", "a", " two  blanks\n\n\tand tabs ", "The cat sat, didn't it? THE END", "x<|endoftext|>y </s> <0x41> <unk>", "über Straße é İx Σ \U0001f600 ▁ é",
    "un deux trois quatre cinq, l'été à Paris", "same text", "same text", "unbelievable antidisestablishmentarianism " * 40, "x" * 5000, "\x00\x01 odd", "naïve ﬁ ① ½",
]


def _expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_bpe.encode_special_tokens = True
    piece_bpe = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()
    links, counts = [], collections.Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in byte_bpe.id_to_token(i))) for i in byte_bpe.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in piece_bpe.encode(text or ""):
            piece = piece_bpe.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if piece_bpe.is_byte(i) else piece.replace("▁", " ").encode()))
        raw = (" " + (text or "")).encode()
        if not text or any(b"".join(s for _, s in x) != raw for x in (a, b)):
            links.append(None)
            continue
        ranges = [[(i, sum(len(s) for _, s in x[:k]), sum(len(s) for _, s in x[:k + 1])) for k, (i, _) in enumerate(x)] for x in (a, b)]
        own = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        sides = [[[i for i, s, e in x if last <= s and e <= cut] for x in ranges] for last, cut in zip([0, *cuts], cuts, strict=False)]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in sides)
        links.append((own, len(a), len(b), len(cuts), hashlib.sha256(text.encode()).hexdigest()))
        counts.update(own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for x in links:
        yield (0, 0, 0, 0, 0, 0, "") if x is None else (
            *x[1:4], len(x[0]), sum(counts[p] == best[p[1]] for p in x[0]), sum(counts[p] for p in x[0]), x[4])


def test_alignment_against_all_pairs(spark):
    random = np.random.default_rng(2)
    texts = TEXTS + ["".join(random.choice(list("abcdeéß ,.'\n1中"), 60)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, chunk int").repartition(4)
    found = {r.doc_id: tuple(r)[1:] for r in align_documents(docs).collect()}
    assert found == dict(enumerate(_expected(texts)))


def test_no_documents_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two")], "doc_id long, text string")
    found = align_documents(docs).collect()
    assert sorted((r.doc_id is None, r.n_links, r.count_sum) for r in found) == [(False, 2, 6), (False, 2, 6), (True, 2, 6)]
    assert align_documents(docs.limit(0)).count() == 0
