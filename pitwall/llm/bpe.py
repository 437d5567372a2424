"""Byte-pair encoding by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import functools
import json
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pitwall.llm.text_rows import bound_batches, columns_of, text_rows
from pitwall.llm.token_ids import ID_TYPE, TextEncoder, byte_spelled, default_tokenizer, shared_file

PAIRS_KEPT = 300_000


class PieceAutomaton:
    """Suffix automaton of all vocabulary pieces: after each symbol read, the pieces that end there.

    A state stands for the substrings of pieces that occur at the same ends; its link is the longest suffix that
    occurs at more ends. Every piece that ends at a position lies on the chain of links from the state reached."""

    def __init__(self, pieces: dict[str, int]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        whole = []
        for piece in pieces:
            state = 0
            for symbol in piece:
                state = self._extend(state, symbol)
            whole.append(state)
        own: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for (piece, i), state in zip(pieces.items(), whole, strict=True):
            own[state].append((len(piece), i))
        # The pieces on a state's chain, longest first. A link is always shorter, so its list is ready before.
        self.pieces: list[list[tuple[int, int]]] = [[]] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.pieces[self.link[state]]
            self.pieces[state] = sorted(own[state], reverse=True) + above if own[state] else above

    def _extend(self, last: int, symbol: str) -> int:
        """The state of the string of `last` and one more symbol."""
        known = self.next[last].get(symbol)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, symbol, known)
        new = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][symbol]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, symbol, known)
        return new

    def _split(self, last: int, symbol: str, known: int) -> int:
        """Part the shorter strings of a state from the longer ones."""
        short = self._add(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = short
        while last >= 0 and self.next[last].get(symbol) == known:
            self.next[last][symbol] = short
            last = self.link[last]
        return short

    def _add(self, following: dict[str, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1


class PrefixEncoder(TextEncoder):
    """The ids that merging pairs in rank order gives, found without merging.

    Every prefix of a word has one encoding, and so one last token. A piece that ends the prefix is that token if and
    only if it may follow the last token of what stands before it. So one pass stores the last token of every prefix,
    and the word's ids are read off backwards."""

    words_kept = 400_000

    def __init__(self, model: str):
        super().__init__(model)
        spec = json.loads(model)["model"]
        if not self.by_word or spec.get("dropout") or spec.get("unk_token") or spec.get("byte_fallback"):
            raise ValueError("a BPE tokenizer that marks word ends and knows every byte is needed")
        suffix, vocab = spec["end_of_word_suffix"], spec["vocab"]
        # The last symbol of a word differs from the same letter inside it; one character stands for each.
        self.last_symbol = lambda letter: chr(ord(letter) + 0x10000)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["merges"]]
        self.rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = {vocab[a + b]: (rank, vocab[a], vocab[b]) for rank, (a, b) in enumerate(merges)}
        if len(self.made) < len(merges):
            raise ValueError("a piece comes from more than one merge")
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits: dict[int, bool] = {}
        reached = {i for i in vocab.values() if i not in self.made}
        for piece, (rank, a, b) in self.made.items():  # in rank order, so the parts come first
            if a in reached and b in reached and self._first_merge(a, b) == rank:
                reached.add(piece)
        symbols = {p: p[:-len(suffix) - 1] + self.last_symbol(p[-len(suffix) - 1]) if p.endswith(suffix) and p != suffix else p
                   for p in vocab}
        self.automaton = PieceAutomaton({symbols[p]: i for p, i in vocab.items() if i in reached})
        self.special_ids = {t["content"]: t["id"] for t in json.loads(model)["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special_ids)) + ")") if self.special_ids else None

    def _edge(self, piece: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at an edge of `piece` while it is put together (side 0: left, 1: right), each with
        the rank of the merge that takes it in."""
        if piece not in self.edges[side]:
            made = self.made.get(piece)
            inner = [(p, min(until, made[0])) for p, until in self._edge(made[1 + side], side)] if made else []
            self.edges[side][piece] = [(piece, math.inf), *inner]
        return self.edges[side][piece]

    def _first_merge(self, a: int, b: int) -> float:
        """The rank of the first merge across the border of two neighbours; infinite if they stay apart.

        Of equal pairs the left one merges first, so a merge of the same rank wins to the left of the border only."""
        return min((rank for x, x_until in self._edge(a, 1) for y, y_until in self._edge(b, 0)
                    if (rank := self.rank.get((x, y))) is not None and rank < x_until and rank <= y_until), default=math.inf)

    def _may_follow(self, a: int, b: int) -> bool:
        pair = a << 32 | b
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= PAIRS_KEPT:
                self.fits.clear()
            known = self.fits[pair] = self._first_merge(a, b) == math.inf
        return known

    def encode_piece(self, word: str) -> list[int]:
        """The ids of one word in the tokenizer's byte letters."""
        automaton, state, read = self.automaton, 0, 0
        following, length = automaton.next, automaton.length
        back = [(0, -1)]
        for end, symbol in enumerate(word[:-1] + self.last_symbol(word[-1]), 1):
            while symbol not in following[state]:
                state = automaton.link[state]
                read = length[state]
            state, read = following[state][symbol], read + 1
            for size, piece in automaton.pieces[state]:
                if size <= read and (size == end or self._may_follow(back[end - size][1], piece)):
                    back.append((size, piece))
                    break
        ids, end = [], len(word)
        while end:
            size, piece = back[end]
            ids.append(piece)
            end -= size
        return ids[::-1]

    def _letters(self, words: list[str]) -> list[bytes]:
        return [np.array(self.encode_piece(byte_spelled(w.lower())), ID_TYPE).tobytes() for w in words]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [self._parts(text) for text in texts]

    def _parts(self, text: str) -> bytes:
        """The ids of any text: special tokens first, then the pieces that the tokenizer's own rules cut."""
        ids: list[int] = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special_ids:
                ids.append(self.special_ids[part])
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self.encode_piece(piece)
        return np.array(ids, ID_TYPE).tobytes()


@functools.lru_cache(maxsize=1)
def prefix_encoder(model: str) -> PrefixEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return PrefixEncoder(model)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids array<int>): the exact byte-pair encoding of every whole text, no special tokens added.

    Special tokens that a text spells out count as such. A null or empty text has no ids; repeated rows stay."""
    model = shared_file(docs.sparkSession, tokenizer or default_tokenizer())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in columns_of(batches):
            found = prefix_encoder(model.value).encode(texts)
            ends = np.cumsum([0, *map(len, found)]) // ID_TYPE.itemsize
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.record_batch([doc_ids, ids], names=["doc_id", "ids"])

    return text_rows(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids, text): the text that the tokenizer file's own decoder makes of each row's ids, special tokens
    included. A file without a decoder joins the pieces by blanks. Null ids give an empty text."""
    bound_batches(encoded.sparkSession)
    model = shared_file(encoded.sparkSession, tokenizer or default_tokenizer())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = None
        for batch in batches:
            if pieces is None:
                spec = Tokenizer.from_str(model.value)
                names = {i: piece for piece, i in spec.get_vocab().items()}
                pieces, decoder = pa.array([names.get(i, "") for i in range(max(names) + 1)]), spec.decoder
            ids = pc.fill_null(batch.column("ids"), pa.scalar([], batch.column("ids").type))
            spelled = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), pieces.take(ids.flatten()))
            text = pa.array(map(decoder.decode, spelled.to_pylist()), pa.string()) if decoder else pc.binary_join(spelled, " ")
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
