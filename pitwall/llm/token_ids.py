"""Token ids of whole texts with a tokenizer file of the `tokenizers` library."""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
# Letters that have one lower-case letter and never join with a neighbour: A-Z and the accented Latin ones but for the dotted I.
PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes for themselves, the others for
    the letters from code point 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


# The letter of each byte, the blank staying a blank.
SPELLED = "".join(sorted(byte_letters(), key=byte_letters().get)).replace(chr(256 + 32), " ")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shared_file(spark, path: str):
    """A tokenizer file's text (a few MB at most) as a broadcast, so that executors need no copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def byte_spelled(text: str) -> str:
    """A text in the letters of its bytes; blanks stay blanks."""
    return text if text.isascii() else codecs.charmap_decode(text.encode(), "strict", SPELLED)[0]


class TextEncoder:
    """Encodes texts as the library does, without special tokens added and without truncation or padding.

    Where a byte-level tokenizer lowers letters, drops white space and marks word ends, no token spans a blank. Then
    each distinct word is encoded once and a text's ids are joined from its words. Any other tokenizer gets the texts
    whole."""

    words_kept = 800_000

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(model)
        suffix = spec["model"].get("end_of_word_suffix")
        rules = json.dumps([spec.get("normalizer"), spec.get("pre_tokenizer")])
        self.by_word = bool(suffix) and all(f'"{rule}"' in rules for rule in ("Lowercase", "Removed", "ByteLevel"))
        if self.by_word:
            # The same merges without the rules that leave plain words as they are.
            self.merges = Tokenizer.from_str(json.dumps(spec | {
                "normalizer": None, "pre_tokenizer": {"type": "CharDelimiterSplit", "delimiter": " "}, "post_processor": None, "added_tokens": []}))
            self.special = [t["content"] for t in spec["added_tokens"]]
            vocab = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self.ends_word[[i for piece, i in vocab.items() if piece.endswith(suffix)]] = True
            self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not self.by_word or not len(texts):
            return self._whole(texts.to_pylist())
        # Only A-Z are lowered here, and not in texts where that could turn plain text into a special token.
        spelled = functools.reduce(pc.or_, [pc.match_substring(texts, token[:2]) for token in self.special] or [pa.scalar(False)])
        words = pc.split_pattern(pc.replace_substring(pc.if_else(spelled, texts, pc.ascii_lower(texts)), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        different, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        new = set(different).difference(self.known)
        if len(new) + len(self.known) > self.words_kept:
            self.known = {"": b""}
            new = set(different) - {""}
        self._learn(new)
        found = list(map(self.known.__getitem__, different))
        ids = np.frombuffer(b"".join(found), ID_TYPE)
        size = np.fromiter(map(len, found), np.int64, len(found)) // ID_TYPE.itemsize
        first = np.cumsum(size) - size
        # Where each word's ids stand among those of the different words, and where they go.
        count = size[place]
        ends = np.append(0, np.cumsum(count))
        raw = ids[np.repeat(first[place] - ends[:-1], count) + np.arange(ends[-1])].tobytes()
        cuts = (ends[words.offsets.to_numpy()] * ID_TYPE.itemsize).tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _learn(self, new: set[str]) -> None:
        """A full stop or comma after plain letters is a token of its own, so such a word is known by its letters."""
        plain = {w for w in new if w.isalpha() and (w.isascii() or PLAIN.fullmatch(w))}
        stops = {w for w in new if w[-1] in ".," and (w.isascii() or PLAIN.fullmatch(w, 0, len(w) - 1)) and w[:-1].isalpha()}
        rest = list(new - plain - stops | {".", ","}.difference(self.known))
        letters = list(plain.union([w[:-1] for w in stops]).difference(self.known))
        self.known.update(zip(letters, self._letters(letters), strict=True))
        self.known.update(zip(rest, self._whole(rest), strict=True))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in stops)

    def _letters(self, words: list[str]) -> list[bytes]:
        """Plain words go to the library in one long text, which is cut where words end."""
        laid = byte_spelled(" ".join(words).lower())
        ids = np.array(self.merges.encode_batch_fast([laid], add_special_tokens=False)[0].ids, ID_TYPE)
        cuts = ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_TYPE.itemsize).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=ID_TYPE).tobytes() for x in found]


@functools.lru_cache(maxsize=1)
def text_encoder(model: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(model)
