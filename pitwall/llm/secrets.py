"""Finding and masking credentials in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text_rows import bound_batches, text_rows, texts_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose group `group` has at least `least` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    @property
    def flags(self) -> int:
        return re.ASCII | re.IGNORECASE * self.any_case


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
# Credentials with a fixed public form, beside the general ones. What may come before a mandatory part is bounded, so that
# a long text without that part is read once and not once from every place in it.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{1,2000}\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{0,30}://[^\s:/@]+:[^\s:/@]+@"),
)

MOST_ALTERNATIVES = 64


def required_texts(rule: Rule) -> list[set[str]]:
    """Sets of lower-case strings; every match of the rule holds at least one string of each set."""
    runs: list[set[str]] = []
    _collect(list(regex_parser.parse(rule.pattern, rule.flags)), {""}, runs)
    return [{s.lower() for s in run} for run in runs if run != {""}]


def _collect(items: list, run: set[str], runs: list[set[str]]) -> None:
    for kind, value in items:
        after = _spelled(kind, value)
        if after and len(run) * len(after) <= MOST_ALTERNATIVES:
            run = {a + b for a in run for b in after}
            continue
        runs.append(run)  # the text goes on in ways too many to spell out
        run = {""}
        if kind is op.SUBPATTERN:
            _collect(list(value[-1]), {""}, runs)
        elif kind is op.MAX_REPEAT and value[0]:
            _collect(list(value[2]), {""}, runs)
    runs.append(run)


def _spelled(kind: int, value: object) -> set[str] | None:
    """All texts that a part of a regex matches, if they are few."""
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.AT:
        return {""}
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.BRANCH:
        found = [_spelled_all(x) for x in value[1]]
        return set().union(*found) if all(found) else None
    if kind is op.SUBPATTERN:
        return _spelled_all(value[-1])
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        found = _spelled_all(value[2])
        return found and found | {""}
    return None


def _spelled_all(items: object) -> set[str] | None:
    texts = {""}
    for kind, value in items:
        found = _spelled(kind, value)
        if not found or len(texts) * len(found) > MOST_ALTERNATIVES:
            return None
        texts = {a + b for a in texts for b in found}
    return texts


def trigram_query(rule: Rule) -> list[list[set[int]]]:
    """What a text must hold to match: for every entry, all trigrams of at least one of its sets.

    Empty if no trigram is mandatory; such a rule has to read every text."""
    query = []
    for run in required_texts(rule):
        sets = [{int.from_bytes(s[i:i + 3], "big") for i in range(len(s) - 2)} for s in (x.encode() for x in run)]
        if all(sets):
            query.append([s for s in sets if not any(other < s for other in sets)])
    return query


class TrigramIndex:
    """For each trigram that the rules ask for, which texts of a batch hold it, in any case of A-Z."""

    def __init__(self, queries: list[list[list[set[int]]]]):
        wanted = sorted({t for query in queries for sets in query for s in sets for t in s})
        self.slot = np.zeros(1 << 24, np.uint8 if len(wanted) < 255 else np.uint16)
        self.slot[wanted] = np.arange(1, len(wanted) + 1)
        self.queries = [[[self.slot[sorted(s)] for s in sets] for sets in query] for query in queries]
        self.rows = len(wanted) + 1

    def candidates(self, texts: list[str]) -> list[np.ndarray]:
        """For each rule, whether each text can match it."""
        raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        joined = np.frombuffer(b"\0\0".join([*raw, b"\0\0"]), np.uint8)
        codes = joined[:-2].astype(np.int32) << 16
        codes |= joined[1:-1].astype(np.int32) << 8
        codes |= joined[2:]
        slots = self.slot[codes]
        at = np.flatnonzero(slots)
        ends = np.cumsum([len(r) + 2 for r in raw])
        postings = np.zeros((self.rows, len(texts)), bool)
        postings[slots[at], np.searchsorted(ends, at, side="right")] = True
        found = []
        for query in self.queries:
            may = np.ones(len(texts), bool)
            for sets in query:
                may &= np.any([postings[s].all(axis=0) for s in sets], axis=0)
            found.append(may)
        return found


class SecretFinder:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, r.flags)) for r in rules]
        self.index = TrigramIndex([trigram_query(r) for r in rules])

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of each text's secrets by start, then in the order of the rules."""
        found: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
        for order, ((rule, pattern), may) in enumerate(zip(self.rules, self.index.candidates(texts), strict=True)):
            for i in np.flatnonzero(may).tolist():
                found[i] += [(m.start(), order, rule.kind, m.end()) for m in pattern.finditer(texts[i])
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [[(kind, start, end) for start, _, kind, end in sorted(x)] for x in found]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans array<struct<kind, start, end>>): the secrets of every whole text, in code points, end exclusive.

    Matches of one kind never overlap; those of different kinds may. Each batch of texts is indexed by trigrams, and a
    rule reads only the texts whose trigrams allow a match. A null or empty text has no spans; repeated rows stay."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(rules)
        for doc_ids, texts in texts_of(batches):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in finder.find(texts)]
            yield pa.record_batch([doc_ids, pa.array(spans, SPANS)], names=["doc_id", "spans"])

    return text_rows(docs).mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def mask_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns with every secret replaced by <secret>; overlapping secrets become one.

    Texts without secrets, null texts among them, stay as they are."""
    bound_batches(docs.sparkSession)
    at = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(rules)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            spans = finder.find([t or "" for t in texts])
            clean = [_masked(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def _masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], "<secret>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def span_digest(spans: str = "spans", kinds: tuple[str, ...] | None = None):
    """kind:start:end of each span, comma-joined; only of the named kinds, if given."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
