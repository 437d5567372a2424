"""Filter audit against running the filters one by one, on small made-up rows."""

import itertools
import re

import numpy as np

from pitwall.llm import filter_audit
from pitwall.llm.filter_audit import MaskDiagram, audit_filters, neighbour_swaps, text_failures


def _fails(texts, i):
    text = texts[i] or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any((t or "") == text for t in texts[:i])}


def _expected(rows, labels):
    texts = [r[1] for r in rows]
    fails = {i: _fails(texts, i) for i in range(len(rows))}
    for part in {r[2] or "" for r in rows}:
        own = [i for i in fails if (rows[i][2] or "") == part]
        removed = {}
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                removed[order, step] = f, gone, len(left)
        total = dict.fromkeys("ABCDE", 0)
        for f, gone, _ in removed.values():
            total[f] += len(gone)
        for (order, step), (f, gone, left) in removed.items():
            failing = [i for i in own if fails[i][f]]
            yield (part, "".join(order), step, left, len(gone), len(failing) - len(gone), sum(sum(fails[i].values()) == 1 for i in failing),
                   sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone), total[f])


def test_audit_against_running_every_order(spark):
    random = np.random.default_rng(1)
    rows = []
    for i in range(60):
        words = [f"w{k}" for k in random.integers(0, random.choice([150, 5000]), random.choice([20, 130]))]
        text = " ".join(w.upper() if i % 7 == 0 else w for w in words) + (" 5%" if i % 5 == 0 else "")
        rows.append((i, text, random.choice(["en", "de"]).item()))
    rows += [(60 + k, rows[k][1], "en") for k in range(8)] + [(68 + k, rows[1][1], None) for k in range(9)]
    rows += [(77, None, ""), (78, "", "en"), (79, " \n", "de"), (80, "Ü " * 30_000, "de")]
    labels = {i: (int(i % 2), int(i % 3 == 0)) for i in range(0, 81, 2)} | {i: (1, 0) for i in range(1, 81, 4)}
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "doc_id long, text string, lang string, mask int, part string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(text_failures(docs.repartition(5), marks)).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows, labels))


def test_every_order_is_seen_once():
    for count in range(6):
        order, seen = list(range(count)), {tuple(range(count))}
        for place in neighbour_swaps(count):
            order[place:place + 2] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert len(seen) == len(neighbour_swaps(count)) + 1 == len(list(itertools.permutations(range(count))))


def test_a_swap_keeps_every_documents_place():
    weights = {mask: (mask % 3,) for mask in range(16)}
    diagram = MaskDiagram(weights, 4)
    for place in (0, 2, 1, 1, 0, 2):
        diagram.swap(place)
        for mask in range(16):
            node = 0
            for level, name in enumerate(diagram.order):
                node = diagram.levels[level][node][mask >> name & 1]
            assert diagram.sums[4][node] == weights[mask]
        assert all(len(set(nodes)) == len(nodes) for nodes in diagram.levels)


def test_no_documents_and_rows_without_id(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "same", "en"), (5, "same", "en"), (5, "same", "en")], "doc_id long, text string, lang string")
    assert audit_filters(text_failures(docs.limit(0), labels)).count() == 0
    assert {r.mask: r.n for r in text_failures(docs, labels).where("n > 0").collect()} == {1: 1, 17: 2}
    assert len(filter_audit.FILTERS) == 5
