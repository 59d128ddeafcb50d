"""The filter audit equals running the filters one after the other in every order."""

from __future__ import annotations

import re
from itertools import permutations

from likelens.llm.corpus import LABELS
from likelens.llm.filter_audit import audit_filters

LONG = " ".join(f"word{i}" for i in range(60))
# Made up for the test: copies in two sources, capitals, symbols, repetition, nulls and a rare space.
ROWS = [(1, LONG, "web"), (2, LONG, "web"), (3, LONG, "book"), (4, "same " * 80, "web"), (5, LONG.upper(), "book"),
        (6, LONG + " & more", "book"), (7, "short #1", None), (8, None, None), (9, "", "web"),
        (10, "a b " * 50, ""), (11, "short #1", "web"), (12, LONG + " A" * 30, "web")]
MARKS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (6, 1, None), (6, 1, 1), (7, None, 1), (99, 1, 1)]


def brute_force():
    texts = {doc_id: text or "" for doc_id, text, _ in ROWS}

    def fails(name, doc_id):
        text = texts[doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(other < doc_id and texts[other] == text for other in texts)}[name]

    failed = {doc_id: {name for name in "ABCDE" if fails(name, doc_id)} for doc_id in texts}
    good, toxic = ({row[0] for row in MARKS if row[k] == 1} for k in (1, 2))
    rows, share = [], {}
    for part in ("", "book", "web"):
        docs = {doc_id for doc_id, _, source in ROWS if (source or "") == part}
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, name in enumerate(order, 1):
                out = {doc_id for doc_id in left if name in failed[doc_id]}
                gone, left = docs - left, left - out
                share[part, name] = share.get((part, name), 0) + len(out)
                rows.append((part, "".join(order), step, len(left), len(out),
                             sum(name in failed[doc_id] for doc_id in gone),
                             sum(failed[doc_id] == {name} for doc_id in docs), len(out & good), len(out & toxic)))
    return sorted((*row, share[row[0], row[1][row[2] - 1]]) for row in rows)


def test_equals_running_all_orders(spark, make_docs):
    docs = make_docs([(doc_id, text, None, source) for doc_id, text, source in ROWS]).repartition(3)
    found = audit_filters(docs, spark.createDataFrame(MARKS, LABELS)).collect()
    assert sorted(map(tuple, found)) == brute_force()


def test_odd_ids_and_an_empty_table(spark, make_docs):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(make_docs([]), labels).count() == 0
    rows = audit_filters(make_docs([(None, LONG), (5, LONG), (None, LONG), (5, LONG)]), labels)
    assert {row["kept"] for row in rows.where("step = 5").collect()} == {1}
