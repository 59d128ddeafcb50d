"""Similar accounts are found as by comparing all pairs, wherever the slips are."""

from __future__ import annotations

import random
from itertools import combinations

from likelens.plans.accounts import duplicate_accounts, similar_texts
from tests.builders import users_df


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    """Addresses and names made up for the test, with slips at any place."""
    draw, rows = random.Random(5), []
    for i in range(60):
        text = list(draw.choice(["ana.ruiz@mail.example", "bo@x.example", "ñandú👍🏽@mail.example"]))
        for _ in range(draw.randint(0, 3)):
            place = draw.randrange(len(text))
            text[place:place + draw.randint(0, 1)] = draw.choice(["", "z", "q"])
        rows.append((f"u{i:02}", draw.choice([None, "Ana", " ANA ", "Bo"]), f" {''.join(text).upper()}\t", "", "active"))
    rows += [("u00", "Cara", "bo@x.example", "", "active"), rows[1], ("v1", "A", " ", "", None), ("v2", "A", "", "", None)]
    rows += [("w1", "A", "ab", "", None), ("w2", "A", "c", "", None), ("w3", None, "", "", None)]
    mails, names = {}, {}
    for id_, name, mail, *_ in rows:
        mails.setdefault(id_, set()).update({mail.strip().lower()} - {""})
        names.setdefault(id_, set()).update(set() if name is None else {name.strip().lower()})
    want = {}
    for a, b in combinations(sorted(mails), 2):
        mail = min((distance(x, y) for x in mails[a] for y in mails[b]), default=9)
        if mail <= 2:
            want[a, b] = (mail, min((distance(x, y) for x in names[a] for y in names[b]), default=None))
    found = {(row.id_a, row.id_b): (row.email_distance, row.name_distance)
             for row in duplicate_accounts(users_df(spark, rows)).collect()}
    assert len(want) > 100 and ("w1", "w2") in want
    assert found == want


def test_what_texts_become_is_not_broadcast(spark, tmp_path):
    """The entries under which texts are filed outnumber the texts by hundreds, however small the table is."""
    spark.createDataFrame([(f"user{i}@mail.example",) for i in range(50)], "text string").write.parquet(f"{tmp_path}/texts")
    plan = similar_texts(spark.read.parquet(f"{tmp_path}/texts"), 2)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "variant" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
