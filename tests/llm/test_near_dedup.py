import numpy as np
import pytest

from likelens.llm.near_dedup import dart_signatures, near_duplicates

# Made up for the test: numbered words, so every shingle is known.
BASE = [f"word{i}" for i in range(100)]


def text(*changes):
    return " ".join("other" + str(i) if i in changes else word for i, word in enumerate(BASE))


def test_signatures_agree_as_often_as_weighted_sets_are_alike():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    a, b = rng.integers(1, 6, 300).astype(float), rng.integers(1, 6, 300).astype(float)
    row = np.repeat([0, 1], 300)
    k = 4000
    one, other = dart_signatures(row, np.tile(items, 2), np.concatenate([a, b]), 2, k)
    assert (one == other).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)
    for factor in (2, 0.3, 50):  # a document with all weights doubled is half as alike
        signatures = dart_signatures(row, np.tile(items, 2), np.concatenate([a, a * factor]), 2, k)
        assert (signatures[0] == signatures[1]).mean() == pytest.approx(min(factor, 1 / factor), abs=0.03)
    shared = dart_signatures(np.repeat([0, 1], 240), np.concatenate([items[:240], items[60:]]),
                             np.ones(480), 2, k)
    assert (shared[0] == shared[1]).mean() == pytest.approx(180 / 300, abs=0.03)


def test_classes_keep_the_smallest_id_and_odd_rows_have_a_place(make_docs):
    docs = make_docs([(5, text()), (3, text().upper()), (9, text(0)), (12, text(10, 50, 90)),
                      (20, None), (21, ""), (22, " \n"), (30, "short one"), (31, "short  one"),
                      (31, "short one"), (None, text())])
    rows = near_duplicates(docs).collect()
    assert len(rows) == 10
    classes = {row.doc_id: (row.class_id, row.class_size, row.kept) for row in rows}
    assert classes == {3: (3, 3, True), 5: (3, 3, False), 9: (3, 3, False), 12: (12, 1, True),
                       20: (20, 3, True), 21: (20, 3, False), 22: (20, 3, False),
                       30: (30, 3, True), 31: (30, 3, False)}


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0


def test_equals_comparing_all_pairs(make_docs):
    """Random edits of a few texts: the same classes as by linking all pairs that are alike enough."""
    draw = np.random.default_rng(4)
    texts = [text(*draw.choice(100, draw.integers(0, 5), replace=False).tolist()) for _ in range(60)]
    texts += [" ".join(draw.permutation(BASE)) for _ in range(3)]
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    classes = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if len(one & other) >= 0.8 * len(one | other):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if name == high else name for name in classes]
    found = near_duplicates(make_docs(list(enumerate(texts)))).collect()
    assert 4 < len(set(classes)) < 50
    assert {row.doc_id: row.class_id for row in found} == dict(enumerate(classes))


def test_a_shared_passage_links_nothing(make_docs):
    passage = " ".join(BASE[:60])
    docs = make_docs([(i, passage + " " + " ".join(f"own{i}x{j}" for j in range(40))) for i in range(60)])
    assert near_duplicates(docs).where("kept").count() == 60


def test_being_like_one_member_of_a_large_class_is_enough(make_docs):
    plain = text()
    with_footer = [(i, f"{plain} all copies end like this{i}") for i in range(100)]
    # Each is 0.81 like the plain version and 0.78 at most like any other.
    longer = [(600 + i, plain + " " + " ".join(f"own{i}x{j}" for j in range(22))) for i in range(3)]
    found = near_duplicates(make_docs(with_footer + [(500, plain)] + longer)).collect()
    assert len(found) == 104 and {row.class_id for row in found} == {0}
