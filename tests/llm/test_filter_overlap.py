"""Filter overlap against plain sums over all orders; all texts are made up."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from featloom.llm import filter_overlap


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if bad}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    text = lambda n, kinds, *more: " ".join([*draw.choices([f"w{k}\xa0é" for k in range(kinds)], k=n), *more])
    texts = [text(draw.choice([3, 199, 200, 300]), draw.choice([5, 900]), *draw.choice([(), ("A" * 40,), ("5%",)])) for _ in range(60)]
    texts += [None, "", " ", texts[0] + "x", texts[0][:-1], "中文"]
    out = [(k, draw.choice(texts), draw.choice(["a", "b", "", None]), k) for k in range(200)]
    out += [(None, texts[0], "a", 1), (None, "no other", "a", 1), (300, "same row", "b", 1), (300, "same row", "b", 1)]
    return out + [(400 + k, "hot text", "c", 1) for k in range(1500)]


def test_report_equals_plain_sums(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part int").repartition(6)
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails = Counter((source or "", frozenset(failed(text or "") | ({"E"} if doc_id is not None and doc_id > first[text or ""] else set())),
                     doc_id is not None and doc_id % 3 == 0, doc_id is not None and doc_id % 5 == 0) for doc_id, text, source, _ in rows)
    expected, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for k, own in enumerate(order):
            for part, failures, good, toxic in fails:
                sums = expected.setdefault((part, order, k + 1), Counter())
                n, gone = fails[part, failures, good, toxic], bool(failures & set(order[:k]))
                removed = n * (own in failures and not gone)
                sums.update(kept=n * (own not in failures and not gone), removed=removed, redundant=n * (own in failures and gone),
                            unique_fails=n * (failures == {own}), good_lost=removed * good, toxic_lost=removed * toxic)
                shapley[part, own] += removed
    found = filter_overlap.filter_failures(docs).selectExpr("part", "failures", "doc_id % 3 = 0 as good", "doc_id % 5 = 0 as toxic")
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    report = filter_overlap.overlap_report(found).collect()
    assert len(report) == len(expected) == 4 * 600
    for r in report:
        key = (r.part, r.filter_order, r.step)
        assert [r[c] for c in names] == [expected[key][c] for c in names], key
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert filter_overlap.overlap_report(found.limit(0)).count() == 0
    assert filter_overlap.filter_failures(docs.limit(0)).count() == 0


def test_trie_keeps_one_branch_open():
    draw, found, widest = random.Random(1), Counter(), 0
    texts = sorted("".join(draw.choices("ab", k=draw.randint(0, 9))).encode() for _ in range(3000))
    trie = filter_overlap.SortedTrie(lambda text, n: found.update({text: n}), lambda a, b: a + b)
    for text in texts:
        trie.insert(text, 1)
        widest = max(widest, len(trie.path))
        assert trie.path[-1][0] == len(text)
    trie.end()
    assert found == Counter(texts) and widest <= 10
