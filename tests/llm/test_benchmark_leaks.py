"""Benchmark windows in documents against a plain search; all texts are made up."""

import random
import re
from collections import Counter

import pytest

from featloom.llm import benchmark_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(item)
    found = []
    for doc_id, text, *_ in docs:
        own, hit, ids = words(text), set(), set()
        for width in {len(w) for w in windows}:
            for k in range(len(own) - width + 1):
                if tuple(own[k:k + width]) in windows:
                    hit.update(range(k + 1, k + width + 1))
                    ids |= windows[tuple(own[k:k + width])] - {None}
        found.append((doc_id, len(own), tuple(sorted(hit)), tuple(sorted(ids))))
    return Counter(found)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(7)
    text = lambda n: " ".join(draw.choices(["ab", "Cd", "é9", "x", "中文", "q7", "ÉF"], k=n))
    items = [(k, text(draw.randint(4, 40))) for k in range(12)]
    items += [(20, None), (21, " .,"), (22, "lone-word pair"), (None, text(12)), (3, items[3][1]), (24, items[3][1])]
    docs = [(k, f"{text(30)}, {draw.choice(items)[1] or ''}; {text(9)}", "s", k) for k in range(60)]
    docs += [(None, None, "s", 0), (None, None, "s", 0), (61, "", "s", 0), (62, "?!", "s", 0), (5, docs[5][1], None, 1),
             (63, "a LONE_word\x00pair", "s", 0), (64, text(20_000), "s", 0)] + [(65, items[0][1], "s", 0)] * 30
    return (spark.createDataFrame(docs, "doc_id long, text string, window string, items int").repartition(4).cache(), docs,
            spark.createDataFrame(items, "item_id long, text string"), items)


@pytest.mark.parametrize("codes", [4_000_000, 300])
def test_hits_equal_a_plain_search(tables, monkeypatch, codes):
    """Also when the benchmark needs several passes."""
    monkeypatch.setattr(benchmark_leaks, "BROADCAST_CODES", codes)
    table, docs, benchmark, items = tables
    found = benchmark_leaks.find_leaks(table, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, tuple(sorted(r.hit_words)), tuple(sorted(r.item_ids))) for r in found) == plain_search(docs, items)


def test_leaked_texts_or_words_go(tables):
    table, docs, benchmark, items = tables
    hit = {d: bool(h) for d, _, h, _ in plain_search(docs, items)}
    left = benchmark_leaks.drop_leaked(table, benchmark)
    assert left.columns == table.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(d[0] for d in docs if not hit[d[0]])
    cut = benchmark_leaks.cut_leaks(table, benchmark)
    assert cut.columns == table.columns
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[63] == "a" and texts[62] == "?!" and texts[None] is None
    own = {d[0]: d[1] for d in docs}
    for doc_id, _, hit_words, _ in plain_search(docs, items):
        assert words(texts[doc_id]) == [w for k, w in enumerate(words(own[doc_id]), 1) if k not in hit_words]


def test_empty_tables(tables):
    table, docs, benchmark, _ = tables
    assert benchmark_leaks.find_leaks(table.limit(0), benchmark).count() == 0
    none = benchmark_leaks.find_leaks(table, benchmark.limit(0)).collect()
    assert len(none) == len(docs) and not any(r.hit_words or r.item_ids for r in none)
