"""Operators on documents against plain recomputations of small made-up rows.

All texts are invented for these tests, odd characters and insults included.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from featloom.llm import (
    bpe_chunks, byte_shards, class_model, exact_copies, licence_lookup, minhash_links, source_mix, token_files, toxicity)

SCHEMA = "doc_id long, text string, source string, shard string, _k1 int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = re.compile(r"[^ \t-\r]+")


def rows():
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(1, 9))) for _ in range(900)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    base = text(300)
    out = [(None, "no id"), (1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, "a b"), (6, "A b"), (7, base),
           (8, base.replace(" ", "\n")), (8, base), (9, "Été naïve don't 12 <|endoftext|> 中文 é \U0001f600 \x01 \x85x"),
           (10, text(40_000)), (11, "x" * 50_000)]
    for k in range(12, 70):  # near copies of one text, from slight to strong edits
        words = base.split()
        for _ in range(draw.randint(1, 12)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        out.append((k, " ".join(words)))
    out += [(k, text(draw.randint(1, 200))) for k in range(70, 150)] + [(150, "same text")] * 40
    return [(i, t, None if k % 7 == 0 else f"s{k % 5}", "clash", k) for k, (i, t) in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ids_and_decoded_texts_equal_the_library(docs, empty):
    library = Tokenizer.from_file(TOKENIZER)
    for row in bpe_chunks.encode_documents(docs, TOKENIZER, decoded=True).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.shard == "clash"
    assert bpe_chunks.encode_documents(empty, TOKENIZER).count() == 0


def test_chunks_that_split_words_are_repaired():
    library, draw = Tokenizer.from_file(TOKENIZER), random.Random(1)
    store = bpe_chunks.ChunkStore(bpe_chunks.word_encoder(TOKENIZER))
    for _ in range(50):
        text = "".join(draw.choices("ab é'1.\n", k=60)).encode()
        cuts = sorted(draw.sample(range(1, len(text)), 8))
        chunks = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        ids = np.frombuffer(store.encode([chunks])[0], np.int32).tolist()
        assert ids == library.encode(text.decode(), add_special_tokens=False).ids


def test_token_files_hold_all_ids_in_order(spark, docs, tmp_path):
    token_files.write_token_files(docs, TOKENIZER, str(tmp_path / "t"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and len(ids) == len(rows())
    assert all(r.ids[-1] == token_files.END_ID and len(r.ids) == r.n_tokens for r in found)


def test_words_of_many_texts_encode_as_the_library_does():
    library, encoder = Tokenizer.from_file(TOKENIZER), bpe_chunks.word_encoder(TOKENIZER)
    texts = [t for _, t, *_ in rows()] + ["IT'S \xb2\xbd\xaa x\xadY\xb5 \xd7\xc0", " \x0b\x1c\xa0z", "\u2028 \u0130I"]
    for part in (pa.array(texts), pa.array(texts)[3:9], pa.array(["\u4e2d"]), pa.array([None, ""]), pa.array([], pa.string())):
        ids, bounds = encoder.encode(part)
        found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert found == [library.encode(t or "", add_special_tokens=False).ids for t in part.to_pylist()]


def test_ids_are_packed_before_they_are_sorted(spark, docs, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(token_files, "stored", lambda df, name: kept.append(df.localCheckpoint()) or kept[0])
    token_files.write_token_files(docs, TOKENIZER, str(tmp_path / "t"))
    library = Tokenizer.from_file(TOKENIZER)
    expected = Counter((i, *library.encode(t or "", add_special_tokens=False).ids, 1) for i, t, *_ in rows())
    assert Counter((r.doc_id, *r.ids) for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()) == expected
    assert all(len(r.packed) == 2 * r.n_tokens for r in kept[0].collect())


def test_exact_copies_equal_plain_grouping(docs, empty):
    groups = {}
    for i, text, *_ in rows():
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), i is None, i))
    expected = Counter((i, min(g)[2], len(g), hashlib.sha256(t.encode()).hexdigest())
                       for t, g in groups.items() for _, _, i in g)
    found = exact_copies.find_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_copies.find_copies(empty).count() == 0


def test_trie_keeps_prefixes_apart():
    trie, texts = exact_copies.PatriciaTrie(), [b"", b"ab", b"abc", b"abd", b"a", b"b", b"abc"]
    for k, text in enumerate(texts):
        trie.merge(text, (k, 1), lambda a, b: (min(a[0], b[0]), a[1] + b[1]))
    assert dict(trie.values()) == {b"": (0, 1), b"ab": (1, 1), b"abc": (2, 2), b"abd": (3, 1), b"a": (4, 1), b"b": (5, 1)}


def shingles(text, width):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))}


@pytest.mark.parametrize("width, share", [(3, 85), (5, 80)])
def test_near_copies_equal_all_pairs(docs, width, share):
    own = [(i, shingles(t, width)) for i, t, *_ in rows()]
    name = list(range(len(own)))
    for _ in own:
        before = list(name)
        for a, (_, x) in enumerate(own):
            for b, (_, y) in enumerate(own[:a]):
                if name[a] != name[b] and x and y and 100 * len(x & y) >= share * len(x | y):
                    name = [min(name[a], name[b]) if n in (name[a], name[b]) else n for n in name]
        if name == before:
            break
    least = {n: min((own[k][0] for k in range(len(own)) if name[k] == n and own[k][0] is not None), default=None)
             for n in set(name)}
    expected = Counter((i, len(s), least[n]) for (i, s), n in zip(own, name))
    found = minhash_links.link_near_duplicates(docs, width, share).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_a_lone_near_copy_is_found_in_a_large_family(spark):
    """2,500 made-up texts share a passage at similarity 0.843; one of them has a copy at 0.86."""
    passage = " ".join(f"p{k}" for k in range(183))
    own = lambda k, first, last: " ".join(f"a{k}x{j}" for j in range(first, last))
    texts = [(k, f"{passage} {own(k, 0, 17)}") for k in range(2500)] + [(2500, f"{passage} {own(0, 0, 2)} {own(2500, 2, 17)}")]
    found = minhash_links.link_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 1, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k % 2500 for k in range(2501)}


def test_shards_are_even_and_gapless(spark, docs, empty):
    many = spark.range(4000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot text', concat('t', id)) as text")
    shards = {}
    for r in byte_shards.shard_documents(many, 5).collect():
        shards.setdefault(r.shard, []).append((r.slot, len(r.text) + 1))
    sizes = [sum(s for _, s in shards[k]) for k in range(5)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 5
    assert all(sorted(p for p, _ in own) == list(range(len(own))) for own in shards.values())
    assert byte_shards.shard_documents(docs, 3).count() == len(rows())
    assert byte_shards.shard_documents(empty).count() == 0


def test_repeated_rows_spread_over_shards(spark):
    table = spark.range(2000).selectExpr("if(id < 800, null, id) as doc_id", "if(id < 800, 'same text', concat('text ', id)) as text")
    found = byte_shards.shard_documents(table, 8).collect()
    sizes = [sum(len(r.text) + 1 for r in found if r.shard == k) for k in range(8)]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 8
    for k in range(8):
        assert sorted(r.slot for r in found if r.shard == k) == list(range(sum(r.shard == k for r in found)))


def test_mix_meets_targets(docs, empty):
    found = source_mix.mix_documents(docs).toPandas()
    assert (found.taken <= 2 * found["size"]).all() and len(found) == len(rows())
    for _, own in found.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 2 * source_mix.BLOCK_WORDS
    again = source_mix.mix_documents(docs).toPandas()
    assert sorted(zip(found["size"], found.taken)) == sorted(zip(again["size"], again.taken))
    assert source_mix.mix_documents(empty).count() == 0


def test_long_documents_keep_their_proportion(spark):
    long = spark.range(80).selectExpr("id as doc_id", "if(id < 40, 'a', 'b') as source", "repeat('w ', 100000) as text")
    copies = {r.source: r["count"] for r in source_mix.take_mix(long, weights=(1, 3), share=0.5).groupBy("source").count().collect()}
    assert 4 <= copies.get("a", 0) <= 17 and 22 <= copies["b"] <= 37  # 10 and 30 are asked for


def test_class_scores(docs, empty):
    marked = docs.selectExpr("doc_id", "text", "coalesce(doc_id % 7 = 2, false) as held_out")
    texts = [(i, WORDS.findall((t or "").replace("A", "a").replace("N", "n")) + [0]) for i, t, *_ in rows()]
    counts = Counter(w for i, ws in texts if i is None or i % 7 != 2 for w in ws)
    total, types = sum(counts.values()), len(counts)
    expected = sorted((i or -1, len(ws), round(sum(np.log10((counts[w] + 1) / (total + types + 1)) for w in ws), 4))
                      for i, ws in texts if i != 9)
    found = class_model.score_texts(marked).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, round(r.base_score, 4)) for r in found if r.doc_id != 9) == expected
    assert all(r.score < 0 and r.train_tokens == total for r in found)
    assert class_model.score_texts(empty.selectExpr("doc_id", "text", "false as held_out")).count() == 0


def test_class_scores_beat_word_counts_on_held_out_texts(spark):
    draw, lines = random.Random(2), []
    for k in range(600):  # two kinds of words that never meet in a text
        kind = draw.choice("xy")
        lines.append((k, " ".join(f"{kind}{draw.randrange(60)}" for _ in range(30)), k % 5 == 0))
    found = class_model.score_texts(spark.createDataFrame(lines, "doc_id long, text string, held_out boolean"))
    held = found.where("held_out").selectExpr("sum(score) as own", "sum(base_score) as base").first()
    assert held.own > 0.9 * held.base


def test_toxicity_reads_clauses(spark, empty):
    texts = [(1, "You are an idiot."), (2, "He said that nobody is an idiot."), (3, "A fine day."), (4, None),
             (5, "I will kill you"), (6, "This kills time"), (7, "You are an 'idiot'."), (8, "You are an _idiot_.")]
    model = toxicity.fit_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    found = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model)
    score = {r.doc_id: r.toxicity for r in found.collect()}
    assert score[1] > score[2] > score[3] == score[4] == score[6] and score[5] > 0.3 > score[3]
    assert score[1] == score[7] == score[8]
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_toxicity_learns_beginnings(spark):
    draw = random.Random(3)
    texts = [(k, " ".join(draw.choices(["plain", "words", "here"], k=20) + ["grumbo" + draw.choice("abc")] * (k % 4 == 0)),
              int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 200"))
    found = toxicity.score_toxicity(table.where("doc_id >= 200"), model).collect()
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in found)


def test_licences_match_whole_forms(spark, empty):
    texts = [(1, "Copyright (c) 2020 Someone\n\nRELEASED under the MIT licence"), (2, "We love the MIT License."),
             (3, "first line\nLicensed under the Apache License, Version 2.0\nlast line"), (4, None), (None, "")]
    found = licence_lookup.find_licences(spark.createDataFrame(texts, "doc_id long, text string"),
                                         licence_lookup.known_licences(spark)).collect()
    assert {(r.doc_id, r.licence_id, r.whole_text) for r in found} == {(1, "MIT", True), (3, "Apache-2.0", False)}
    assert licence_lookup.find_licences(empty, licence_lookup.known_licences(spark)).count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, empty, odd_dir):
    for table in (docs, empty):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, odd_dir)
            assert out.columns[:len(table.columns)] == table.columns, name
            assert (out.count() > 0) == (table is docs), name
