"""Clinical note jobs: reference SQL, a Python recomputation of tagging, and
properties of the augmentation."""

import pytest
from pyspark.sql import functions as F

from featloom.plans import notes as N
from featloom.plans import notes_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (N.validate_spans, S.VALIDATE_SPANS_SQL, None),
    (N.mention_pool, S.MENTION_POOL_SQL, ["entity_type", "span"]),
    (N.standoff_export, S.STANDOFF_EXPORT_SQL, ["doc_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d).sql(sql).df(), key)


def _python_sentences(d):
    con = duck(d)
    base = con.sql("WITH " + S._BASE + " SELECT * FROM base").fetchall()
    texts = dict(con.sql("SELECT doc_id, text FROM note_texts").fetchall())
    out = {}
    for doc, text in texts.items():
        tags = ["O"] * len(text)
        for _, _, typ, s, e, _ in (b for b in base if b[0] == doc):
            tags[s] = "B-" + typ
            for p in range(s + 1, e):
                tags[p] = "I-" + typ
        sents, cur_t, cur_g = [], [], []
        for ch, tg in zip(text, tags):
            if ch not in (" ", "\n", "\r", "\t"):
                cur_t.append(ch)
                cur_g.append(tg)
            if ch in ("。", "\n"):
                if cur_t:
                    sents.append((cur_t, cur_g))
                cur_t, cur_g = [], []
        if cur_t:
            sents.append((cur_t, cur_g))
        for i, (t, g) in enumerate(sents, 1):
            out[(doc, i)] = (t, g)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bio_corpus_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    want = _python_sentences(d)
    got = {(r["doc_id"], r["sent_no"]): (list(r["tokens"]), list(r["tags"]))
           for r in N.bio_corpus(spark, d).collect()}
    assert got == want


def test_packed_lines_round_trip(spark, small_dir):
    packed = N.packed_tag_lines(spark, small_dir)
    back = packed.select("doc_id", "sent_no", N.unpack_line(F.col("line")).alias("u"))
    corpus = N.bio_corpus(spark, small_dir)
    j = corpus.join(back, ["doc_id", "sent_no"])
    assert j.count() == corpus.count()
    assert j.where(F.col("tags") != F.col("u.tags")).count() == 0


def _spans(tags):
    out, i = [], 0
    while i < len(tags):
        if tags[i].startswith("B-"):
            typ, j = tags[i][2:], i + 1
            while j < len(tags) and tags[j] == "I-" + typ:
                j += 1
            out.append((i, j, typ))
            i = j
        else:
            i += 1
    return out


def test_span_scores_golden(spark):
    gold = spark.createDataFrame([(1, 1, ["B-A", "I-A", "O", "B-B"])], "doc_id long, sent_no int, tags array<string>")
    pred = spark.createDataFrame([(1, 1, ["B-A", "I-A", "O", "O"])], "doc_id long, sent_no int, tags array<string>")
    r = N.span_scores(gold, pred).first()
    assert r["precision"] == 1.0 and r["recall"] == 0.5 and abs(r["f1"] - 2 / 3) < 1e-12


def test_tag_spans_need_a_begin(spark):
    df = spark.createDataFrame([(1, 1, ["I-A", "B-A", "I-A", "I-B", "B-B"])], "doc_id long, sent_no int, tags array<string>")
    got = sorted((r["start"], r["end"], r["type"]) for r in N.tag_spans(df).collect())
    assert got == [(1, 3, "A"), (4, 5, "B")]


def test_tag_spans_of_odd_rows(spark):
    """Missing tags go on with a run, repeated sentences are read as one, and a gap ends a run."""
    rows = [(1, 1, ["B-A", None, "I-A", "B-A", "O", "I-A"]), (2, 1, ["B-A", "I-A", "O", "O", "I-A"]),
            (2, 1, ["B-A", "I-A", "O", "O", "I-A"]), (None, 1, ["O", "B-A"]), (3, 1, []), (4, 1, None)]
    df = spark.createDataFrame(rows, "doc_id long, sent_no int, tags array<string>")
    got = sorted(((r["doc_id"] or 0), r["start"], r["end"], r["type"]) for r in N.tag_spans(df).collect())
    assert got == [(0, 1, 2, "A"), (1, 0, 2, "A"), (1, 3, 4, "A"), (2, 0, 1, "A"), (2, 0, 2, "A")]


def test_span_scores_compute_each_input_once(spark):
    """Both inputs are read in one pass; spans without a document count but match none."""
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(1, 1, ["B-A", "I-A", "O", "B-B"]), (None, 1, ["B-A"])]
    gold, pred = (spark.createDataFrame(spark.sparkContext.parallelize(x, 1).map(counted),
                                        "doc_id long, sent_no int, tags array<string>")
                  for x in (rows, [(1, 1, ["B-A", "I-A", "O", "O"]), rows[1]]))
    r = N.span_scores(gold, pred).first()
    assert (r["precision"], r["recall"]) == (1 / 2, 1 / 3)
    assert read.value == 4


def test_rewrite_writes_checked_spans(spark, tmp_path):
    texts = spark.createDataFrame([(1, "ab cd ef.")], "doc_id long, text string")
    spans = spark.createDataFrame([(1, "T1", "X", 0, 2, "ab", "wxyz"), (1, "T2", "X", 6, 8, "ef", "ef")],
                                  "doc_id long, ann_id string, entity_type string, start_pos int, end_pos int, span string, new_span string")
    out = N.rewrite_spans(texts, spans, str(tmp_path / "t"))
    assert sorted((r["start_pos"], r["end_pos"], r["span"]) for r in out.collect()) == [(0, 4, "wxyz"), (8, 10, "ef")]
    assert spark.read.parquet(str(tmp_path / "t")).first()["text"] == "wxyz cd ef."


def test_golden_splice(spark):
    texts = spark.createDataFrame([(1, "ab cd ef.")], "doc_id long, text string")
    spans = spark.createDataFrame([(1, "T1", 0, 2, "wxyz"), (1, "T2", 6, 8, "ef")],
                                  "doc_id long, ann_id string, start_pos int, end_pos int, new_span string")
    t, s = N.splice(texts, spans, ["doc_id"])
    assert t.first()["text"] == "wxyz cd ef."
    assert sorted((r["new_start"], r["new_end"]) for r in s.collect()) == [(0, 4), (8, 10)]


def test_augment_bounds(spark, small_dir):
    out = N.note_mention_augment(spark, small_dir).cache()
    texts, spans = N.notes(spark, small_dir)
    base = N.chain_heads(N.valid_spans(texts, spans))
    assert out.count() == base.count() * N.AUGMENT_EPOCHS
    assert out.select("epoch").distinct().count() == N.AUGMENT_EPOCHS
    j = out.join(base.select("doc_id", "ann_id", F.col("entity_type").alias("t0")), ["doc_id", "ann_id"])
    assert j.where(F.col("entity_type") != F.col("t0")).count() == 0


def test_standoff_keeps_one_file_per_note(spark, tmp_path):
    # Notes made up for the test: line breaks inside and at the end, and no spans.
    texts = spark.createDataFrame([(7, "ab cd\r\n\n"), (1007, "ef"), (12, "")], "doc_id long, text string")
    spans = spark.createDataFrame([(7, "T2", "X", 3, 5, "cd"), (7, "T1", "X", 0, 2, "ab"), (1007, "T1", "Y", 0, 2, "ef")],
                                  "doc_id long, ann_id string, entity_type string, start_pos int, end_pos int, span string")
    path = tmp_path / "standoff"
    N.write_standoff(texts, spans, str(path))
    assert sorted(p.name for p in path.glob("**/*") if p.is_file()) == ["1007.ann", "1007.txt", "12.txt", "7.ann", "7.txt"]
    assert (path / "ann/7/7.ann").read_text() == "T1\tX 0 2\tab\nT2\tX 3 5\tcd\n"
    back_texts, back_spans = N.read_standoff(spark, str(path))
    assert sorted(back_texts.collect()) == sorted(texts.collect())
    assert sorted(back_spans.collect()) == sorted(spans.collect())
    with pytest.raises(FileExistsError):
        N.write_standoff(texts, spans, str(path))
