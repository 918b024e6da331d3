"""Annotated clinical notes: span checks, mention pools, span-preserving rewrites,
character tagging, entity scoring, standoff files and mention augmentation.

Offsets are zero-based, end-exclusive and count characters (code points).
Per-note work (one note's spans or characters) is windowed by doc_id; a note is
one document, so no group grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.functions.hashing import unit_hash
from featloom.operators.ordering import row_positions
from featloom.session import configure, output_dir
from featloom.sources.note_files import read_note_files, write_note_files
from featloom.sources.tables import read_table

# Sentence terminators (a line break also ends a sentence) and dropped characters.
SENTENCE_END = "。"
DROPPED_CHARS = [" ", "\n", "\r", "\t"]
# Mention augmentation: epochs, change rate, share of changes that shuffle characters.
AUGMENT_EPOCHS = 10
AUGMENT_RATE = 0.3
SHUFFLE_SHARE = 0.4


def notes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, data_dir, "note_texts"), read_table(spark, data_dir, "note_spans")


def span_text(text: Column, start: Column, end: Column) -> Column:
    """Characters start .. end - 1 of the text."""
    return F.substring(text, start + 1, end - start)


def check_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct span rows with ``reason``: null when valid, else 'no_doc',
    'bad_range' or 'text_mismatch' (the first that applies)."""
    j = spans.distinct().join(texts.select("doc_id", "text"), "doc_id", "left")
    s, e = F.col("start_pos"), F.col("end_pos")
    reason = (F.when(F.col("text").isNull(), "no_doc")
              .when(~((s >= 0) & (s < e) & (e <= F.length("text"))), "bad_range")
              .when(span_text(F.col("text"), s, e) != F.col("span"), "text_mismatch"))
    return j.withColumn("reason", reason).drop("text")


def valid_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    return check_spans(texts, spans).where(F.col("reason").isNull()).drop("reason")


def validate_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span rows whose offsets do not reproduce their text, with the reason."""
    texts, spans = notes(spark, data_dir)
    return check_spans(texts, spans).where(F.col("reason").isNotNull()).select(
        "doc_id", "ann_id", "entity_type", "start_pos", "end_pos", "span", "reason")


def mention_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (entity type, mention) pairs with document and mention counts."""
    _, spans = notes(spark, data_dir)
    return spans.groupBy("entity_type", "span").agg(F.count_distinct("doc_id").alias("docs"),
                                                    F.count(F.lit(1)).alias("mentions"))


def _span_order():
    return Window.partitionBy("doc_id").orderBy("start_pos", "end_pos", "ann_id")


def isolated_spans(spans: DataFrame) -> DataFrame:
    """Spans that overlap no other span of their note (running max/min of ends
    and starts, no pairwise comparison)."""
    w = _span_order()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    return (spans.withColumn("_pe", F.max("end_pos").over(before))
            .withColumn("_ns", F.min("start_pos").over(after))
            .where((F.col("_pe").isNull() | (F.col("_pe") <= F.col("start_pos")))
                   & (F.col("_ns").isNull() | (F.col("_ns") >= F.col("end_pos"))))
            .drop("_pe", "_ns"))


def chain_heads(spans: DataFrame) -> DataFrame:
    """Per chain of overlapping spans, keep the earliest-starting, then longest."""
    w = Window.partitionBy("doc_id").orderBy("start_pos", F.col("end_pos").desc(), "ann_id")
    reach = F.max("end_pos").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("_new", reach.isNull() | (reach <= F.col("start_pos")))
            .where("_new").drop("_new"))


def base_spans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Note texts and their distinct valid spans that overlap no other span."""
    texts, spans = notes(spark, data_dir)
    return texts, isolated_spans(valid_spans(texts, spans))


# ---------------------------------------------------------------- rewriting

def splice(texts: DataFrame, spans: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Replace each span's text by ``new_span`` and move offsets by the running
    change in length.  spans(key.., ann_id, start_pos, end_pos, new_span, ...)
    must not overlap within a key.  Returns (new texts, new spans)."""
    w = Window.partitionBy(*key).orderBy("start_pos", "ann_id")
    delta = F.length("new_span") - (F.col("end_pos") - F.col("start_pos"))
    shift = F.coalesce(F.sum(delta).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    moved = (spans.withColumn("_shift", shift)
             .withColumn("new_start", F.col("start_pos") + F.col("_shift"))
             .withColumn("new_end", F.col("new_start") + F.length("new_span")))
    pieces = moved.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(
        "start_pos", "end_pos", "new_span"))).alias("_p"))
    built = texts.join(pieces, key, "left").withColumn("_p", F.coalesce("_p", F.array()))
    folded = F.aggregate(
        "_p", F.struct(F.lit("").alias("out"), F.lit(0).alias("pos")),
        lambda acc, p: F.struct(
            F.concat(acc["out"], span_text(F.col("text"), acc["pos"], p["start_pos"]), p["new_span"]).alias("out"),
            p["end_pos"].alias("pos")),
        lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["pos"] + 1, 2 ** 31 - 1)))
    new_texts = built.select(*key, folded.alias("text"))
    return new_texts, moved.drop("_shift")


def checked(texts: DataFrame, spans: DataFrame, key: list[str]) -> DataFrame:
    """Fail the job if any span does not reproduce its text; pass spans through."""
    j = spans.join(texts, key)
    ok = span_text(F.col("text"), F.col("start_pos"), F.col("end_pos")) == F.col("span")
    return j.withColumn("_ok", F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(
        F.lit("span does not match text: "), F.col("ann_id"))))).where("_ok").drop("_ok", "text")


def rewrite_spans(texts: DataFrame, spans: DataFrame, path: str) -> DataFrame:
    """Splice each span's ``new_span`` into its note, write the rewritten texts
    to ``path`` and return the spans at their moved offsets, each checked
    against the written text."""
    new_texts, moved = splice(texts, spans, ["doc_id"])
    new_texts.write.mode("overwrite").parquet(path)
    out = moved.select("doc_id", "ann_id", "entity_type", F.col("new_start").alias("start_pos"),
                       F.col("new_end").alias("end_pos"), F.col("new_span").alias("span"))
    return checked(texts.sparkSession.read.parquet(path), out, ["doc_id"])


# ---------------------------------------------------------------- tagging

def char_tags(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per character: (doc_id, pos, ch, tag) with B-/I- tags from spans, else O."""
    chars = texts.select("doc_id", F.posexplode(F.regexp_extract_all("text", F.lit("(?s)."), 0)).alias("pos", "ch"))
    inside = spans.select("doc_id", "entity_type", "start_pos",
                          F.explode(F.sequence("start_pos", F.col("end_pos") - 1)).alias("pos"))
    tagged = inside.select("doc_id", "pos", F.when(F.col("pos") == F.col("start_pos"),
                                                   F.concat(F.lit("B-"), "entity_type"))
                           .otherwise(F.concat(F.lit("I-"), "entity_type")).alias("tag"))
    return chars.join(tagged, ["doc_id", "pos"], "left").withColumn("tag", F.coalesce("tag", F.lit("O")))


def sentences(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Sentences of character tokens and tags: (doc_id, sent_no, tokens, tags)."""
    tags = char_tags(texts, spans)
    ends = F.col("ch").isin(SENTENCE_END, "\n")
    w = Window.partitionBy("doc_id").orderBy("pos")
    sent = tags.withColumn("_s", F.coalesce(F.sum(ends.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    kept = sent.where(~F.col("ch").isin(*DROPPED_CHARS))
    grouped = kept.groupBy("doc_id", "_s").agg(F.sort_array(F.collect_list(F.struct("pos", "ch", "tag"))).alias("_t"))
    return grouped.select("doc_id", F.dense_rank().over(Window.partitionBy("doc_id").orderBy("_s"))
                          .cast("int").alias("sent_no"),
                          F.transform("_t", lambda t: t["ch"]).alias("tokens"),
                          F.transform("_t", lambda t: t["tag"]).alias("tags"))


def bio_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes as sentences of character tokens with B-, I- and O tags."""
    texts, spans = base_spans(spark, data_dir)
    return sentences(texts, spans)


def tag_spans(sents: DataFrame, tags_col: str = "tags") -> DataFrame:
    """Entity spans (doc_id, sent_no, start, end, type) of maximal runs B-x I-x*."""
    t = sents.select("doc_id", "sent_no", F.posexplode(tags_col).alias("pos", "tag"))
    # Most characters are in no entity: only the others are sorted, and a gap ends a run.
    t = t.where(~F.col("tag").eqNullSafe("O")).withColumn("_typ", F.expr("substring(tag, 3)"))
    w = Window.partitionBy("doc_id", "sent_no").orderBy("pos")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = (t.withColumn("_prev", F.lag("pos").over(w)).withColumn("_prev_typ", F.lag("_typ").over(w))
         .withColumn("_last", F.max("pos").over(whole)))
    begin = F.col("tag").startswith("B-")
    runs = t.where(begin | F.col("_prev_typ").isNull() | (F.col("_prev") < F.col("pos") - 1)
                   | (F.col("_prev_typ") != F.col("_typ")))
    # a run ends where the character before the next run's first one is
    end = F.coalesce(F.lead("_prev").over(w), F.col("_last")) + 1
    return runs.withColumn("end", end).where(begin).select("doc_id", "sent_no", F.col("pos").alias("start"), "end",
                                                           F.col("_typ").alias("type"))


def span_scores(gold: DataFrame, pred: DataFrame) -> DataFrame:
    """Precision, recall and F1 of exact span matches."""
    keys = ["doc_id", "sent_no", "start", "end", "type"]
    g = tag_spans(gold).select(*keys, F.lit(1).alias("_g"), F.lit(0).alias("_p"))
    p = tag_spans(pred).select(*keys, F.lit(0).alias("_g"), F.lit(1).alias("_p"))
    spans = g.unionByName(p).groupBy(*keys).agg(F.sum("_g").alias("_g"), F.sum("_p").alias("_p"))
    # spans without a document or sentence count, but match none
    pairs = F.when(F.col("doc_id").isNotNull() & F.col("sent_no").isNotNull(), F.col("_g") * F.col("_p"))
    ng, np_, tp = (n or 0 for n in spans.agg(F.sum("_g"), F.sum("_p"), F.sum(pairs)).first())
    spark = gold.sparkSession
    prec = tp / np_ if np_ else None
    rec = tp / ng if ng else None
    f1 = 2 * prec * rec / (prec + rec) if prec and rec else (0.0 if prec == 0 or rec == 0 else None)
    return spark.createDataFrame([(prec, rec, f1)], "precision double, recall double, f1 double")


# ---------------------------------------------------------------- files

def ann_lines(spans: DataFrame) -> DataFrame:
    """(doc_id, line) standoff lines 'T1<TAB>Type s e<TAB>span'."""
    return spans.select("doc_id", "start_pos", "ann_id", F.format_string(
        "%s\t%s %d %d\t%s", "ann_id", "entity_type", "start_pos", "end_pos", "span").alias("line"))


def write_standoff(texts: DataFrame, spans: DataFrame, path: str) -> None:
    """A text file and an annotation file for each note, in folders that must not exist yet."""
    write_note_files(texts.select("doc_id", F.col("text").alias("line")), f"{path}/txt", ".txt")
    write_note_files(ann_lines(spans), f"{path}/ann", ".ann", ["start_pos", "ann_id"])


def read_standoff(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read notes and spans written by ``write_standoff``."""
    # the writer ends each file with one line break after the text
    texts = read_note_files(spark, f"{path}/txt", ".txt").select(
        "doc_id", F.expr("substring(value, 1, length(value) - 1)").alias("text"))
    ann = read_note_files(spark, f"{path}/ann", ".ann").select(
        "doc_id", F.explode(F.split("value", "\r\n|\r|\n")).alias("value")).where(F.col("value") != "")
    parts = F.split("value", "\t", 3)
    head = F.split(F.get(parts, 1), " ")
    spans = ann.select("doc_id", F.get(parts, 0).alias("ann_id"),
                       F.get(head, 0).alias("entity_type"), F.get(head, 1).cast("int").alias("start_pos"),
                       F.get(head, 2).cast("int").alias("end_pos"), F.get(parts, 2).alias("span"))
    return texts, spans


def standoff_document(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, text, ann) with ann lines ordered by start_pos then ann_id."""
    lines = ann_lines(spans).groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct("start_pos", "ann_id", "line"))).alias("_l"))
    return texts.join(lines, "doc_id", "left").select(
        "doc_id", "text", F.array_join(F.transform(F.coalesce("_l", F.array()), lambda x: x["line"]), "\n").alias("ann"))


def standoff_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write each note's text and spans as standoff files, read them back and
    return the round-tripped documents."""
    texts, spans = base_spans(spark, data_dir)
    path = out_path or output_dir(spark, "standoff")
    write_standoff(texts, spans, path)
    t2, s2 = read_standoff(spark, path)
    return standoff_document(t2, s2)


def pack_line(tokens: Column, tags: Column) -> Column:
    """tokens joined by '@', then '^', then tags joined by TAB; '@' or '^' inside a token becomes '?'."""
    safe = F.transform(tokens, lambda t: F.when(t.contains("@") | t.contains("^"), F.lit("?")).otherwise(t))
    return F.concat(F.array_join(safe, "@"), F.lit("^"), F.array_join(tags, "\t"))


def unpack_line(line: Column) -> Column:
    """struct(tokens, tags) from a packed line, split on the last '^'."""
    cut = F.length(line) - F.locate("^", F.reverse(line))
    return F.struct(F.split(F.substring(line, 1, cut), "@").alias("tokens"),
                    F.split(F.substring(line, cut + 2, 2 ** 31 - 1), "\t").alias("tags"))


def packed_tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged sentences packed into single lines of tokens and tags."""
    return bio_corpus(spark, data_dir).select("doc_id", "sent_no", pack_line(F.col("tokens"), F.col("tags")).alias("line"))


# ---------------------------------------------------------------- augmentation

def shuffled(text: Column, *key: Column) -> Column:
    """The characters of ``text`` in an order fixed by a seeded hash of the key."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    ranked = F.transform(chars, lambda c, i: F.struct(
        unit_hash(*key, i.cast("string"), seed=11).alias("k"), i.alias("i"), c.alias("c")))
    return F.array_join(F.transform(F.array_sort(ranked), lambda s: s["c"]), "")


def augment(texts: DataFrame, spans: DataFrame, epochs: int = AUGMENT_EPOCHS, rate: float = AUGMENT_RATE,
            shuffle_share: float = SHUFFLE_SHARE) -> tuple[DataFrame, DataFrame]:
    """Per epoch, each mention changes with probability ``rate``: a share is
    character-shuffled, the rest swapped for a same-type mention drawn uniformly
    from the pool.  Returns (epoch texts, epoch spans) with moved offsets."""
    pool = spans.select("entity_type", "span").distinct()
    pool = row_positions(pool.withColumn("_h", unit_hash(F.col("entity_type"), F.col("span"), seed=13)),
                         ["_h", "span"], ["entity_type"], name="_idx").drop("_h")
    sizes = pool.groupBy("entity_type").agg(F.count(F.lit(1)).alias("_n"))
    ep = F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    rows = spans.select("*", ep)
    key = [F.col("doc_id").cast("string"), F.col("epoch").cast("string"), F.col("ann_id")]
    u_change = unit_hash(*key, seed=7)
    u_kind = unit_hash(*key, seed=8)
    u_pick = unit_hash(*key, seed=9)
    rows = (rows.withColumn("_change", u_change < rate).withColumn("_shuffle", u_kind < shuffle_share)
            .join(F.broadcast(sizes), "entity_type")
            .withColumn("_idx", (F.floor(u_pick * F.col("_n")) + 1).cast("long")))
    picked = rows.join(pool.withColumnRenamed("span", "_pool_span"), ["entity_type", "_idx"], "left")
    new = (F.when(~F.col("_change"), F.col("span"))
           .when(F.col("_shuffle"), shuffled(F.col("span"), *key))
           .otherwise(F.col("_pool_span")))
    spans2 = picked.withColumn("new_span", new).withColumn(
        "action", F.when(~F.col("_change"), "kept").when(F.col("_shuffle"), "shuffled").otherwise("swapped"))
    texts2 = texts.select("doc_id", "text", ep)
    new_texts, moved = splice(texts2, spans2, ["doc_id", "epoch"])
    return new_texts, moved


def note_mention_augment(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Ten augmented epochs of the notes with swapped or shuffled mentions; texts
    are written under new document ids and every output span is checked."""
    texts, spans = notes(spark, data_dir)
    base = chain_heads(valid_spans(texts, spans))
    new_texts, moved = augment(texts, base)
    path = out_path or output_dir(spark, "augmented_notes")
    # Ids go on from the largest one of the notes, so no new text takes an old id.
    highest = texts.agg(F.max("doc_id")).first()[0] or 0
    (new_texts.withColumn("new_doc_id", (F.col("doc_id") + 1) * AUGMENT_EPOCHS + F.col("epoch") + highest)
     .write.mode("overwrite").parquet(path))
    written = spark.read.parquet(path)
    out = moved.select("doc_id", "epoch", "ann_id", "entity_type", F.col("new_start").alias("start_pos"),
                       F.col("new_end").alias("end_pos"), F.col("new_span").alias("span"))
    return checked(written.select("doc_id", "epoch", "text"), out, ["doc_id", "epoch"])


# ---------------------------------------------------------------- BIO text

def write_bio_text(sents: DataFrame, path: str) -> None:
    """'token<TAB>tag' lines, a blank line after each sentence."""
    lines = F.array_join(F.zip_with("tokens", "tags", lambda t, g: F.concat(t, F.lit("\t"), g)), "\n")
    sents.select(lines.alias("value")).write.mode("overwrite").option("lineSep", "\n\n").text(path)


def read_bio_text(spark: SparkSession, path: str) -> DataFrame:
    """Sentences from BIO text: blank lines end sentences; a final sentence
    without a trailing blank line is kept."""
    raw = spark.read.option("lineSep", "\n\n").text(path)
    lines = F.filter(F.split(F.col("value"), "\n"), lambda l: l != "")
    pairs = F.transform(lines, lambda l: F.split(l, "\t", 2))
    return (raw.select(pairs.alias("_p")).where(F.size("_p") > 0)
            .select(F.transform("_p", lambda p: F.get(p, 0)).alias("tokens"),
                    F.transform("_p", lambda p: F.get(p, 1)).alias("tags")))


def bio_text_scan(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Tagged sentences written as BIO text and read back: (tokens, tags) per sentence."""
    path = out_path or output_dir(spark, "bio_text")
    write_bio_text(bio_corpus(spark, data_dir), path)
    return read_bio_text(spark, path)
