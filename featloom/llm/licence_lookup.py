"""Licences of documents by a lookup of canonical digests.

Known licences and the texts to scan go through the same normal form: lower
case, no copyright lines, no punctuation, one spelling for words that licences
spell in several ways.  Whole forms are compared by their SHA-256 in a hash
join, so a scan costs the same for ten known licences as for thousands.  A
document is looked up as a whole (a licence file) and by each of its lines (a
notice inside other text).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.licence_texts import LICENCE_TEXTS
from featloom.session import configure

# Words that mean the same in a licence; the first spelling becomes the second.
SPELLINGS = [
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sublicence", "sublicense"),
    ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("https", "http"),
    ("merchantibility", "merchantability"), ("copyright owner", "copyright holder"),
    ("copyright owners", "copyright holders"), ("organisation", "organization"), ("authorised", "authorized"),
    ("v", "version"),
]
# Nearly every licence contains one of these; a text without them is then skipped unread.
STEMS = ["licens", "licenc", "permission"]
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(copyright\b(?=[^\n]*\d{4})|\(c\)|©)[^\n]*$|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$"


def canonical_form(text: Column) -> Column:
    """The words of a licence text in their normal form, joined by single spaces."""
    form = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    form = F.concat(F.lit(" "), F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for given, used in SPELLINGS:
        form = F.replace(form, F.lit(f" {given} "), F.lit(f" {used} "))
    return F.trim(F.regexp_replace(form, " +", " "))


def known_digests(licences: DataFrame) -> DataFrame:
    """(digest, licence_id) of licences (licence_id, text); texts that become
    empty are left out."""
    forms = licences.select("licence_id", canonical_form(F.col("text")).alias("form")).where("form <> ''")
    return forms.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence_id").alias("licence_id"))


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """(doc_id, licence_id, whole_text, matches), one row per document and
    licence found in it.

    whole_text tells whether the whole document is the licence; matches counts
    the lines and the whole text that are.  Null and blank texts match nothing.
    Rows that share a doc_id count as one document.
    """
    configure(docs.sparkSession)
    text = F.col("text").cast("string")
    def may_match(part: Column) -> Column:
        return reduce(or_, [F.contains(F.lower(part), F.lit(stem)) for stem in STEMS]) if skip else F.lit(True)

    # Only if all known licences contain a stem can its absence rule a text out.
    skip = licences.where(~reduce(or_, [F.contains(F.lower("text"), F.lit(stem)) for stem in STEMS])).isEmpty()
    docs = docs.where(may_match(text))
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.split(text, r"\R")).alias("part"),
                        F.lit(False).alias("whole"))
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("part"), F.lit(True).alias("whole"))
    parts = lines.union(whole).where("part <> ''").where(may_match(F.col("part")))
    digests = parts.select("doc_id", "whole", F.sha2(canonical_form(F.col("part")), 256).alias("digest"))
    return digests.join(known_digests(licences), "digest").groupBy("doc_id", "licence_id").agg(
        F.max("whole").alias("whole_text"), F.count("*").alias("matches"))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence_id, text) of the licences this library knows."""
    return spark.createDataFrame(LICENCE_TEXTS, "licence_id string, text string")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that `documents` are, or carry as a notice."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), known_licences(spark))
