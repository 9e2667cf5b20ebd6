"""Toxicity: boosted trees over a few dense features, with isotonic calibration.

The features are the density of insults (a plain list, and terms learned from the
labelled documents of any language), how often they stand near a second person,
and the rates of capitals, punctuation and obfuscation.  Terms are found in one
pass of an Aho-Corasick automaton.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import staged, text_slices, texts
from ledgerlake.llm.near_duplicates import near_duplicates

# Common English insults.
INSULTS = ("idiot", "moron", "stupid", "loser", "pathetic", "worthless", "disgusting", "scum",
           "trash", "clown", "imbecile", "filth", "vermin", "jerk", "dumb", "bastard")
# Second person in English, German, French and Spanish.
SECOND_PERSON = re.compile(r"\b(?:you|your|yours|u|du|dich|dir|dein\w*|ihr|euch|tu|toi|te|ton|ta|vous|"
                           r"votre|tú|ti|tus|eres|usted)\b")
NEAR = 40
# Signs and digits that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
                            "@": "a", "$": "s", "!": "i", "*": None, "_": None})

TRAINING_ROWS = 12_000
LEARNED_TERMS = 1_000
LEARNED_SUPPORT = 4
LEARNED_LOG_ODDS = 2.5
STEMS = (4, 5, 6)

FOLDS, HELD_OUT, CALIBRATION = 5, 0, 4
# A text is called toxic from this score on.
LIMIT = 0.5

_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[ord("A"):ord("Z") + 1] = 1
_BYTE_CLASS[[ord(c) for c in ".,;:-'\"()"]] = 2
_BYTE_CLASS[[ord(c) for c in "!?"]] = 3
_BYTE_CLASS[[ord(c) for c in "@#$%&*_|~^+="]] = 4
_BYTE_CLASS[ord("0"):ord("9") + 1] = 5


def fold(doc_id: Column) -> Column:
    """A document's fold from the CRC-32 of its id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def _automaton(terms: dict[str, bool]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, whole in terms.items():
        found.add_word(term, (len(term), whole))
    found.make_automaton()
    return found


def _hits(found: ahocorasick.Automaton, text: str) -> list[tuple[int, int]]:
    """Places of words that are a whole term or start with a stem."""
    return [(last + 1 - size, last + 1) for last, (size, whole) in found.iter(text)
            if not text[last - size:last + 1 - size].isalnum()
            and not (whole and text[last + 1:last + 2].isalnum())]


def _features(insults: ahocorasick.Automaton, learned: ahocorasick.Automaton | None, text: str) -> list[float]:
    low = text.lower()
    plain = _hits(insults, low)
    other = _hits(learned, low) if learned else []
    places = {start for start, _ in [*plain, *other]}
    near = sum(bool(SECOND_PERSON.search(low, max(0, s - NEAR), s + NEAR)) for s in places)
    hidden = max(0, len(_hits(insults, low.translate(LOOKALIKES))) - len(plain))
    kinds = np.bincount(_BYTE_CLASS[np.frombuffer(text.encode(), np.uint8)], minlength=6)
    size = max(1, len(text))
    words = size / 6
    return [math.log1p(len(plain)), len(plain) / words, math.log1p(len(places)), len(places) / words,
            near / words, math.log1p(hidden), *(float(n) / size for n in kinds[1:])]


def _featured(terms: list[tuple[str, bool]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insults = _automaton(dict.fromkeys(INSULTS, True))
        learned = _automaton(dict(terms)) if terms else None
        for part in text_slices(batches):
            rows = [_features(insults, learned, t) for t in part.column("text").to_pylist()]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "dense", pa.array(rows, pa.list_(pa.float64())))
    return run


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and word stems of each text, with its label and group."""
    for part in text_slices(batches):
        for text, toxic, group in zip(*(part.column(c).to_pylist() for c in ("text", "label", "group"))):
            words = set(re.findall(r"[^\W\d_]{4,}", text.lower()))
            stems = {w[:n] for w in words for n in STEMS if len(w) > n}
            terms = [*words, *stems]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array([True] * len(words) + [False] * len(stems), pa.bool_()),
                 pa.array([toxic] * len(terms), pa.float64()), pa.array([group] * len(terms), pa.int64())],
                ["term", "whole", "label", "group"])


def learned_terms(labelled: DataFrame) -> list[tuple[str, bool]]:
    """Words and stems that toxic documents use far more often than others, at most ``LEARNED_TERMS``.

    A term counts once in each group of near copies with one label, so that copies don't make each of
    their words a term.  Every text is read: what only one of the copies says counts too.
    """
    alike = near_duplicates(labelled).filter("n_shingles > 0").select("doc_id", "component_id").distinct()
    grouped = staged(labelled.select("doc_id", "label").distinct().join(alike, "doc_id")
                     .withColumnRenamed("component_id", "group"), "toxicity-groups")
    groups = grouped.groupBy("group", "label").agg(F.count("*").alias("texts"))
    sizes = groups.groupBy().agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    # Texts without a near copy need no group: their terms are summed where they are found.
    copies = grouped.join(F.broadcast(groups.filter("texts > 1").drop("texts")), ["group", "label"])
    found = (labelled.join(F.broadcast(copies), ["doc_id", "label"], "left").select("text", "label", "group")
             .mapInArrow(_terms, "term string, whole boolean, label double, group long")
             .groupBy("term", "whole", "label", "group").agg(F.count("*").alias("texts")))
    n = F.when(F.col("group").isNull(), F.col("texts")).otherwise(1)
    counts = found.groupBy("term", "whole").agg(F.sum(F.col("label") * n).alias("toxic"), F.sum(n).alias("all"))
    odds = (F.log((F.col("toxic") + 0.5) / ((sizes["toxic"] or 0) + 1))
            - F.log((F.col("all") - F.col("toxic") + 0.5) / ((sizes["clean"] or 0) + 1)))
    top = (counts.filter(F.col("toxic") >= LEARNED_SUPPORT).withColumn("odds", odds)
           .filter(F.col("odds") >= LEARNED_LOG_ODDS)
           .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term", "whole").limit(LEARNED_TERMS))
    return [(r["term"], r["whole"]) for r in top.collect()]


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``TRAINING_ROWS`` labelled documents outside the held-out fold, picked by a hash of the id."""
    picked = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("label"))
              .filter(F.col("label").isin(0.0, 1.0) & (fold(F.col("doc_id")) != HELD_OUT))
              .orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_ROWS))
    return texts(docs).join(F.broadcast(picked), "doc_id")


def _scored(rows: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` (``row``, ``text``) as ``row`` and ``score``, by a model learned from ``docs`` and ``labels``."""
    sample = staged(training_sample(docs, labels).repartition(12), "toxicity-sample")
    terms = learned_terms(sample)
    schema = "doc_id long, label double, dense array<double>"
    known = staged(sample.select("doc_id", "label", "text").mapInArrow(_featured(terms), schema)
                   .coalesce(4), "toxicity-features").withColumn("features", array_to_vector("dense"))
    fitted = known.filter(fold(F.col("doc_id")) != CALIBRATION)
    share = {r["label"]: r["count"] for r in fitted.groupBy("label").count().collect()}

    kind = rows.schema["row"].dataType.simpleString()
    dense = rows.select("row", "text").mapInArrow(_featured(terms), f"row {kind}, dense array<double>")
    if len(share) < 2:
        return dense.select("row", F.lit(float(max(share, default=0.0))).alias("score"))
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=7,
                          subsamplingRate=0.8).fit(fitted)
    chance = vector_to_array("probability")[1]
    rest = trees.transform(known).filter(fold(F.col("doc_id")) == CALIBRATION).select("label", chance.alias("raw"))
    scored = trees.transform(dense.withColumn("features", array_to_vector("dense"))).select("row", chance.alias("raw"))
    if rest.select("label").distinct().count() < 2:
        return scored.select("row", F.col("raw").alias("score"))
    curve = IsotonicRegression(labelCol="label", featuresCol="raw", predictionCol="even").fit(rest)
    # A hundredth of the raw chance keeps the order of texts that the curve maps to one value.
    return curve.transform(scored).select("row", (0.99 * F.col("even") + 0.01 * F.col("raw")).alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Trees are fitted on three of five folds and calibrated on the fourth; the fold
    whose number is 0 is never learned from.  Scores come from the text alone, a
    missing one is empty.  Where the labels lack one of the two classes, the score
    is that of the class they have (0.0 without any label).
    """
    rows = texts(docs).select(F.struct("doc_id").alias("row"), "text")
    doc_id = F.col("row.doc_id")
    return _scored(rows, docs, labels).select(
        doc_id.alias("doc_id"), (fold(doc_id) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= LIMIT).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text is not scored as toxic."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    return _scored(rows, docs, labels).filter(F.col("score") < LIMIT).select("row.*")
