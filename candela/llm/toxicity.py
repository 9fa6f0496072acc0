"""Toxicity scores from a weighted lexicon.

Texts are folded (look-alike letters, digits written for letters), matched
against the lexicon with an Aho-Corasick automaton, and the summed weights are
normalised by length. Exception phrases cancel the lexicon terms inside them.
Weights, exceptions and the final calibration are learned from labelled rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.tables import read_table

#: Letters of other alphabets that look like Latin ones.
HOMOGLYPHS = str.maketrans(
    "асеорхуіјѕкмтвн"
    "αορεικντυı",
    "aceopxyijskmtbh" "aopeikvtui",
)
#: Digits and signs written for letters, folded only next to a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Insults that carry a weight even where no label teaches one.
SEED_TERMS = ("idiot", "moron", "imbecile", "scum", "scumbag", "loser", "stupid", "pathetic", "worthless", "disgusting")
SEED_WEIGHT = 3.0
#: Phrases in which a lexicon term is harmless.
SEED_EXCEPTIONS = ("trash can", "class clown", "clown fish", "stupid me", "sore loser", "idiot proof")
STEM_LENGTHS = (4, 5, 6)
REST_OF_WORD = re.compile(r"[^\W_]*")
NEXT_WORD = re.compile(r"\s*(\S*)")


@dataclass(frozen=True)
class ToxicityModel:
    """``terms`` maps a word, or a stem ending in ``*``, to its weight; ``exceptions`` are two-word phrases."""

    terms: dict[str, float] = field(default_factory=lambda: dict.fromkeys(SEED_TERMS, SEED_WEIGHT))
    exceptions: frozenset[str] = frozenset(SEED_EXCEPTIONS)
    calibration: tuple[float, float, float] = (-3.0, 1.0, 1.0)


def fold(text: str) -> str:
    """Lower-case a text and undo look-alike letters and digit substitutions; the length stays the same."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    if not low.isascii():
        low = low.translate(HOMOGLYPHS)
    places = {i for sign in SUBSTITUTES for i in _places(low, sign)}
    if not places:
        return low
    chars = list(low)
    for i in places:
        if (i and low[i - 1].isalpha()) or (i + 1 < len(low) and low[i + 1].isalpha()):
            chars[i] = SUBSTITUTES[low[i]]
    return "".join(chars)


def _places(text: str, sign: str) -> Iterator[int]:
    at = text.find(sign)
    while at >= 0:
        yield at
        at = text.find(sign, at + 1)


def _word_before(text: str, at: int) -> str:
    """The last word that ends before ``at``."""
    while at and text[at - 1].isspace():
        at -= 1
    start = at
    while start and not text[start - 1].isspace():
        start -= 1
    return text[start:at]


class Matcher:
    """The lexicon as an automaton; built once per task."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for term, weight in model.terms.items():
            stem = term.removesuffix("*")
            self.automaton.add_word(stem, (stem, stem != term, weight))
        if model.terms:
            self.automaton.make_automaton()

    def hits(self, folded: str) -> Iterator[tuple[float, set[str]]]:
        """Weight and the two-word phrases around it, for each match that starts (and, unless a stem, ends) a word.

        A word takes the weight of one stem at most. The phrases of a stem hold
        the whole word, and also the stem alone.
        """
        if not self.model.terms:
            return
        last = -1
        for end, (term, is_stem, weight) in self.automaton.iter(folded):
            start = end + 1 - len(term)
            if start == last or (start and folded[start - 1].isalnum()):
                continue
            if not is_stem and end + 1 < len(folded) and folded[end + 1].isalnum():
                continue
            last = start
            stop = REST_OF_WORD.match(folded, end + 1).end()
            after = NEXT_WORD.match(folded, stop)[1].strip(".,!?")
            before = _word_before(folded, start)
            yield weight, {p for word in {term, folded[start:stop]} for p in (f"{before} {word}", f"{word} {after}")}

    def features(self, text: str | None) -> tuple[float, float, int]:
        """Summed weight (log), weight per hundred words (log) and the number of hits."""
        total, n = 0.0, 0
        for weight, phrases in self.hits(fold(text or "")):
            if phrases & self.model.exceptions:
                continue
            total += weight
            n += 1
        words = (text or "").count(" ") + 1
        return math.log1p(total), math.log1p(100 * total / words), n

    def score(self, text: str | None) -> tuple[float, int]:
        total, density, n = self.features(text)
        bias, a, b = self.model.calibration
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + a * total + b * density)))), n


def _document_terms(text: str | None) -> set[str]:
    """Distinct words and word stems of a folded text."""
    words = {w.strip(".,;:!?\"'()") for w in set(fold(text or "").split())}
    words.discard("")
    return words | {f"{w[:n]}*" for w in words for n in STEM_LENGTHS if len(w) > n}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            (toxic if label else clean).update(_document_terms(text))
    terms = list(toxic | clean)
    if terms:  # a frame without rows has no text column that Arrow accepts
        yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]})


def _fit_lexicon(labelled: DataFrame, min_weight: float) -> dict[str, float]:
    """Terms that mark toxic documents, by the smoothed log-odds of their document counts."""
    totals = labelled.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    n_toxic, n_clean = totals[0] + 1.0, totals[1] + 1.0
    counts = labelled.mapInPandas(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    weight = F.log((F.col("toxic") + 0.5) / n_toxic) - F.log((F.col("clean") + 0.5) / n_clean)
    # The last condition asks for a rate far above chance: about five standard deviations.
    found = counts.withColumn("weight", weight).where(F.col("weight") >= min_weight).where(
        (F.col("toxic") >= 3)
        & (F.col("toxic") - (F.col("toxic") + F.col("clean")) * (n_toxic / (n_toxic + n_clean))
           >= 5 * F.sqrt((F.col("toxic") + F.col("clean")) * (n_toxic / (n_toxic + n_clean))))
    )
    rows = {r.term: (r.toxic, r.weight) for r in found.collect()}
    words = [t for t in rows if not t.endswith("*")]
    kept: dict[str, float] = {}
    for term in sorted(rows, key=lambda t: (not t.endswith("*"), len(t), t)):
        toxic, weight = rows[term]
        stem = term.removesuffix("*")
        if any(k.endswith("*") and stem.startswith(k[:-1]) and w >= weight - 1.5 for k, w in kept.items()):
            continue
        if term != stem and max((rows[w][0] for w in words if w.startswith(stem)), default=0) >= 0.8 * toxic:
            continue  # one word accounts for the stem
        kept[term] = float(weight)
    return kept


def _fit_exceptions(labelled: DataFrame, terms: dict[str, float]) -> frozenset[str]:
    """Two-word phrases around a lexicon term that mostly stand in clean documents."""
    base = ToxicityModel(terms, frozenset())

    def count_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher, seen = Matcher(base), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found = {p for _, phrases in matcher.hits(fold(text or "")) for p in phrases}
                seen.update((p, int(label)) for p in found)
        yield pd.DataFrame([(p, y, n) for (p, y), n in seen.items()], columns=["phrase", "label", "n"])

    counts = labelled.mapInPandas(count_phrases, "phrase string, label int, n long").groupBy("phrase").agg(
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"), F.sum("n").alias("n")
    )
    return frozenset(r.phrase for r in counts.where("clean >= 5 and clean >= 0.9 * n").collect())


def _fit_calibration(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[float, float, float]:
    """Logistic regression of the label on the two length-aware features, by Newton steps."""
    x = np.column_stack([np.ones(len(labels)), features])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        penalty = np.array([1e-6, ridge, ridge])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(hessian, x.T @ (p - labels) + penalty * w)
    return float(w[0]), float(w[1]), float(w[2])


def train_toxicity(labelled: DataFrame, max_rows: int = 20_000, min_weight: float = 2.5) -> ToxicityModel:
    """Fit a model on ``labelled`` (``id, text, label``; null labels are left out).

    At most about ``max_rows`` rows are used, chosen by a hash of the id, so
    that training costs the same for any corpus. Without both labels present
    the seed lexicon is returned.
    """
    labelled = labelled.where("label in (0, 1)")
    n = labelled.count()
    share = min(1.0, max_rows / max(n, 1))
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = labelled.select("text", F.col("label").cast("int").alias("label")).persist()
    try:
        if labelled.select("label").distinct().count() < 2:
            return ToxicityModel()
        terms = dict.fromkeys(SEED_TERMS, SEED_WEIGHT) | _fit_lexicon(labelled, min_weight)
        model = ToxicityModel(terms, frozenset(SEED_EXCEPTIONS) | _fit_exceptions(labelled, terms))

        def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            matcher = Matcher(model)
            for batch in batches:
                rows = [matcher.features(t)[:2] for t in batch["text"]]
                yield pd.DataFrame(rows, columns=["total", "density"]).assign(label=batch["label"].to_numpy())

        seen = labelled.mapInPandas(features, "total double, density double, label int").toPandas()
        fitted = _fit_calibration(seen[["total", "density"]].to_numpy(), seen["label"].to_numpy(dtype=float))
        return ToxicityModel(terms, model.exceptions, fitted)
    finally:
        labelled.unpersist()


def toxicity_column(model: ToxicityModel, text: Column) -> Column:
    """Struct ``(score, hits)`` of a text column."""

    @F.pandas_udf("score double, hits int")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(model)
        for texts in batches:
            yield pd.DataFrame([matcher.score(t) for t in texts], columns=["score", "hits"])

    return toxicity(text)


def held_out_column(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """A model fitted on the documents that have a label and are not held out."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    return train_toxicity(labelled.where(~held_out_column(F.col("doc_id"))).withColumnRenamed("doc_id", "id"), max_rows)


def score_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted, hits`` for every row of ``docs``.

    The model learns from labelled documents that are not held out. A null or
    empty text has no hits and gets the score of a clean text. Repeated rows
    are scored alike; a label row without document, or with a null label, is
    not used. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    model = train_on_labels(docs, labels, max_rows)
    found = docs.select("doc_id", toxicity_column(model, F.col("text")).alias("t"))
    return found.select(
        "doc_id",
        held_out_column(F.col("doc_id")).alias("held_out"),
        F.col("t.score").alias("score"),
        (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        F.col("t.hits").alias("hits"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the table of labels."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
