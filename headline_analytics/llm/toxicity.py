"""Toxicity by a weighted lexicon, matched in folded text and normalised by length.

Texts are folded first: lower case, look-alike letters of other alphabets, digits and signs
that stand for letters. An Aho-Corasick automaton then finds all terms in one pass. Terms
stand at the start of a word and may be word stems. The lexicon starts from a short list and
learns further terms from labelled texts, so it covers whatever languages these have.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Insults with their weight before anything is learned.
SEED_TERMS = {"idiot": 4.0, "moron": 4.0, "stupid": 3.0, "scum": 4.0, "loser": 3.0, "worthless": 3.0,
              "pathetic": 3.0, "disgusting": 3.0, "trash": 2.0, "clown": 2.0}
# Harmless phrases in which a term does not count.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "circus clown")
# Cyrillic and Greek letters that look like Latin ones, then digits and signs written for letters.
FOLDS = str.maketrans("авекмнорстухіјѕαβεικνορτυχ" "013457@$", "abekmhopctyxijsabeiknoptux" "oieastas")
INVISIBLE = dict.fromkeys(map(ord, "­​‌‍⁠﻿"))
WORD = re.compile(r"[^\W_]+")
STEM_LENGTHS = range(3, 9)


def fold(text: str) -> str:
    """Words of a text in folded form, each after one space; one more space ends the text."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(INVISIBLE)
    return f" {' '.join(WORD.findall(text.translate(FOLDS)))} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted terms, exception phrases, and the logistic curve from density to score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 4.0

    def automaton(self) -> ahocorasick.Automaton:
        built = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            built.add_word(" " + term, (len(term), weight))
        for phrase in self.exceptions:
            built.add_word(f" {fold(phrase).strip()} ", (len(phrase), None))
        built.make_automaton()
        return built


def density(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Weight of the terms in a text, damped by its length; 0 without any.

    Of terms that share a start the heaviest counts. Terms inside an exception phrase do not.
    """
    if not text:
        return 0.0
    folded = fold(text)
    found: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            excused.append((end - length - 1, end))
        else:
            start = end - length
            found[start] = max(weight, found.get(start, 0.0))
    total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in excused))
    return math.log1p(total) / math.log(10 + folded.count(" ")) * 3 if total else 0.0


def learn_model(labelled: DataFrame, seeds: dict[str, float] | None = None, doubt: float = 0.01) -> ToxicityModel:
    """Learn terms and the score curve from `labelled` (text, toxic 0 or 1), a bounded sample.

    A word start becomes a term if toxic texts hold it so much more often than others that
    chance would give not even `doubt` such terms in all, and if at least four in five texts
    with it are toxic. Without labelled rows the seed terms and a default curve remain.
    """
    seeds = SEED_TERMS if seeds is None else seeds
    rows = labelled.where("toxic IN (0, 1)").select("text", F.col("toxic").cast("int"))

    def stems(text: str | None) -> set[str]:
        words = set(fold(text or "").split())
        return {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}

    def count(toxic: int, wanted: frozenset[str] | None):
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for batch in batches:
                for text in batch["text"]:
                    own = stems(text.as_py())
                    counts.update(own if wanted is None else own & wanted)
            yield pa.RecordBatch.from_pydict({"stem": pa.array(counts.keys(), pa.string()),
                                              "n": pa.array(counts.values(), pa.int64())})
        return (rows.where(F.col("toxic") == toxic).select("text").mapInArrow(counted, "stem string, n long")
                .groupBy("stem").agg(F.sum("n").alias("n")))

    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(dict(seeds))
    base = n_toxic / (n_toxic + n_clean)
    least = max(3, n_toxic // 50)  # rarer stems come from copies of a few texts
    toxic = {r.stem: r.n for r in count(1, None).where(F.col("n") >= least).collect()}  # bounded like the sample
    clean = {r.stem: r.n for r in count(0, frozenset(toxic)).collect()}

    def evidence(stem: str) -> float:
        """How unlikely the share of toxic texts is by chance, as a log (Chernoff's bound)."""
        t, c = toxic[stem], clean.get(stem, 0)
        share = t / (t + c)
        if share < max(0.8, base):
            return 0.0
        return t * math.log(share / base) + (c * math.log((1 - share) / (1 - base)) if c else 0.0)

    def longest(stem: str) -> str:
        """The stem with all further letters that nearly all its toxic texts share."""
        for other in sorted(toxic, key=len):
            if len(other) == len(stem) + 1 and other.startswith(stem) and toxic[other] >= 0.95 * toxic[stem]:
                stem = other
        return stem

    needed = math.log(max(len(toxic), 1) / doubt)
    terms = dict(seeds)
    for stem in sorted(toxic, key=lambda s: (len(s), s)):
        if evidence(stem) > needed and not any(stem.startswith(t) or t.startswith(stem) for t in terms):
            term = longest(stem)
            terms[term] = math.log((toxic[term] + 0.5) / (n_toxic + 1)) - math.log((clean.get(term, 0) + 0.5) / (n_clean + 1))
    return _fitted_curve(ToxicityModel(terms), rows)


def _fitted_curve(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """Logistic regression of the label on the density, by Newton steps with a slight ridge."""
    points = densities(rows, model).select("density", "toxic").collect()  # two numbers per sampled row
    x, y = np.array([p.density for p in points]), np.array([p.toxic for p in points], float)
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    ridge = np.diag([0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, design.T @ (y - p) - ridge @ beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return ToxicityModel(model.terms, model.exceptions, float(beta[0]), float(max(beta[1], 0.0)))


def densities(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `density`, the damped weight of the model's terms in `text`."""
    @F.pandas_udf("double")
    def measured(texts: pd.Series) -> pd.Series:
        automaton = _automaton(model)
        return texts.map(lambda t: density(automaton, t)).astype("float64")

    return docs.withColumn("density", measured(F.coalesce("text", F.lit(""))))


_automata: dict[int, ahocorasick.Automaton] = {}


def _automaton(model: ToxicityModel) -> ahocorasick.Automaton:
    """The model's automaton, built once per Python worker."""
    key = hash((tuple(model.terms.items()), model.exceptions))
    if key not in _automata:
        _automata.clear()
        _automata[key] = model.automaton()
    return _automata[key]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, from 0 to 1: how likely `text` is labelled toxic. All columns are kept.

    NULL and empty texts get the score of a text without terms. An earlier `toxicity` column is
    replaced.
    """
    score = 1 / (1 + F.exp(-(F.lit(model.intercept) + model.slope * F.col("density"))))
    rows = docs.drop("toxicity").select(F.struct("*").alias("row"), "text")
    return densities(rows, model).select("row.*", score.alias("toxicity"))


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Texts with their `toxic` label, for at most `max_rows` labels picked by a hash of doc_id."""
    picked = (labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
