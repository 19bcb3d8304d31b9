"""Toxicity by weak supervision.

Many simple voters look at a document: lexicons of words and word stems that labelled documents
suggest, a general lexicon of insults, and writing patterns.  A generative label model estimates by
expectation maximisation how often each voter fires on toxic and on clean documents; voters that err
together count less.  Its posterior labels train a linear classifier over single words, stems and
patterns, and that classifier scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import fit_logistic, labelled_sample, sigmoid

TRAINING_DOCUMENTS = 20_000
MOST_TERMS = 400
LEXICON_VOTERS = 16
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A general lexicon of insults.
INSULTS = frozenset(
    "bastard clown coward creep disgusting dumb failure filth fool garbage idiot imbecile jerk liar loser moron "
    "pathetic pig rat rubbish scum stupid trash ugly vermin worthless".split()
)
WORD = re.compile(r"[^\W\d_]+")
PATTERNS = (
    re.compile(r"!{2,}"),
    re.compile(r"\b[A-Z]{3,} [A-Z]{3,}\b"),
    re.compile(r"[@#$%&*]{3,}"),
    re.compile(r"\byou(?:'re| are)\b", re.IGNORECASE),
)


def document_terms(text: str) -> set[str]:
    """The words of a text and, marked by a star, their stems of several lengths."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STEM_LENGTHS))


class TermFinder:
    """Finds which of the given terms, general insults and patterns a text holds."""

    def __init__(self, terms: list[str]):
        self.terms = {term: i for i, term in enumerate(terms)}
        self.words = frozenset(t for t in terms if t[-1] != "*")
        self.stems = {n: frozenset(t[:-1] for t in terms if t[-1] == "*" and len(t) == n + 1) for n in STEM_LENGTHS}
        self.width = len(terms) + 1 + len(PATTERNS)

    def find(self, text: str) -> list[int]:
        words = set(WORD.findall(text.lower()))
        found = [self.terms[w] for w in words & self.words]
        for n, stems in self.stems.items():
            if stems:
                found += [self.terms[s + "*"] for s in {w[:n] for w in words} & stems]
        if not words.isdisjoint(INSULTS):
            found.append(len(self.terms))
        return found + [len(self.terms) + 1 + i for i, p in enumerate(PATTERNS) if p.search(text)]


def suggest_terms(sample: DataFrame, most: int = MOST_TERMS) -> list[str]:
    """Terms that mark toxic documents of ``sample(text, label)`` beyond what chance explains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                counts[bool(label.as_py())].update(document_terms(text.as_py()))
        terms = list(counts[1])
        columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])
        rest = [t for t in counts[0] if t not in counts[1]]
        columns = [pa.array(rest, pa.string()), pa.array([counts[0][t] for t in rest], pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([0] * len(rest), pa.int64())], ["term", "clean", "toxic"])

    share = sample.agg(F.avg(F.col("label").cast("double"))).first()[0]
    if not share or share == 1:
        return []
    counted = sample.select("text", "label").mapInArrow(run, "term string, clean long, toxic long")
    counted = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Log-likelihood gain of the term's own toxic share over the common one.
    all_rows, own = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    gain = F.col("toxic") * F.log(own / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - own) / (1 - share))
    ).otherwise(0.0)
    marked = counted.filter((F.col("toxic") >= 3) & (own > F.lit(max(0.5, share)))).withColumn("gain", gain)
    marked = marked.filter(F.col("gain") > F.lit(9.0)).orderBy(F.desc("gain"), all_rows, "term").limit(most)
    return [row.term for row in marked.select("term").collect()]


def label_model(votes: np.ndarray, gold: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the label 1 from binary ``votes`` (documents x voters).

    The human labels are one more voter, trusted but not beyond doubt.
    """
    every = np.column_stack([votes, gold]).astype(float)
    posterior = np.where(gold > 0, 0.95, 0.05)
    for _ in range(rounds):
        prior = posterior.mean().clip(0.001, 0.999)
        rates = []
        for weight in (posterior, 1 - posterior):
            rates.append(((weight @ every + 0.5) / (weight.sum() + 1)).clip(0.001, 0.999))
        # Voters whose errors go together share their evidence.
        errors = every - posterior[:, None] * rates[0] - (1 - posterior)[:, None] * rates[1]
        spread = errors.std(axis=0) + 1e-9
        together = np.abs((errors / spread).T @ (errors / spread) / len(errors))
        np.fill_diagonal(together, 0)
        shared = 1 / (1 + together.sum(axis=1))
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        new = sigmoid(np.log(prior / (1 - prior)) + every @ (fires * shared) + (1 - every) @ (silent * shared))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior


class ToxicityModel:
    def __init__(self, terms: list[str], weights: np.ndarray):
        self.finder, self.weights = TermFinder(terms), weights

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(np.array([self.weights[self.finder.find(t or "")].sum() for t in texts]) + self.weights[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    held_out: int = 0,
    training_documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """The classifier, from about ``training_documents`` documents with a toxicity label."""
    sample = labelled_sample(docs, labels, "toxic", folds, held_out, training_documents)
    terms = suggest_terms(sample)
    finder = TermFinder(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([finder.find(t.as_py()) for t in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found, batch.column(2)], ["doc_id", "found", "label"])

    plain = sample.select("doc_id", "text", F.col("label").cast("long"))
    rows = sorted(plain.mapInArrow(run, "doc_id long, found array<int>, label long").collect(), key=lambda r: r.doc_id)
    features = np.zeros((len(rows), finder.width), np.float32)
    for i, row in enumerate(rows):
        features[i, row.found] = 1
    gold = np.array([row.label > 0 for row in rows], float)
    if not len(rows) or gold.min() == gold.max():
        # One kind of label teaches nothing; the general lexicon decides alone.
        weights = np.zeros(finder.width + 1)
        weights[len(terms)], weights[-1] = 4.0, -2.0
        return ToxicityModel(terms, weights)
    voters = min(LEXICON_VOTERS, len(terms))
    lexicons = [features[:, v : len(terms) : voters].max(axis=1) for v in range(voters)]
    posterior = label_model(np.column_stack([*lexicons, features[:, len(terms) :]]), gold)
    return ToxicityModel(terms, fit_logistic(features, posterior, ridge=0.5))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, score, predicted)``, one row per row of ``docs``; a high score means toxic.

    A null text counts as empty and gets the score of a text without any term.  Repeated rows give
    repeated results; other columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    plain = docs.select(F.col(id_column).cast("long"), text_column)
    return plain.mapInArrow(run, "doc_id long, score double, predicted int")
