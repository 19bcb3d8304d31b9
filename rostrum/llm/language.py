"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row bind into one vector: the
first letter's vector rotated twice, the second's rotated once and the third's as it is, multiplied
element by element.  A text is the sum of its letter triples' vectors, a language the sum of its
texts' directions, and a text belongs to the language whose vector has the largest cosine with it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import bounded_sample, small_batches

DIMENSIONS = 1024
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
SYMBOLS = 128
GROUP_CHARACTERS = 1 << 18
GROUP_TEXTS = 512
# Letter triples whose vectors are held at the same time.
SLICE_TRIPLES = 2048


@functools.lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """Symbol of each code point: 0 for what is no letter; upper and lower case share one."""
    symbols = np.zeros(0x110000, np.int32)
    for code in range(0x33480):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            symbols[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return symbols


@functools.lru_cache(maxsize=1)
def letter_vectors(dimensions: int) -> list[np.ndarray]:
    """Vectors of the symbols as first, second and third letter."""
    plain = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
    return [np.roll(plain, shift, axis=1) for shift in (2, 1, 0)]


def text_vectors(texts: list[str], dimensions: int) -> np.ndarray:
    """One unit vector per text; zero for a text without letters."""
    out = np.zeros((len(texts), dimensions), np.float32)
    for owners, parts in _groups(texts):
        codes = np.frombuffer("\n\n".join(["", *parts, ""]).encode("utf-32-le"), np.uint32)
        symbols = letter_symbols()[codes]
        row = np.repeat(np.arange(len(parts)), [len(p) + 2 for p in parts])
        row = np.concatenate([[0], row, [len(parts) - 1]])[: len(codes) - 2]
        triple = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        letters = symbols[1:-1] > 0
        keys, counts = np.unique((row[letters] << 21 | triple[letters]).astype(np.int32), return_counts=True)
        triples, column = np.unique(keys & ((1 << 21) - 1), return_inverse=True)
        first, second, third = letter_vectors(dimensions)
        by_triple = np.argsort(column, kind="stable")
        edges = np.searchsorted(column[by_triple], np.arange(0, len(triples) + SLICE_TRIPLES, SLICE_TRIPLES))
        for at, (a, b) in zip(range(0, len(triples), SLICE_TRIPLES), zip(edges, edges[1:])):
            some, mine = triples[at : at + SLICE_TRIPLES], by_triple[a:b]
            table = np.zeros((len(parts), len(some)), np.float32)
            table[keys[mine] >> 21, column[mine] - at] = counts[mine]
            bound = first[some >> 14] * second[(some >> 7) & 127] * third[some & 127]
            np.add.at(out, owners, table @ bound.astype(np.float32))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _groups(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of bounded size; a long text is cut into parts that overlap by two characters."""
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text), 1), GROUP_CHARACTERS):
            owners.append(i)
            parts.append(text[at : at + GROUP_CHARACTERS])
            held += len(parts[-1])
            if held >= GROUP_CHARACTERS or len(parts) >= GROUP_TEXTS:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts


class Profiles:
    """Unit vectors of the languages, in order of their names."""

    def __init__(self, names: list[str], vectors: np.ndarray):
        self.names = names
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        return self.name(text_vectors([t or "" for t in texts], self.vectors.shape[1]))

    def name(self, found: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The nearest language of each text vector, and its cosine."""
        if not self.names:
            return [UNKNOWN] * len(found), np.zeros(len(found))
        cosines = found @ self.vectors.T.astype(np.float32)
        best = cosines.argmax(axis=1)
        known = found.any(axis=1)
        scores = np.where(known, cosines[np.arange(len(found)), best].clip(0, 1), 0)
        return [self.names[b] if k else UNKNOWN for b, k in zip(best, known)], scores.astype(np.float64)


def learn_profiles(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    id_column: str = "doc_id",
    training_documents: int = TRAINING_DOCUMENTS,
    dimensions: int = DIMENSIONS,
) -> Profiles:
    """Language profiles from about ``training_documents`` of the documents that name a language."""
    usable = docs.filter(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    sample = bounded_sample(usable, id_column, training_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for some in small_batches(batches, GROUP_TEXTS):
            names, vectors = some.column(0).to_pylist(), text_vectors(some.column(1).to_pylist(), dimensions)
            for name in set(names):
                mine = vectors[[n == name for n in names]].sum(axis=0, dtype=np.float64)
                sums[name] = sums.get(name, 0) + mine
        if sums:
            values = pa.array(list(sums.values()), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), values], ["lang", "vector"])

    sums = sample.select(lang_column, text_column).mapInArrow(run, "lang string, vector array<double>")
    total = sums.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    # One vector per language of the bounded sample.
    rows = total.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("v"))
    found = sorted((lang, values) for lang, values in rows.select("lang", "v.value").collect())
    vectors = np.array([v for _, v in found]) if found else np.zeros((0, dimensions))
    return Profiles([lang for lang, _ in found], vectors)


def identify(docs: DataFrame, profiles: Profiles, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)``, one row per row of ``docs``; ``score`` is the cosine, 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text when no language
    was learned.  Ties go to the first language by name.  Repeated rows give repeated results; other
    columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = profiles.predict(batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    plain = docs.select(F.col(id_column).cast("long"), text_column)
    return plain.mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: Profiles, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``docs`` with the identified language as ``lang_column``, without the texts that have no letters.

    All columns are kept, in their order.  Where no language was learned, the stated one stays.  Null
    texts have no letters; repeated rows are treated alike; an empty table gives no rows.
    """
    at, lang_at = docs.columns.index(text_column), docs.columns.index(lang_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in small_batches(batches, GROUP_TEXTS):
            vectors = text_vectors([t or "" for t in some.column(at).to_pylist()], profiles.vectors.shape[1])
            if profiles.names:
                names = pa.array(profiles.name(vectors)[0], some.column(lang_at).type)
                some = some.set_column(lang_at, some.schema.field(lang_at), names)
            yield some.filter(pa.array(vectors.any(axis=1)))

    return docs.mapInArrow(run, docs.schema)
