"""Text quality by compression with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled text.  Each block of a document is compressed
with both: text compresses better with the dictionary of its own kind.  The difference of the two
compressed sizes, divided by the document's length, is calibrated to a probability on documents
that the dictionaries have not seen.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import fit_logistic, labelled_sample, sigmoid

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 112_640
TRAINING_DOCUMENTS = 20_000
LEVEL = 3


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(**options)
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, **options)


def size_difference(text: bytes, good: bytes, bad: bytes) -> float:
    """How many bytes the good dictionary saves over the bad one, for each byte of the text."""
    compressors, saved = (_compressor(bad), _compressor(good)), 0
    for at in range(0, len(text), BLOCK_BYTES):
        block = text[at : at + BLOCK_BYTES]
        with_bad, with_good = (len(c.compress(block)) for c in compressors)
        saved += with_bad - with_good
    return saved / len(text) if text else 0.0


class QualityModel:
    def __init__(self, good: bytes, bad: bytes, slope: float, intercept: float):
        self.good, self.bad, self.slope, self.intercept = good, bad, slope, intercept

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        differences = np.array([size_difference(t or b"", self.good, self.bad) for t in texts])
        return sigmoid(self.slope * differences + self.intercept)


def build_dictionary(blocks: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary; with too little text for training, the text itself serves as one."""
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[-size:]


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 3,
    held_out: int = 1,
    training_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Dictionaries and calibration from about ``training_documents`` documents with a quality label.

    Half of them lend one block each to the dictionaries, the others calibrate.
    """
    sample = labelled_sample(docs, labels, "quality", folds, held_out, training_documents)
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    # A block from anywhere in the text, not always its start.
    blocks = F.greatest(F.ceil(F.length("text") / BLOCK_BYTES), F.lit(1))
    start = F.pmod(F.xxhash64("doc_id", F.lit(3)), blocks) * BLOCK_BYTES + 1
    block = F.substring("text", start.cast("int"), F.lit(BLOCK_BYTES)).alias("block")
    rows = sample.filter(half).orderBy("doc_id").select(block, "label").collect()
    good = build_dictionary([r.block.encode() for r in rows if r.label and r.block])
    bad = build_dictionary([r.block.encode() for r in rows if not r.label and r.block])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [size_difference(t.as_py(), good, bad) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], ["difference", "label"])

    others = sample.filter(~half).select(F.col("text").cast("binary"), F.col("label").cast("long"))
    rows = np.array(others.mapInArrow(run, "difference double, label long").collect(), float).reshape(-1, 2)
    rows = rows[np.lexsort(rows.T)]
    slope, intercept = fit_logistic(rows[:, :1] * 100, rows[:, 1], ridge=1e-3)
    return QualityModel(good, bad, slope * 100, intercept)


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)``, one row per row of ``docs``; a high score means good text.

    A null text counts as empty, and an empty text gets the score of a document whose sizes don't
    differ.  Repeated rows give repeated results; other columns are ignored; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    plain = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    return plain.mapInArrow(run, "doc_id long, score double, predicted int")
