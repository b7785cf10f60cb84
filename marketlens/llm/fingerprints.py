"""Document fingerprints that estimate likeness and containment, also between very unequal texts.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so its size follows
the document's. Short documents keep their smallest hashes beyond that, and the fingerprint notes
the limit below which it is complete. Two fingerprints are compared, or merged into that of both texts
together, below the lower of their limits.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from marketlens.llm.shingles import CHUNK_BYTES, shingle_sets
from marketlens.llm.tokens import text_chunks

WORDS = 5
FRACTION = 1 / 16
LEAST = 256
EVERYTHING = 2**32 - 1


def sketch(shingles: np.ndarray, fraction: float = FRACTION, least: int = LEAST) -> str:
    """Base64 of the limit and the kept hashes, in ascending order, as little-endian 32-bit integers."""
    hashes = np.unique((shingles >> np.uint64(32)).astype(np.uint32))
    limit = int(fraction * 2**32)
    kept = int(np.searchsorted(hashes, limit))
    if kept < least:
        kept, limit = min(least, len(hashes)), int(hashes[least]) if len(hashes) > least else EVERYTHING
    return base64.b64encode(np.concatenate([[limit], hashes[:kept]]).astype("<u4").tobytes()).decode()


def _common(a: str, b: str) -> tuple[np.ndarray, np.ndarray, int]:
    a, b = (np.frombuffer(base64.b64decode(x), "<u4") for x in (a, b))
    limit = min(a[0], b[0])
    a, b = (x[1:] if limit == EVERYTHING else x[1:][x[1:] < limit] for x in (a, b))
    return a, b, len(np.intersect1d(a, b, assume_unique=True))


def likeness_of(a: str, b: str) -> float:
    """Estimated shared part of both texts' shingles; 1 for two texts without words."""
    x, y, both = _common(a, b)
    union = len(x) + len(y) - both
    return both / union if union else float(a == b)


def containment_of(a: str, b: str) -> float | None:
    """Estimated part of the first text's shingles that the second has; 1 for a text without words.

    None if no hash of the first text lies below the common limit, so that nothing can be compared. That
    happens to short texts beside long ones.
    """
    x, _, both = _common(a, b)
    if len(x):
        return both / len(x)
    return 1.0 if a == sketch(np.zeros(0, np.uint64)) else None


def merge_fingerprints(a: str, b: str) -> str:
    """The fingerprint of both texts' shingles together."""
    x, y, _ = _common(a, b)
    limit = min(np.frombuffer(base64.b64decode(s), "<u4")[0] for s in (a, b))
    return base64.b64encode(np.concatenate([[limit], np.union1d(x, y)]).astype("<u4").tobytes()).decode()


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """The fingerprint of a text column. Null and empty texts have that of no words; equal texts have equal ones."""

    def sketches(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([sketch(s) for rows in text_chunks(batch, "text", CHUNK_BYTES) for s in shingle_sets(rows.column(0), words)], pa.string())

    return F.arrow_udf(sketches, StringType())(text)


def _pairwise(compare) -> object:
    return F.arrow_udf(lambda a, b: pa.array([None if x is None or y is None else compare(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())],
                                             pa.float64()), DoubleType())


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness, 0 to 1, of the texts behind two fingerprints; null if one is null."""
    return _pairwise(likeness_of)(a, b)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text that the second contains; null if one is null or too short to tell."""
    return _pairwise(containment_of)(a, b)
