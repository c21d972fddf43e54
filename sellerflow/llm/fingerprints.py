"""Document fingerprints: sketches that grow with the text.

A sketch keeps every hash of a text's shingles that falls below a fixed fraction of the range. Whether a shingle is kept
doesn't depend on the text it stands in, so sketches of a short and a very long text can be compared directly: the part of
the short one's hashes that the long one has estimates how much of it the long one contains. The sketch of several texts
together is the union of theirs.

A text of few shingles may have no hash below the threshold. Its sketch is empty then, and says nothing about what it is
part of; ``add_sketches`` can compare texts while it reads them, and takes all their shingles in that case.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from sellerflow.session import ship_package

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 4


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Distinct hashes of the shingles, ascending."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.append(0, ends[:-1])[:max(1, len(words) - size + 1)].tolist()
    ends = (ends[size - 1:] if len(words) >= size else ends[-1:]) - 1
    joined = b" ".join(words)
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(joined[a:b]) for a, b in zip(starts, ends.tolist())), np.uint64, len(starts)))


def sketch(hashes: np.ndarray, scale: int) -> np.ndarray:
    """The hashes below 2**64 / scale."""
    return hashes[:np.searchsorted(hashes, np.uint64((1 << 64) // scale))] if scale > 1 else hashes


def _contained(a: np.ndarray, b: np.ndarray, scale: int) -> float:
    """The part of the smaller text that the other has, from sketches or, if one of these is empty, from all hashes."""
    x, y = sketch(a, scale), sketch(b, scale)
    if not len(x) or not len(y):
        x, y = a, b
    least = min(len(x), len(y))
    return len(np.intersect1d(x, y, assume_unique=True)) / least if least else float(len(x) == len(y))


def add_sketches(frame: DataFrame, columns: Mapping[str, str], size: int = SHINGLE_WORDS, scale: int = SCALE, compare: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replaces columns of texts by columns of sketches (arrays of long): ``columns`` maps the names.

    ``compare`` maps the name of a new column to two columns of texts, and the column gets their ``containment``. Where a
    text has no hash below the threshold, all shingles of the two count instead.

    Words are split at ASCII white space. A text with fewer words than a shingle is one shingle. Texts without words,
    and NULL, have an empty sketch. All other columns and all rows stay.
    """
    ship_package(frame.sparkSession)
    compare = compare or {}
    texts = list(columns)
    rest = [name for name in frame.columns if name not in [*columns, *columns.values(), *compare]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, near = [[np.zeros(0, np.uint64)] for _ in texts], [[] for _ in compare]
            for row in zip(*batch.columns[len(rest):]):
                hashes = {name: shingle_hashes(text.as_py() or b"", size) for name, text in zip(texts, row)}
                for found, of in zip(sketches, hashes.values()):
                    found.append(sketch(of, scale).copy())
                for found, (a, b) in zip(near, compare.values()):
                    found.append(_contained(hashes[a], hashes[b], scale))
            made = [pa.ListArray.from_arrays(pa.array(np.cumsum([len(x) for x in found]).astype(np.int32)), pa.array(np.concatenate(found).view(np.int64))) for found in sketches]
            yield pa.record_batch([*batch.columns[:len(rest)], *made, *(pa.array(found, pa.float64()) for found in near)], names=[*rest, *columns.values(), *compare])

    added = [StructField(name, ArrayType(LongType())) for name in columns.values()] + [StructField(name, DoubleType()) for name in compare]
    return frame.select(*rest, *(F.col(name).cast("binary") for name in texts)).mapInArrow(run, StructType([*frame.select(*rest).schema, *added]))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated part of the smaller text that the other contains, from two sketches: 0 to 1; 1 if both are empty, 0 if one is."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).when(F.size(a) == F.size(b), 1.0).otherwise(0.0)


def merged(a: Column | str, b: Column | str) -> Column:
    """The sketch of two texts taken together, without shingles across their seam."""
    return F.array_union(a, b)


def printed(sketched: Column | str) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketched, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")
