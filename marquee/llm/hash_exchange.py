"""Asking the whole corpus about the n-grams of a batch of documents.

One row per n-gram would be many times the corpus. Documents are dealt to
batches of a bounded size instead. A batch sends each hash partition its
distinct n-grams once, packed into one row, and gets a bit for each back, in
the same order. An n-gram that every document has is thus one entry per batch,
so no partition outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 6 << 20
ASKED = "part long, batch long, keys binary, notes binary"
ANSWERED = "batch long, part long, bits binary"


_NO_ID = (1 << 63) - 1


def whole_id(name: str) -> Column:
    """An id column without nulls, which pandas would turn into rounded numbers; the greatest number stands for null."""
    return F.coalesce(F.col(name).cast("long"), F.lit(_NO_ID)).alias(name)


def id_or_null(name: str) -> Column:
    """Undoes :func:`whole_id`."""
    return F.nullif(F.col(name), F.lit(_NO_ID)).alias(name)


def text_bytes(docs: DataFrame) -> int:
    """Size of all texts in the column ``text``, as UTF-8."""
    return int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)


def dealt(docs: DataFrame, total_bytes: int, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``docs`` with a column ``batch``; a batch has about ``batch_bytes`` of text, or one longer text."""
    batches = total_bytes // batch_bytes + 1
    return docs.withColumn("batch", F.pmod(F.xxhash64("doc_id", F.lit("batch")), F.lit(batches)))


def packed(values: np.ndarray, width: int = 8) -> bytes:
    """The leading ``width`` bytes of numbers, all first bytes first, which compresses well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, width: int = 8) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return wide.view(">u8").ravel().astype(np.uint64)


def _spans(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Each partition that the sorted keys fall in, and where its keys are."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
    for a, b in zip([0, *cuts], [*cuts, len(keys)]):
        if a < b:
            yield int(part[a]), slice(a, b)


def asked(batch: int, keys: np.ndarray, parts: int, width: int = 8, notes: np.ndarray | None = None) -> pd.DataFrame:
    """The rows that ask about sorted distinct ``keys``, with a number noted on each if given."""
    rows = [(part, batch, packed(keys[s], width), b"" if notes is None else packed(notes[s])) for part, s in _spans(keys, parts)]
    return pd.DataFrame(rows, columns=["part", "batch", "keys", "notes"])


def answered(group: pd.DataFrame, bits: list[np.ndarray]) -> pd.DataFrame:
    """The rows that answer the rows of ``group`` with a bit per key."""
    return pd.DataFrame({"batch": group["batch"], "part": group["part"], "bits": [np.packbits(b).tobytes() for b in bits]},
                        columns=["batch", "part", "bits"])


def bits_of(answers: pd.DataFrame, keys: np.ndarray, parts: int) -> np.ndarray:
    """The bit that each of the ``keys`` that :func:`asked` was given has got."""
    by_part = dict(zip(answers["part"], answers["bits"]))
    found = [np.unpackbits(np.frombuffer(by_part[part], np.uint8), count=s.stop - s.start) for part, s in _spans(keys, parts)]
    return np.concatenate(found).astype(bool) if found else np.zeros(0, bool)
