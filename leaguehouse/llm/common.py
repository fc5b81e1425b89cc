"""Small helpers that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes mapping for lower-casing A-Z only; every other byte stays as it is.
LOWER_BYTES = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def in_fold(doc_id: Column, folds: int, fold: int = 1) -> Column:
    """True for the held-out rows: those whose id, written as text, has a CRC-32 of ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
