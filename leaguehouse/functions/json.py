"""Column expressions over parsed JSON leaves.

Bodies are parsed with leaves typed as ``variant``: a key that is absent reads
as SQL NULL, while a key present with JSON ``null`` reads as a variant null.
That keeps the warehouse rule "a default applies only when the key is absent;
an explicit null stays null" expressible with plain column expressions. A path
through a null or absent parent object also reads as SQL NULL, so a null
parent counts as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(path: str) -> str:
    return path if path.startswith("$") else f"$.{path}"


def node(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when the key (or a parent) is absent."""
    return F.variant_get(v, _path(path), "variant")


def absent(v: Column, path: str) -> Column:
    return node(v, path).isNull()


def value(v: Column, path: str, dtype: str) -> Column:
    """Typed value at ``path``; NULL when absent, null, or not convertible."""
    return F.try_variant_get(v, _path(path), dtype)


def text(v: Column, path: str, default: str | None = "") -> Column:
    """Text leaf: ``default`` when absent, NULL when explicitly null."""
    if default is None:
        return value(v, path, "string")
    return F.when(absent(v, path), F.lit(default)).otherwise(value(v, path, "string"))


def number(v: Column, path: str, default: int | None = None, limited: bool = False) -> Column:
    """Integer leaf as 64 bits. A longer one is NULL or, if ``limited``, the nearest 64-bit limit, for range checks to see."""
    found = value(v, path, "bigint")
    if limited:
        long = value(v, path, "double")
        found = F.coalesce(found, F.when(F.abs(long) >= 2.0 ** 63, F.floor(long)))
    return found if default is None else F.when(absent(v, path), F.lit(default).cast("bigint")).otherwise(found)


def elements(v: Column, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(v, _path(path), "array<variant>")
