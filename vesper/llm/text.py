"""Word splitting shared by the corpus jobs, in Arrow batches and as column expressions.

A word is a longest run of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time; null becomes no bytes.

    ``bytes.split()`` and ``bytes.lower()`` treat exactly the ASCII white space and the
    letters A-Z, which is the corpus jobs' definition of a word and of lower case.
    """
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def words(text: Column) -> Column:
    """Array of the words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters unchanged.

    Spark's ``lower`` would change other alphabets too, so it serves only for texts
    that are all ASCII; the slower ``translate`` takes the rest.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
