"""Fingerprints of documents by winnowing, to find passages that they share.

A text's words (what white space separates; scripts written without spaces count by character) are
hashed a few at a time.  Of every window of neighbouring hashes the smallest is chosen, the rightmost
of equal ones, and kept with its position.  Two texts that share ``gram + window - 1`` words in a
row therefore always share a hash, and its positions tell where.  Case doesn't count.

Everything is built-in functions on one row: a text's hashes never leave its task, and no Python
runs.  A task holds the words of one text at a time, however long it is.

A text with fewer words than ``gram`` is hashed whole.  NULL, empty and blank texts have an empty
fingerprint.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 3, 8
# Thai, Japanese and Chinese characters.
UNSPACED = r"[\u0E00-\u0E7F\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]"
LOW = (1 << 32) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _each(count: Column, make: Callable[[Column], Column]) -> Column:
    """``make(i)`` for i from 0 to ``count`` - 1, and for 0 at least."""
    return F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), make)


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The chosen hashes of a text in order: an array of (position, hash), where the position is the number of the
    hash's first word, from 0."""

    def hashed(words: Column, i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + j) for j in range(gram)])

    def rank(words: Column, i: Column) -> Column:
        # The upper half of the hash decides, then the position: the smaller lower half is further right.
        return hashed(words, i).bitwiseAND(~LOW).bitwiseOR(F.lit(LOW) - i)

    def pick(words: Column, ranks: Column) -> Column:
        lowest = _each(F.size(ranks) - window + 1, lambda i: F.least(*[F.get(ranks, i + j) for j in range(window)]))
        places = F.transform(F.array_distinct(lowest), lambda r: (F.lit(LOW) - r.bitwiseAND(LOW)).cast("int"))
        return F.transform(places, lambda i: F.struct(i.alias("position"), hashed(words, i).alias("hash")))

    def chosen(words: Column) -> Column:
        return _with(_each(F.size(words) - gram + 1, lambda i: rank(words, i)), lambda ranks: pick(words, ranks))

    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    words = F.array_remove(F.split(spaced, r"\s+"), "")
    nothing = F.array().cast("array<struct<position:int,hash:bigint>>")
    return _with(words, lambda w: F.when(F.size(w) == 0, nothing).otherwise(chosen(w)))


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes that two fingerprints have in common, from 0 to 1; two empty ones are alike.  Takes their
    ``hash`` fields."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(found: Column) -> Column:
    """A fingerprint as text: ``{position, hash}`` for each hash."""
    return found.cast("string")
