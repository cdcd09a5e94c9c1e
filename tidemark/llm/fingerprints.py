"""Fingerprints of texts as sums over their paragraphs, in Spark expressions only.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum
of these, each place modulo a power of two. So the order of paragraphs does not
matter, and a paragraph is added or taken out by adding or subtracting its
vector. The first places hold a hash of the whole paragraph and tell texts apart;
the others count bits over the paragraph's clauses, so that fingerprints of texts
that share clauses are alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = 4  # places of 32 bits, modulo 2**32
LIKE = 21  # places of three counters each, modulo 2**20 with a spare bit between them
COUNTERS = 1 | 1 << 21 | 1 << 42
KEEP = (1 << 20) - 1 << 42 | (1 << 20) - 1 << 21 | (1 << 20) - 1
_CLAUSES = r"[.,;:!?|\n]+"


def _sum(values: Column, one: Column, modulus: int) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: (total + one(v)).bitwiseAND(F.lit(modulus)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs; null is like the empty text."""
    text = F.coalesce(text, F.lit(""))
    low = F.lit((1 << 32) - 1)
    paragraphs = F.split(text, "\n")
    exact = [_sum(paragraphs, lambda p, k=k: F.xxhash64(p, F.lit(k)).bitwiseAND(low), (1 << 32) - 1) for k in range(EXACT)]
    clauses = F.transform(F.filter(F.transform(F.split(text, _CLAUSES), F.trim), lambda c: c != ""), lambda c: F.xxhash64(c))
    like = F.transform(F.array(clauses), lambda hashes: F.concat(
        F.array(_sum(hashes, lambda h: F.lit(1).cast("long"), (1 << 20) - 1)),
        F.transform(F.sequence(F.lit(0), F.lit(LIKE - 1)), lambda k: _sum(hashes, lambda h: F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(COUNTERS)), KEEP)),
    ))
    return F.concat(F.array(*exact), like[0])


def combined(one: Column, other: Column, sign: int = 1) -> Column:
    """The fingerprint of the paragraphs of both, or with sign -1 of those of one without the other's."""
    exact = F.zip_with(F.slice(one, 1, EXACT), F.slice(other, 1, EXACT), lambda a, b: (a + sign * b).bitwiseAND(F.lit((1 << 32) - 1)))
    spare = (1 << 20) * COUNTERS if sign < 0 else 0  # lends each counter what it may need
    like = F.zip_with(F.slice(one, EXACT + 1, LIKE + 1), F.slice(other, EXACT + 1, LIKE + 1), lambda a, b: (a + F.lit(spare) + sign * b).bitwiseAND(F.lit(KEEP)))
    return F.concat(exact, like)


def likeness(one: Column, other: Column) -> Column:
    """About the cosine of the two texts' clause counts, 0 to 1; 1 for equal fingerprints."""

    def signed(f: Column) -> Column:
        places = F.slice(f, EXACT + 2, LIKE)
        counts = F.flatten(F.transform(places, lambda p: F.array(*[F.shiftright(p, 21 * k).bitwiseAND(F.lit((1 << 20) - 1)) for k in range(3)])))
        return F.transform(counts, lambda c: (2 * c - f[EXACT]).cast("double"))

    dot = lambda pairs, x, y: F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p[x] * p[y])
    pairs = F.zip_with(signed(one), signed(other), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    sums = F.transform(F.array(pairs), lambda p: F.struct(dot(p, "a", "b").alias("ab"), dot(p, "a", "a").alias("aa"), dot(p, "b", "b").alias("bb")))[0]
    norm = F.sqrt(sums["aa"] * sums["bb"])
    return F.when(one == other, 1.0).when(norm > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), sums["ab"] / norm))).otherwise(0.0)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda p: F.lpad(F.lower(F.hex(p)), 16, "0")), "")
