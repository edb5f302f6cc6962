"""Fingerprints of texts by consistent weighted sampling, with DataFrame functions only.

A text is a set of word shingles, each weighted by how often it occurs. Two gamma variables
and a uniform one, drawn from the shingle's hash, turn a weight into a sampling value, such
that the smallest value of two texts is the same with the probability of their generalised
Jaccard similarity (the sum of smaller weights over the sum of larger ones). Shingles are
dealt by hash to ``SLOTS`` slots that each keep their smallest value, so a text needs one
value per shingle and not one per shingle and slot.

Equal texts have equal fingerprints; white space and the case of letters don't count. Null
and empty texts, and those of white space alone, share the empty fingerprint.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 64
_SPACES = "\t\n\x0b\f\r"
_NAME = 1 << 24


def _gamma(steps: int) -> list[float]:
    """Equally likely values of a gamma variable of shape 2, whose distribution is 1 - (1 + x) exp(-x)."""
    values = []
    for k in range(steps):
        low, high = 0.0, 40.0
        for _ in range(60):
            x = (low + high) / 2
            low, high = (x, high) if 1 - (1 + x) * exp(-x) < (k + 0.5) / steps else (low, x)
        values.append(low)
    return values


#: The gamma variables are looked up by 8 bits of a shingle's hash each.
_R = _gamma(256)
_LOG_C = [log(x) for x in _R]


def _sample(s: Column, weight: Column | None = None) -> Column:
    """Slot (7 bits with the sign), sampling value (32) and name (24) of a shingle as one sortable
    number. Of the shingle's 64 bits, 6 choose the slot, 8 + 8 the gamma variables, 18 the uniform
    one and 24 the name."""
    r = F.get(F.lit(_R), F.shiftright(s, 6).bitwiseAND(F.lit(255)).cast("int"))
    log_c = F.get(F.lit(_LOG_C), F.shiftright(s, 14).bitwiseAND(F.lit(255)).cast("int"))
    above = F.shiftright(s, 22).bitwiseAND(F.lit(0x3FFFF)) / float(1 << 18)  # 1 less the uniform variable
    name = F.shiftrightunsigned(s, 40)
    if weight is None:
        value = log_c - r * above
    else:
        step = F.floor(F.log(weight) / r + 1 - above)
        value = log_c - r * (step + above)
        name = F.pmod(name + step * 7_368_787, F.lit(_NAME))
    return F.shiftleft(s, 58).bitwiseXOR(F.shiftleft(((value + 200) * (1 << 23)).cast("long"), 24)).bitwiseXOR(name)


def add_fingerprint(df: DataFrame, text: str, name: str = "fingerprint", shingle_words: int = 5) -> DataFrame:
    """Add a column with the text's fingerprint: four bytes for each slot in use, in Base64."""
    kept = [F.col(f"`{c}`") for c in df.columns if c != name]
    spaced = F.lower(F.coalesce(F.col(text), F.lit("")))
    for space in _SPACES:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = df.select(*kept, F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.xxhash64(w)).alias("words_"))
    first = F.sequence(F.lit(0), F.greatest(F.size("words_") - shingle_words, F.lit(0)))
    windows = F.transform(first, lambda k: F.xxhash64(*(F.get("words_", k + j) for j in range(shingle_words))))
    shingles = words.select(*kept, F.when(F.size("words_") > 0, windows).otherwise(F.array().cast("array<bigint>")).alias("all_"))
    # Only texts that repeat a shingle need weights.
    marked = shingles.select(*kept, F.sort_array("all_").alias("all_"), (F.size(F.array_distinct("all_")) < F.size("all_")).alias("weighted_"))
    last = F.filter(F.sequence(F.lit(0), F.size("all_") - 1), lambda k: ~F.get("all_", k).eqNullSafe(F.get("all_", k + 1)))
    ends = marked.select(*kept, "all_", F.when(F.col("weighted_"), last).alias("last_"))
    weighted = F.transform("last_", lambda k, i: _sample(
        F.get("all_", k), (k - F.coalesce(F.get("last_", i - 1), F.lit(-1))).cast("double")))
    sampled = ends.select(*kept, F.sort_array(F.when(F.col("last_").isNull(), F.transform("all_", lambda s: _sample(s)))
                                              .otherwise(weighted)).alias("all_"))
    least = F.filter("all_", lambda s, i: (i == 0) | (F.shiftright(s.bitwiseXOR(F.get("all_", i - 1)), 58) != 0))
    shown = F.transform(least, lambda s: F.lpad(F.hex(F.shiftrightunsigned(s, 58) * _NAME + s.bitwiseAND(F.lit(_NAME - 1))), 8, "0"))
    return sampled.select(*kept, F.coalesce(F.base64(F.unhex(F.array_join(shown, ""))), F.lit("")).alias(name))


def _samples(fingerprint: Column) -> Column:
    shown = F.hex(F.unbase64(fingerprint))
    return F.transform(F.sequence(F.lit(0), F.length(shown) - 1, F.lit(8)), lambda k: F.substring(shown, k + 1, F.lit(8)))


def likeness(a: str, b: str) -> Column:
    """The estimated generalised Jaccard similarity of the texts of two fingerprint columns (0 to 1);
    texts without words are like each other and nothing else."""
    first, second = (F.when(F.col(x) != "", _samples(F.col(x))).otherwise(F.array(F.lit(""))) for x in (a, b))
    slots = F.size(F.array_union(*(F.transform(x, lambda s: F.substring(s, 1, 2)) for x in (first, second))))
    return F.size(F.array_intersect(first, second)) / slots
