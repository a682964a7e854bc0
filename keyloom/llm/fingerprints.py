"""Document fingerprints by consistent weighted sampling.

A text is a vector of term weights, ``1 + ln(count)`` per word.  A weight is
split into parts of 1 and a rest, so that a heavy term fills several bins;
this leaves the similarity as it is.  Parts are dealt into bins by a hash.  In
every bin each part draws a sample from gamma and uniform variates that are
fixed by the part, and the smallest sample wins.  Two texts pick the same sample in a bin with the probability of their
generalised Jaccard similarity there: the sum of the smaller weights over
the sum of the larger ones.  Everything is a column expression, so a text is
fingerprinted where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.llm.common import let

BINS = 128
#: Bits that name a winning sample, and resolution of the logarithms compared.
NAME_BITS, SCALE = 24, float(1 << 20)


def uniform(term: Column, number: int) -> Column:
    """A variate in (0, 1) fixed by ``term`` and ``number``."""
    return (F.shiftrightunsigned(F.xxhash64(term, F.lit(number)), 12).cast("double") + 0.5) / float(1 << 52)


def sample(term: Column, weight: Column) -> Column:
    """The bin, size and name of the sample of a part of a term, packed in this
    order into one number, so that the smallest number of a bin is its winner."""
    rate = -F.log(uniform(term, 1) * uniform(term, 2))
    size = -F.log(uniform(term, 3) * uniform(term, 4))
    shift = uniform(term, 5)

    def packed(rate: Column) -> Column:
        level = F.floor(F.log(weight) / rate + shift)
        order = F.log(size) - rate * (level - shift) - rate
        name = F.pmod(F.xxhash64(term, level), F.lit(1 << NAME_BITS))
        place = ((F.greatest(F.least(order, F.lit(100.0)), F.lit(-400.0)) + 400) * SCALE).cast("long")
        return (F.pmod(F.xxhash64(term, F.lit(0)), F.lit(BINS)) * (1 << 30) + place) * (1 << NAME_BITS) + name

    return let(rate, packed)


def samples_of_parts(term: Column, count: Column) -> Column:
    """A sample for every part of the weight of a term."""

    def samples(weight: Column) -> Column:
        parts = F.sequence(F.lit(1), F.ceil(weight).cast("int"))
        return F.transform(parts, lambda part: sample(F.xxhash64(term, part), F.least(weight - part + 1, F.lit(1.0))))

    once = F.array(sample(F.xxhash64(term, F.lit(1)), F.lit(1.0)))
    return F.when(count == 1, once).otherwise(let(1 + F.log(count.cast("double")), samples))


def weighted_samples(text: Column) -> Column:
    """The winning sample of every bin that has a term, in order of the bins.
    Equal texts have equal samples; a text without words, or null, has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))

    def starts(terms: Column) -> Column:
        """Where each distinct term begins in the sorted hashes."""
        numbered = F.transform(terms, lambda term, i: F.when((i == 0) | (term != F.get(terms, i - 1)), i))
        return F.array_compact(numbered)

    def draw(terms: Column) -> Column:
        return let(
            starts(terms),
            lambda begin: F.flatten(
                F.transform(begin, lambda at, i: samples_of_parts(F.get(terms, at), F.coalesce(F.get(begin, i + 1), F.size(terms)) - at))
            ),
        )

    def winners(samples: Column) -> Column:
        bin_of = lambda x: F.shiftright(x, 30 + NAME_BITS)
        first = F.filter(samples, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(samples, i - 1))))
        return F.transform(first, lambda x: bin_of(x) * (1 << NAME_BITS) + F.pmod(x, F.lit(1 << NAME_BITS)))

    return let(F.sort_array(let(hashes, draw)), winners)


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two texts from their
    samples; 1 if neither has a word."""
    bins = lambda samples: F.transform(samples, lambda x: F.shiftright(x, NAME_BITS))
    either = F.size(F.array_union(bins(a), bins(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def fingerprint(samples: Column) -> Column:
    """Samples as text: eight hexadecimal digits each."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")
