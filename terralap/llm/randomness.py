"""Statistical tests that distinguish generated keys from words, as native column expressions.

A generated key is uniform over the alphabet of its encoding. Three tests measure how far a token
deviates from that: chi-squared on its characters and their classes, a runs test on the classes, and
the serial correlation of adjacent characters. The combined statistic stays small for a key of any
length, while for words and names it grows with every character. The null hypothesis is that a token
is ordinary text, so a short token can never be strong evidence for a key.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHAR_CLASSES = (string.digits, string.ascii_uppercase, string.ascii_lowercase, "+/-_")
_ALPHANUMERIC = "".join(_CHAR_CLASSES[:3])
# Each encoding's alphabet and the regex that detects it, most specific first. Single-case encodings
# require a digit, since a token of only lowercase or uppercase letters may be an ordinary word.
ENCODINGS = {
    "hex": ("0123456789abcdef", "(?=.*[0-9])[0-9a-f]+"),
    "upper_hex": ("0123456789ABCDEF", "(?=.*[0-9])[0-9A-F]+"),
    "base32": ("234567" + string.ascii_uppercase, "(?=.*[0-9])[2-7A-Z]+"),
    "base36": (string.digits + string.ascii_lowercase, "(?=.*[0-9])[0-9a-z]+"),
    "upper_base36": (string.digits + string.ascii_uppercase, "(?=.*[0-9])[0-9A-Z]+"),
    "base62": (_ALPHANUMERIC, "[0-9A-Za-z]+"),
    "base64": (_ALPHANUMERIC + "+/", "[0-9A-Za-z+/]+"),
    "base64url": (_ALPHANUMERIC + "-_", "[0-9A-Za-z_-]+"),
}
# Ordinary text is assumed to add at least this much to the statistic per character.
TEXT_EFFECT_SIZE = 0.6
_DEGREES_OF_FREEDOM = 4.5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def run_randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a token of three or more characters.

    Returns a struct of the ``encoding``, the chi-squared statistic ``classes``, the z-scores
    ``symbols``, ``runs`` and ``serial``, and the p-value ``p``: the probability that ordinary text
    looks at least this random. Returns null if the token matches no encoding.
    """
    length = F.length(token).cast("double")

    def run_tests(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        class_probs = encoding["shares"]
        stats = F.struct(
            encoding["name"].alias("encoding"),
            _class_uniformity(token, length, class_probs).alias("classes"),
            _symbol_uniformity(token, length, alphabet).alias("symbols"),
            _runs_score(token, length, class_probs).alias("runs"),
            _serial_correlation(token, length, alphabet).alias("serial"),
        )
        result = let(stats, lambda s: s.withField("p", _p_value(s, length)))
        return F.when(encoding.isNotNull(), result)

    return let(_encoding(token), run_tests)


def filter_by_fdr(results: Column, fdr: float) -> Column:
    """Keep the results that pass weighted Benjamini-Hochberg at the false discovery rate ``fdr``.

    ``results`` is an array of structs with ``p`` and ``length``. Each is weighted in proportion to
    the logarithm of its length (Genovese, Roeder and Wasserman, 2006).
    """

    def weighted_p(test: Column) -> Column:
        return test["p"] / F.log(test["length"])

    def find_threshold(total_weight: Column) -> Column:
        sorted_p = F.sort_array(F.transform(results, weighted_p))
        return F.array_max(
            F.filter(sorted_p, lambda p, i: p * total_weight <= fdr * (i + 1))
        )

    threshold = let(
        _array_sum(F.transform(results, lambda test: F.log(test["length"]))),
        find_threshold,
    )
    return let(
        threshold,
        lambda max_p: F.filter(results, lambda test: weighted_p(test) <= max_p),
    )


def _encoding(token: Column) -> Column:
    def build_encoding_struct(name: str, alphabet: str) -> Column:
        class_probs = [
            len(set(alphabet) & set(chars)) / len(alphabet) for chars in _CHAR_CLASSES
        ]
        fields = {"name": name, "alphabet": alphabet, "shares": class_probs}
        return F.struct(*(F.lit(value).alias(field) for field, value in fields.items()))

    return F.coalesce(
        *(
            F.when(token.rlike(f"^{pattern}$"), build_encoding_struct(name, alphabet))
            for name, (alphabet, pattern) in ENCODINGS.items()
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _class_uniformity(token: Column, length: Column, class_probs: Column) -> Column:
    counts = F.array(
        *(length - F.length(F.translate(token, chars, "")) for chars in _CHAR_CLASSES)
    )
    terms = F.zip_with(
        counts, class_probs, lambda n, prob: F.try_divide(n**2, prob * length)
    )
    return _array_sum(F.array_compact(terms)) - length


def _symbol_uniformity(token: Column, length: Column, alphabet: Column) -> Column:
    """Return chi-squared over the whole alphabet as a z-score (Wilson-Hilferty transformation)."""
    size = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (length - F.length(F.replace(token, symbol))) ** 2,
    )
    chi_squared = _array_sum(squared_counts) * size / length - length
    variance = 2 / (9 * (size - 1))
    return (F.cbrt(chi_squared / (size - 1)) - 1 + variance) / F.sqrt(variance)


def _runs_score(token: Column, length: Column, class_probs: Column) -> Column:
    p_same_pair = _array_sum(F.transform(class_probs, lambda prob: prob**2))
    p_same_triple = _array_sum(F.transform(class_probs, lambda prob: prob**3))
    transitions = F.regexp_count(token, F.lit("[0-9]+|[A-Z]+|[a-z]+|[+/_-]+")) - 1
    variance = (length - 1) * p_same_pair * (1 - p_same_pair)
    variance += 2 * (length - 2) * (p_same_triple - p_same_pair**2)
    return (transitions - (length - 1) * (1 - p_same_pair)) / F.sqrt(variance)


def _serial_correlation(token: Column, length: Column, alphabet: Column) -> Column:
    size = F.length(alphabet)
    centred = F.transform(
        F.split(token, ""), lambda c: F.position(c, alphabet) - (size + 1) / 2
    )

    def sum_lagged_products(values: Column) -> Column:
        return _array_sum(
            F.array_compact(F.transform(values, lambda v, i: v * F.get(values, i + 1)))
        )

    return let(centred, sum_lagged_products) / ((size**2 - 1) / 12 * F.sqrt(length - 1))


def _p_value(stats: Column, length: Column) -> Column:
    """Return the noncentral chi-squared CDF, using Sankaran's square-root approximation."""
    scores = F.greatest(stats["symbols"], F.lit(0.0)), stats["runs"], stats["serial"]
    statistic = reduce(add, (score**2 for score in scores), stats["classes"])
    shift = (_DEGREES_OF_FREEDOM - 1) / 2
    score = F.sqrt(F.greatest(statistic - shift, F.lit(0.0))) - F.sqrt(
        TEXT_EFFECT_SIZE * length + shift
    )
    # Logistic approximation of the normal CDF (Bowling et al., 2009).
    return let(score, lambda z: 1 / (1 + F.exp(-0.07056 * z**3 - 1.5976 * z)))
