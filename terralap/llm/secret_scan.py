"""Finds and masks credentials, by known patterns and by testing long tokens for randomness.

All of it is native projections: no Python runs on the executors, and nothing is shuffled.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap.llm.frames import sanitize_text, with_text
from terralap.llm.randomness import run_randomness_tests, filter_by_fdr, let

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_PATTERNS = {
    "assign": rf"""(?i)({_SECRET_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    # No shorter token could pass the tests at a useful rate.
    "random": "[A-Za-z0-9+/_-]{16,}",
}
KINDS = tuple(_PATTERNS)
PATTERN_KINDS = KINDS[:-1]

_MIN_VALUE_LENGTH = 12
_SUM_BLOCK_SIZE = 256


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each input ``row`` as a struct, and the ``secrets`` in its whole text.

    A secret has its ``kind``, ``start``, exclusive ``end`` and the ``value_start`` of the part to
    hide, all in code points. They are ordered by start and then as in ``KINDS``, and those of
    different kinds may overlap. A null or empty text has none.

    - assign: a name such as password or token, with a value of 12 or more characters;
    - access: an access key id of 18 or more characters;
    - hex: 16 or more lower-case hexadecimal digits;
    - random: any other token that the randomness tests single out. ``false_discovery_rate`` bounds
      the expected share of ordinary tokens among these within each text, so that a text's result
      does not depend on the rest of the corpus.
    """

    def with_value(match: Column) -> Column:
        value = F.regexp_extract(match["text"], _PATTERNS["assign"], 2)
        return match.withField("value_start", match["end"] - F.length(value))

    def with_test(match: Column) -> Column:
        token = match["text"]
        return match.withField("length", F.length(token)).withField(
            "p", run_randomness_tests(token)["p"]
        )

    def spans(kind: str) -> Column:
        return F.transform(kind, lambda match: _match_to_span(kind, match))

    known = f"^({_PATTERNS['access']}|{_PATTERNS['hex']})$"
    assignments = F.transform("assign", with_value)
    tests = F.transform(
        F.filter("random", lambda match: ~match["text"].rlike(known)), with_test
    )
    judged = (
        docs.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
        .withColumns(
            {kind: _find_matches(F.col("text"), _PATTERNS[kind]) for kind in KINDS}
        )
        .withColumn(
            "assign",
            F.filter(assignments, lambda m: m.end - m.value_start >= _MIN_VALUE_LENGTH),
        )
        .withColumn("random", F.filter(tests, lambda test: test["p"].isNotNull()))
        .withColumn("random", filter_by_fdr(F.col("random"), false_discovery_rate))
    )
    in_turn = F.sort_array(F.concat(*map(spans, KINDS)))
    ordered = F.transform(in_turn, lambda span: span.dropFields("turn"))
    # A generator keeps later filters from repeating the search.
    return judged.select("row", F.explode(F.array(ordered)).alias("secrets"))


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace each secret in ``text`` by ``mask``, and keep all rows and columns.

    Secrets that overlap get one mask, and the name in an assignment stays. Texts without a secret,
    null ones included, stay exactly as they are.
    """
    masked = _mask_spans(sanitize_text("row.text"), F.col("secrets"), mask)
    found = find_secrets(docs, false_discovery_rate)
    return with_text(
        found, F.when(F.size("secrets") > 0, masked).otherwise(F.col("row.text"))
    )


def trim_spans_around_secrets(cuts: DataFrame) -> DataFrame:
    """Shorten the byte ``spans`` to be cut from each ``row``'s text, so that none divides a secret.

    What is left of a divided secret, such as a password without its name, could not be found any
    more. A secret that lies wholly within a span still goes with it.
    """
    # With one character for each byte, the places of the secrets are in bytes too.
    by_bytes = F.when(
        F.size("spans") > 0, F.decode(F.col("row.text").cast("binary"), "ISO-8859-1")
    )

    def divided_at(place: Column) -> Column:
        return F.filter(
            "secrets", lambda secret: (secret.start < place) & (place < secret.end)
        )

    def shortened(span: Column) -> Column:
        start = F.greatest(span.start, F.array_max(divided_at(span.start).end))
        end = F.least(span.end, F.array_min(divided_at(span.end).start))
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    spans = F.filter(
        F.transform("row.spans", shortened), lambda span: span.start < span.end
    )
    found = find_secrets(cuts.select("row", "spans", by_bytes.alias("text")))
    return found.select("row.row", F.explode(F.array(spans)).alias("spans"))


def _match_to_span(kind: str, match: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(KINDS.index(kind)).alias("turn"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        match["value_start"].alias("value_start"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """List leftmost non-overlapping matches. Their places follow from the gaps between them."""

    def described(match: Column, end: Column) -> Column:
        starts = [
            (end - F.length(match)).alias(name) for name in ("start", "value_start")
        ]
        return F.struct(match.alias("text"), *starts, end.alias("end"))

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        steps = F.zip_with(
            gaps, found, lambda gap, match: F.length(gap) + F.length(match)
        )
        matches = F.zip_with(found, let(steps, _running_totals), described)
        return F.when(F.size(found) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)


def _running_totals(values: Column) -> Column:
    """Sum up in blocks, since growing one array by single elements takes quadratic time."""

    def totals(numbers: Column, base: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(base),
            lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n),
        )

    def by_block(blocks: Column) -> Column:
        sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        bases = F.slice(totals(sums, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                bases,
                lambda b, base: F.slice(totals(b, base), 2, _SUM_BLOCK_SIZE),
            )
        )

    firsts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK_SIZE))
    return let(
        F.transform(firsts, lambda first: F.slice(values, first, _SUM_BLOCK_SIZE)),
        by_block,
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the stretches between the spans. At four bytes per character, no cut needs a search."""
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans["end"]), 0),
        F.array_append(F.sort_array(spans["value_start"]), F.length(text)),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )

    def joined(wide: Column) -> Column:
        def cut(gap: Column) -> Column:
            stretch = F.substring(wide, 4 * gap["start"] + 1, 4 * gap["length"])
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), stretch), "UTF-32")

        return F.array_join(
            F.transform(F.filter(gaps, lambda gap: gap["length"] >= 0), cut), mask
        )

    return let(F.encode(text, "UTF-32"), joined)
