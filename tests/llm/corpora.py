"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from terralap.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc tag row ids start length score spans size shard slot node before pool count part
    class_id n_links kept predicted bucket label toxic secrets a b""".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t  "),
    (None, "a text without an id"),
    (None, None),
    (903, "one id, two texts"),
    (903, "one id, and another text"),
    (904, "the very same row, twice  "),
    (904, "the very same row, twice  "),
    (
        -5,
        "It's 12°C in 東京 🙂\u00a0 ΟΔΟΣ e\u0301 \u2003x\x00\x1c y <|endoftext|>\r\n\n end",
    ),
    (2**62 + 1, "a huge id"),
]


def generate_text(seed, words):
    """Generate deterministic random text. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "th er an on re ing ble ou st ea ly ré ö ñ ti wh".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(random_words)


def corpus(spark, rows, partitions=3):
    """Create a corpus DataFrame with extra columns whose names conflict or need quoting."""
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(partitions)
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def row_multiset(df, *columns):
    """Collect a DataFrame's rows into a Counter for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def connected_components(ids, is_linked):
    """Compare all index pairs and return a Counter of (ID, minimum ID in component, degree)."""
    neighbors = [
        {b for b in range(len(ids)) if a != b and is_linked(a, b)}
        for a in range(len(ids))
    ]
    component_ids = {}
    for start in range(len(ids)):
        visited, frontier = set(), {start} - component_ids.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[n] for n in frontier)) - visited
        component_ids |= dict.fromkeys(
            visited, min({ids[n] for n in visited} - {None}, default=None)
        )
    return Counter(
        (ids[n], component_ids[n], len(neighbors[n])) for n in range(len(ids))
    )
