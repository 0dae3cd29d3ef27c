"""Shared test data and brute-force reference helpers for the corpus tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
COLLIDING_COLUMN_NAMES = """text_sha256 salt row word bits place key origin cut whole epochs size score found fingerprint
    component_id node bucket block parts start length spans path probability quality _class _rows dotted.name""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinorst", k=rng.randint(2, 5))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(0, 90_000)
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "One", "en", "web"),
    (5, "ÉTÉ Chaud à Paris et ailleurs 😀", "fr", "Ébooks"),
    (6, "ÉtÉ chaud à paris et ailleurs 😀", "fr", "Ébooks"),
    (7, "été chaud à paris et ailleurs 😀", "fr", "books"),
    (8, "the same row comes twice in this table", "en", "web"),
    (8, "the same row comes twice in this table", "en", "web"),
    (None, "this row has no id at all", "en", None),
    (9, "12 + 34 = 46", None, "books"),
    (-(2**63), LONG_TEXT, "en", "books"),
]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
