"""Test cases with credentials and common false positives. All values are synthetic, generated from a seeded RNG."""

import base64
import random
import string
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tests.llm.corpus import generate_text

CASE_SCHEMA = "doc_id long, kind string, text string, secret string"


def generate_snippets(seed: int) -> dict[str, tuple[str, str | None]]:
    """Return a ``(snippet, secret)`` pair for each kind. ``secret`` is None if the snippet has no credential."""
    rng = random.Random(seed)

    def random_alnum(length: int) -> str:
        return "".join(rng.choices(string.ascii_letters + string.digits, k=length))

    weak_password = rng.choice(
        ["sunshine", "monkey", "welcome", "charlie", "freedom"]
    ) + str(rng.randrange(1, 3000))
    symbol_password = f"{random_alnum(4)}&{random_alnum(3)}?{random_alnum(5)}"
    digest = rng.randbytes(20).hex()
    key = random_alnum(32)
    image = base64.b64encode(rng.randbytes(rng.randrange(60, 600))).decode()
    url_password = random_alnum(12)
    return {
        "weak password": (f'password = "{weak_password}"', weak_password),
        "password with signs": (f"db_password: '{symbol_password}'", symbol_password),
        "hex token": (f'token = "{digest}"', digest),
        "key in a link": (f"https://maps.test/api/geocode?key={key}", key),
        "bearer": (f"Authorization: Bearer {key}", key),
        "login in an address": (
            f"mysql://admin:{url_password}@db.test:3306/shop",
            url_password,
        ),
        "video link": (f"https://www.videos.test/watch?v={random_alnum(11)}", None),
        "share link": (
            f"https://drive.test/file/d/{random_alnum(33)}/view?usp=share_link",
            None,
        ),
        "tracked link": (
            f"https://music.test/track/{random_alnum(22)}?si={random_alnum(16)}",
            None,
        ),
        "image": (f"![logo](data:image/png;base64,{image})", None),
        "image tag": (f'<img src="data:image/gif;base64,{image}">', None),
        "commit": (f"fixed in commit {digest}", None),
        "placeholder": ('password = "your_password_here"', None),
        "user name": (f'name = "{weak_password}"', None),
    }


def cases(table: Callable[..., DataFrame], seeds: Iterable[int]) -> DataFrame:
    """Build a DataFrame of the snippets for every seed, each embedded in filler text."""
    rows = [
        (
            kind,
            f"{generate_text(seed, 12)} {snippet} {generate_text(-seed, 12)}",
            secret,
        )
        for seed in seeds
        for kind, (snippet, secret) in generate_snippets(seed).items()
    ]
    return table([(doc_id, *row) for doc_id, row in enumerate(rows)], CASE_SCHEMA)


def accuracy_by_kind(docs: DataFrame, detections: DataFrame) -> dict[str, float]:
    """Return, per kind, the fraction of cases where the full secret, if any, was detected and nothing else."""
    spans, outcomes = {}, {}
    for row in detections.collect():
        spans.setdefault(row.doc_id, []).append(slice(row.start, row.end))
    for doc_id, kind, text, secret in docs.collect():
        covers_secret = [
            bool(secret) and secret in text[span] for span in spans.get(doc_id, [])
        ]
        outcomes.setdefault(kind, []).append(covers_secret == [True] * bool(secret))
    return {
        kind: sum(is_correct) / len(is_correct) for kind, is_correct in outcomes.items()
    }
