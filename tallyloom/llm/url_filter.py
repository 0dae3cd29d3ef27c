"""Allow or block pages by URL using a curated list, falling back to learned rules when no list entry matches.

Pages have a ``page_id`` and a ``url``. The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with
ASCII letters lowercased. The path runs from the end of the host to the next ``?`` or ``#``. Both are empty if the URL
is null or has no ``://``. The list and the rules can be tables of any size. Only ids and URLs are read, and the host
is never used as a shuffle key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.texts import lower_ascii, text_or_empty
from tallyloom.llm.url_rules import (
    ALLOW,
    VERDICTS,
    PruningConfig,
    select_best_rules,
    mine_rules,
)
from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize

URL_LIST_SCHEMA = "host string, path string, verdict string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def url_parts(url: Column | str) -> dict[str, Column]:
    """Parse a URL into its ``host``, ``path`` and ``query``."""
    host, path, query = (
        F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {"host": lower_ascii(host), "path": path, "query": query}


def url_tokens(url: Column | str) -> Column:
    """Extract a URL's distinct alphanumeric tokens, lowercased and prefixed with their URL part, e.g. ``path:en``."""

    def tokenize_part(part: str, text: Column) -> Column:
        tokens = F.regexp_extract_all(lower_ascii(text), F.lit(_TOKEN_PATTERN), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    return F.array_distinct(
        F.concat(*(tokenize_part(part, text) for part, text in url_parts(url).items()))
    )


def learn_url_rules(
    labelled: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Mine rules from all distinct (``url``, ``verdict``) pairs whose verdict is 'allow' or 'block'.

    Rows with a null or unknown verdict are ignored. The result is a plain table that can be stored or edited.
    """
    examples = (
        labelled.filter(F.col("verdict").isin(*VERDICTS))
        .select("url", "verdict")
        .distinct()
    )
    baskets = examples.select(
        _hash_columns("url", "verdict").alias("example"),
        url_tokens("url").alias("basket"),
        "verdict",
    )
    return mine_rules(baskets, pruning)


def apply_url_list(pages: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``host``, ``path``, ``rule`` and ``verdict`` for each distinct (``page_id``, ``url``).

    An entry in ``url_list`` matches URLs on its ``host`` or any subdomain whose path starts with its ``path``. The
    longest match becomes the ``rule``, formatted as host followed by path. Ties go to the longer host, then to
    'block' over 'allow'. If no entry matches, ``rule`` and ``verdict`` are null.
    """
    domain = lower_ascii(F.col("host")).alias("domain")
    prefix = text_or_empty("path").alias("prefix")
    entries = url_list.filter(F.col("verdict").isin(*VERDICTS)).groupBy(domain, prefix)
    entries = materialize(entries.agg(F.max("verdict").alias("verdict")))
    # Each URL probes only the distinct prefix lengths listed for its domains, regardless of how many paths they have.
    prefix_lengths = entries.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    page_keys = ["page_id", "url", "n_rows"]
    parts = url_parts("url")
    unique_pages = (
        pages.groupBy("page_id", "url")
        .agg(F.count("*").alias("n_rows"))
        .withColumns(parts)
    )
    domains = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    probes = lookup(
        unique_pages.withColumn("domain", F.explode(domains)),
        prefix_lengths,
        ["domain"],
    )
    probes = probes.withColumn("length", F.explode_outer("lengths")).withColumn(
        "prefix", F.left("path", "length")
    )
    rule = F.concat("domain", "prefix")
    sort_key = F.struct(
        F.length(rule), F.length("domain"), rule.alias("rule"), "verdict"
    )
    best_match = F.max(F.when(F.col("verdict").isNotNull(), sort_key)).alias("best")
    verdicts = (
        lookup(probes, entries, ["domain", "prefix"])
        .groupBy(*page_keys)
        .agg(best_match)
    )
    return verdicts.select(
        *page_keys,
        parts["host"].alias("host"),
        parts["path"].alias("path"),
        "best.rule",
        "best.verdict",
    )


def classify_urls(
    pages: DataFrame, url_list: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``, including duplicates.

    If no list entry matches, the verdict comes from the highest-ranked match in the learned ``rules``, reported with
    its ``mined_tokens`` and ``confidence``. If no rule matches either, as with a null URL, the verdict is ``default``.
    """
    list_verdicts = materialize(
        apply_url_list(pages, url_list).withColumn(
            "example", _hash_columns("page_id", "url")
        )
    )
    unmatched = list_verdicts.filter(F.col("verdict").isNull()).select(
        "example", url_tokens("url").alias("basket")
    )
    mined_verdicts = select_best_rules(unmatched, materialize(rules)).withColumnRenamed(
        "verdict", "mined_verdict"
    )
    joined = list_verdicts.join(mined_verdicts.hint("merge"), "example", "left")
    return _replicate_rows(joined, F.col("n_rows")).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined_verdict", F.lit(default)).alias("verdict"),
        F.array_join(F.sort_array("tokens"), " ").alias("mined_tokens"),
        "confidence",
    )


def _hash_columns(*columns: str) -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 224))


def _replicate_rows(
    df: DataFrame, n_copies: Column, chunk_size: int = 2**16
) -> DataFrame:
    """Repeat each row ``n_copies`` times, exploding in two stages to keep the intermediate arrays small."""
    chunks = df.withColumn(
        "run", F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(chunk_size)))
    )
    return chunks.withColumn(
        "copy",
        F.explode(
            F.sequence(F.lit(1), F.least(n_copies - F.col("run"), F.lit(chunk_size)))
        ),
    )
