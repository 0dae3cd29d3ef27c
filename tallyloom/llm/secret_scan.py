"""Scanning texts for credentials, with a random forest that removes the false positives.

A generous pattern proposes every long token and every assigned value. A forest, trained on findings that were
labelled before, then judges each by its length, its character transitions, how much of it a dictionary covers, its
file's path and its neighbouring words. Features and forest are plain SQL expressions, so the scan stays in the JVM.
"""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.texts import text_or_empty
from tallyloom.llm.training import bounded_sample
from tallyloom.models.trees import load_tree_nodes
from tallyloom.sources.scratch import checkpoint

CONTEXT_CHARACTERS = 40

_ASSIGNMENT_PREFIX = r"""[=:][ \t]{0,2}["']?"""
# A value in quotes reaches to the closing one. Any other ends at the first separator.
_ASSIGNED_VALUE = (
    r"""(?:(?<=")[^\s"]{6,}+(?=")|(?<=')[^\s']{6,}+(?=')|[^\s"',;=:&?]{8,}+)"""
)
# Java looks a class of listed characters up in one table, but tries the ranges of a class one after another.
_TOKEN_CHARACTERS = f"{string.ascii_letters}{string.digits}+/_-"
_LONG_TOKEN = rf"(?<![{_TOKEN_CHARACTERS}])[{_TOKEN_CHARACTERS}]{{20,}}+"
# Walks over all shorter tokens in one go, instead of starting a search anew at every character.
_UP_TO_LONG_TOKEN = rf"\A(?:[{_TOKEN_CHARACTERS}]{{0,19}}+[^{_TOKEN_CHARACTERS}]++)*+[{_TOKEN_CHARACTERS}]{{20}}"
_CANDIDATE_PATTERN = rf"(?:{_ASSIGNMENT_PREFIX}{_ASSIGNED_VALUE}|{_LONG_TOKEN})(?:={{1,2}}+(?![\"']?\w))?"

# Frequent words of prose, of identifiers and of placeholders.
DICTIONARY = """
    about access account action active add address all and api app array assets auth base body buffer build cache
    call change check class client code com common component config connection content context control core count
    create current data date default delete dev doc dummy element enable enter env error event example exception
    factory fake false field file filter find first for format from function get goes group handler has header here
    host http image index info ing init input insert instance interface item json key last length lib line link list
    load local log main manager map max message method min mode model module name new node not null number object
    option order out page param parse password path placeholder port private process product project property
    provider public put query read record redacted replace request resource response result sample secret server
    service session set size source src start state static status store string system table test text that the this
    time tion todo token true type update url user util valid value version view with word write your
""".split()

# Neighbouring words that speak for a key, for a password, for another kind of identifier, and for an illustration.
_CONTEXT_KEYWORD_PATTERNS = (
    "token|secret|key|auth|bearer|credential",
    "passw|passphrase|pwd|(?<![a-z])pass(?![a-z])",
    "commit|sha|md5|hash|digest|checksum|integrity|etag|uuid|revision|(?<![a-z])id(?![a-z])|class|import|path|url",
    "example|sample|dummy|fake|placeholder|replace|todo",
)
# Parts of paths where credentials are kept, where they are only imitated, and where hashes abound.
_PATH_PATTERNS = (
    r"\.env|conf|settings|secret|credential|deploy|prod|\.ya?ml|\.ini|\.properties",
    r"test|spec|fixture|mock|example|sample|docs?/|readme|\.md",
    r"lock|\.sum|vendor|node_modules|\.min\.|changelog|\.log",
)
# What directly precedes an assigned value, a link's parameter, embedded data, and the password in an address.
_PREFIX_PATTERNS = (
    f"{_ASSIGNMENT_PREFIX}$",
    r"[?&][\w.-]*=$",
    "base64,$",
    r"//[^\s/]*:$|^:$",
)
# The shapes of a link or path, of a password before its host, and of a template's variable.
_VALUE_PATTERNS = (r"^(?:[a-z]+:)?/|^data:|^[a-z]+/[a-z+]+$", r".@[\w-]+", r"^[$<{%]")
_CHARACTER_CLASSES = ("a-z", "A-Z", "0-9", r"\W_")


@dataclass(frozen=True)
class SecretForest:
    """Trees as SQL over the feature array ``x``, and the dictionary with which their features were computed."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    @classmethod
    def of(
        cls, forest: RandomForestRegressionModel, dictionary: Sequence[str]
    ) -> "SecretForest":
        """A forest that was fitted on ``secret_features`` with this dictionary."""
        nodes = load_tree_nodes(SparkSession.active(), forest)
        return cls(
            tuple(
                _tree_to_case_expression(nodes, tree, 0)
                for tree in range(forest.getNumTrees)
            ),
            tuple(dictionary),
        )

    def judge(self, findings: DataFrame) -> DataFrame:
        """Set ``probability`` on rows with ``path``, ``before``, ``candidate`` and ``after``."""
        mean_vote = f"aggregate(array({', '.join(self.trees)}), 0D, (total, vote) -> total + vote) / {len(self.trees)}"
        # Bound to a lambda variable, the features are computed once, wherever the optimiser moves the expression.
        described = findings.withColumn("probability", secret_features(self.dictionary))
        return described.withColumn(
            "probability", F.expr(f"transform(array(probability), x -> {mean_vote})[0]")
        )


def train_secret_forest(
    findings: DataFrame,
    max_examples: int = 10_000,
    n_trees: int = 24,
    max_depth: int = 12,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Fit on at most ``max_examples`` findings, about as many true as false.

    A finding has ``path``, the texts ``before`` and ``after`` its ``candidate``, and the boolean ``is_secret``.
    Null texts are empty and unlabelled findings are ignored. Without any labels, the forest removes nothing.
    """
    labelled = findings.dropna(subset="is_secret")
    sample = bounded_sample(
        labelled,
        max_examples,
        ["path", "before", "candidate", "after"],
        balance=["is_secret"],
    )
    label = F.col("is_secret").cast("double").alias("label")
    examples = checkpoint(
        sample.select(
            array_to_vector(secret_features(dictionary)).alias("features"), label
        )
    )
    if examples.isEmpty():
        return SecretForest(("1D",), tuple(dictionary))
    # On labels of 0 and 1, splitting by variance is splitting by Gini impurity, and the leaves are probabilities.
    forest = RandomForestRegressor(numTrees=n_trees, maxDepth=max_depth, seed=seed).fit(
        examples
    )
    return SecretForest.of(forest, dictionary)


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Every possible credential: ``doc_id``, ``path``, ``start``, ``end``, ``before``, ``candidate`` and ``after``.

    Offsets are in code points with the end excluded. The context stops at a neighbouring candidate. A repeated
    row of ``docs`` is reported once.
    """
    document = ["doc_id", "path", "text_hash"]
    has_candidate = F.col("text").rlike(_UP_TO_LONG_TOKEN) | F.col("text").rlike(
        _ASSIGNMENT_PREFIX + _ASSIGNED_VALUE
    )
    cut = docs.filter(has_candidate).select(
        "doc_id",
        path.alias("path"),
        F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0).alias("matches"),
        F.split("text", _CANDIDATE_PATTERN).alias("gaps"),
    )

    def in_context(match: Column, place: Column) -> Column:
        gap = F.col("gaps")[place]
        lead_in = F.regexp_extract(match, f"^{_ASSIGNMENT_PREFIX}", 0)
        return F.struct(
            place.alias("place"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.right(F.concat(gap, lead_in), F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.substr(match, F.length(lead_in) + 1).alias("candidate"),
            F.left(F.col("gaps")[place + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    found = (
        cut.select(*document, F.inline(F.transform("matches", in_context)))
        .repartition(*document)
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy(*document).orderBy("place"))
    start = (end - F.length("candidate")).alias("start")
    return found.select(
        "doc_id", "path", start, end.alias("end"), "before", "candidate", "after"
    )


def label_candidates(docs: DataFrame, secrets: DataFrame, path: Column) -> DataFrame:
    """Findings to train on, from documents that were searched by hand: their candidates with ``is_secret``.

    ``secrets`` lists every true ``secret`` by ``doc_id``. A candidate is one if it holds it or is a part of it.
    """
    overlaps = F.contains("candidate", "secret") | F.contains("secret", "candidate")
    candidates = find_candidates(docs, path)
    met = candidates.join(secrets.select("doc_id", "secret"), "doc_id", "left").groupBy(
        *candidates.columns
    )
    return met.agg((F.count_if(overlaps) > 0).alias("is_secret"))


def scan_for_secrets(
    docs: DataFrame, forest: SecretForest, path: Column, min_probability: float = 0.5
) -> DataFrame:
    """One row per credential: ``doc_id``, ``path``, ``start``, ``end``, ``secret_sha256`` and ``probability``.

    The credential itself is left out, so that the report doesn't leak it again. Empty texts have no rows, a null
    path is like an empty one, and a repeated row of ``docs`` is reported once.
    """
    judged = forest.judge(find_candidates(docs, path)).filter(
        F.col("probability") >= min_probability
    )
    digest = F.sha2("candidate", 256).alias("secret_sha256")
    return judged.select("doc_id", "path", "start", "end", digest, "probability")


def secret_features(dictionary: Sequence[str]) -> Column:
    """The array of numbers by which a forest judges a finding."""
    candidate = text_or_empty("candidate")
    path, before, after = (
        F.lower(text_or_empty(name)) for name in ("path", "before", "after")
    )
    length = F.greatest(F.length(candidate), F.lit(1))

    def rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    # From each class of characters to itself and to another, and from a character to the same one again.
    transitions = [
        rate(f"[{kind}](?=[{negated}{kind}])")
        for kind in _CHARACTER_CLASSES
        for negated in ("", "^")
    ]
    transitions += [rate(r"(.)(?=\1)"), rate("[0-9a-fA-F](?=[0-9a-fA-F])")]
    longest_first = "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    coverage = (
        1 - F.length(F.regexp_replace(F.lower(candidate), longest_first, "")) / length
    )
    places = [path.rlike(parts) for parts in _PATH_PATTERNS]
    neighbours = [
        before.rlike(rf"(?:{words})\w*\W*$") for words in _CONTEXT_KEYWORD_PATTERNS
    ]
    neighbours += [
        F.concat_ws(" ", before, after).rlike(words)
        for words in _CONTEXT_KEYWORD_PATTERNS
    ]
    forms = [
        *map(before.rlike, _PREFIX_PATTERNS),
        *map(candidate.rlike, _VALUE_PATTERNS),
    ]
    features = [length, *transitions, coverage, *places, *neighbours, *forms]
    return F.array(*(feature.cast("double") for feature in features))


def _tree_to_case_expression(
    nodes: Mapping[tuple[int, int], Row], tree: int, node_id: int
) -> str:
    """What a tree predicts from one of its nodes on, as nested SQL."""
    node = nodes[tree, node_id]
    if node.leftChild < 0:
        return f"{node.prediction!r}D"
    below, above = (
        _tree_to_case_expression(nodes, tree, child)
        for child in (node.leftChild, node.rightChild)
    )
    return f"if(x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D, {below}, {above})"
