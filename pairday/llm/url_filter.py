"""Rule-based URL filtering, with a fallback classifier over the words in the host and path.

Names such as ``cheappillsonline`` are segmented into words by Viterbi search under a unigram model,
and multinomial naive Bayes scores the words. Both models are joined as tables rather than collected
to the driver, so vocabulary size is unbounded. Each distinct name is segmented only once.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    zeroifnull,
)

from pairday.llm import batches
from pairday.llm.documents import exact_column, clean_text_column
from pairday.operators.skew import lookup_join
from pairday.storage import materialize

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate adult, gambling, pharmaceutical, spam and advertising sites.
BLOCKED_KEYWORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "gambling", "jackpot", "lottery", "poker", "slots"),
    *("cialis", "pills", "viagra"),
    *("malware", "payday", "phishing", "spam", "warez"),
    *("ads", "adserver", "popunder"),
)
# A sequence of letters, capped at the maximum length of a DNS label.
_NAME_PATTERN = r"\p{L}{1,63}"
_MAX_WORD_LENGTH = 24
_UNKNOWN_LETTER_COST = math.log(10)
_KNOWN_WORD_SHARE = 1e-5
# Sum log odds as decimals so that summation order cannot change a verdict.
_DECIMAL_TYPE = "decimal(18,9)"


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"a rule needs a host and the verdict {ALLOW} or {BLOCK}")


@dataclass(frozen=True)
class NaiveBayes:
    """A model of the log odds of being blocked: a ``prior`` plus a ``weight`` per ``word``."""

    prior: float
    weights: DataFrame


def split_url(url_col: str = "url") -> tuple[Column, Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path``; both empty if null or missing ``://``."""
    host, path = (
        regexp_extract(clean_text_column(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return host.alias("host"), path.alias("path")


def count_words(pages: DataFrame) -> DataFrame:
    """Count occurrences (``n``) of each ``word`` in ``html``, or next to - or _ in ``url``."""
    text_counts = batches.aggregate_counts(
        pages.select(clean_text_column("html").alias("text")), _count, "word string"
    )
    delimited_pattern = lit(r"(?<=[-_])\p{L}++|(?<!\p{L})\p{L}++(?=[-_])")
    delimited_words = regexp_extract_all(
        lower(concat(*split_url())), delimited_pattern, 0
    )
    url_counts = pages.select(explode(delimited_words).alias("word"), lit(1).alias("n"))
    return (
        text_counts.unionByName(url_counts).groupBy("word").agg(F.sum("n").alias("n"))
    )


def segment(name: str, costs: Mapping[str, float], unknown_cost: float) -> list[str]:
    """Return the minimum-cost segmentation of ``name``. Unknown words are penalized by length."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        edge_costs = (
            costs.get(
                name[start:end], unknown_cost + _UNKNOWN_LETTER_COST * (end - start)
            )
            for start in range(end)
        )
        best.append(
            min((best[start][0] + cost, start) for start, cost in enumerate(edge_costs))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def tokenize_urls(
    urls: DataFrame,
    word_counts: DataFrame,
    known_words: Sequence[str] = BLOCKED_KEYWORDS,
) -> DataFrame:
    """Return a materialized table with one row per ``word`` of each distinct host and path.

    The other columns are ``address`` (a hash of host and path) and ``in_host``. Names are segmented
    using ``word_counts``; ``known_words`` are added to the vocabulary even if no text has them.
    """
    host, path = split_url()
    components = explode(create_map(lit(True), "host", lit(False), "path"))
    names = materialize(
        urls.select(host, path)
        .distinct()
        .select(_address_hash(), components.alias("in_host", "side"))
        .select(
            "address",
            "in_host",
            explode(regexp_extract_all(lower("side"), lit(_NAME_PATTERN), 0)).alias(
                "name"
            ),
        )
    )
    segmented = materialize(
        _segment_names(names.select("name").distinct(), word_counts, known_words)
    )
    return materialize(
        lookup_join(names, segmented, ["name"], ["address"]).select(
            "address", "in_host", explode("words").alias("word")
        )
    )


def label_by_keywords(
    tokens: DataFrame, keywords: Sequence[str] = BLOCKED_KEYWORDS
) -> DataFrame:
    """Label an ``address`` as ``blocked`` if its host has a keyword. Needs no blocklist."""
    is_blocked = bool_or(col("in_host") & col("word").isin(*keywords))
    return tokens.groupBy("address").agg(is_blocked.alias("blocked"))


def label_by_list(url_labels: DataFrame) -> DataFrame:
    """Build labels from a table of ``url`` and ``blocked``. Conflicts resolve to blocked."""
    labelled = url_labels.dropna(subset="blocked").select(*split_url(), "blocked")
    return labelled.groupBy(_address_hash()).agg(bool_or("blocked").alias("blocked"))


def fit_naive_bayes(
    tokens: DataFrame, examples: DataFrame, smoothing: float = 0.2
) -> NaiveBayes:
    """Fit a model on the ``tokens`` of ``examples``. If a class is missing, it allows every URL.

    Each example's tokens share a total weight of 1, so long URLs do not dominate their class. Every
    word gets additive ``smoothing``, split in proportion to class size; an even split would bias
    rare words toward the minority class.
    """
    token_shares = tokens.groupBy("address").agg(
        (1 / count("*")).cast(_DECIMAL_TYPE).alias("share")
    )
    examples = materialize(examples.join(token_shares, "address"))
    n_blocked, n_allowed = examples.agg(
        count_if("blocked"), count_if(~col("blocked"))
    ).first()

    def likelihood(in_class: Column, class_size: int) -> Column:
        weighted_count = F.sum(when(in_class, col("share")).otherwise(0)).cast("double")
        return weighted_count / class_size + smoothing / (n_blocked + n_allowed)

    prior, weight = -math.inf, lit(0)
    if n_blocked and n_allowed:
        ratio = likelihood(col("blocked"), n_blocked) / likelihood(
            ~col("blocked"), n_allowed
        )
        prior = math.log(n_blocked / n_allowed)
        weight = log(ratio)
    by_word = tokens.join(examples, "address").groupBy("word")
    return NaiveBayes(
        prior, materialize(by_word.agg(weight.cast(_DECIMAL_TYPE).alias("weight")))
    )


def classify_urls(
    pages: DataFrame,
    tokens: DataFrame,
    model: NaiveBayes,
    rules: Sequence[UrlRule] = (),
    key: str = "page_id",
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each input row.

    ``tokens`` is the output of ``tokenize_urls`` for ``pages``, and ``score`` is the model's
    probability that the URL should be blocked. The longest matching rule sets the verdict, with
    ties broken by rule order. If none matches, ``rule`` is null and a score above 0.5 blocks the
    URL. A URL with no known words, such as a null URL, is scored by the prior alone. Duplicate rows
    are preserved and get identical results.
    """
    weight_sums = (
        lookup_join(tokens, model.weights, ["word"], ["address"])
        .groupBy("address")
        .agg(F.sum("weight").cast("double").alias("evidence"))
    )
    urls = pages.select(exact_column(key).alias("key"), *split_url()).select(
        "*", _address_hash()
    )
    score = 1 / (1 + exp(-(zeroifnull("evidence") + model.prior)))
    rule = _match_longest_rule(rules)
    return lookup_join(
        urls, materialize(weight_sums), ["address"], ["key"], "left"
    ).select(
        col("key").alias(key),
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], when(score > 0.5, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        score.alias("score"),
    )


def _address_hash() -> Column:
    return unhex(sha2(concat("host", "path"), 256)).alias("address")


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(in_domain & col("path").startswith(rule.path), struct(*fields))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)


def _count(part: pa.RecordBatch) -> pa.Table:
    tokens = batches.tokenize_words(
        pc.replace_substring_regex(part["text"], "<[^<>]*>", " ")
    )
    normalized = pc.utf8_lower(pc.ascii_trim(tokens.vocabulary, string.punctuation))
    return pa.table({"word": normalized, "n": tokens.frequencies()}).filter(
        pc.utf8_is_alpha(normalized)
    )


def _segment_names(
    names: DataFrame, word_counts: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Segment each ``name`` into ``words``, looking up the costs of its substrings with a join."""
    word_counts = materialize(word_counts)
    total = word_counts.agg(F.sum("n")).first()[0] or 1
    min_count = when(col("word").isin(*known_words), total * _KNOWN_WORD_SHARE)
    cost = log(total / greatest("n", min_count))
    unknown_cost = math.log(max(total, 1 / _KNOWN_WORD_SHARE))

    def segment_batch(texts: pa.Array, lattices: pa.Array) -> pa.Array:
        words = [
            segment(
                name, {edge["word"]: edge["cost"] for edge in lattice}, unknown_cost
            )
            for name, lattice in zip(texts.to_pylist(), lattices.to_pylist())
        ]
        return pa.array(words, pa.list_(pa.string()))

    max_length = least(length("name") - col("start") + 1, lit(_MAX_WORD_LENGTH))
    substrings = (
        names.withColumn("start", explode(sequence(lit(1), length("name"))))
        .withColumn("length", explode(sequence(lit(1), max_length)))
        .select("name", substring("name", "start", "length").alias("word"))
    )
    lattice = collect_set(when(cost.isNotNull(), struct("word", cost.alias("cost"))))
    return (
        lookup_join(substrings, word_counts, ["word"], ["name"], "left")
        .groupBy("name")
        .agg(lattice.alias("lattice"))
        .select(
            "name",
            arrow_udf(segment_batch, "array<string>")("name", "lattice").alias("words"),
        )
    )
