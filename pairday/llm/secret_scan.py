"""Incremental secret scanning across all versions of a text corpus.

Each text is a blob, content-addressed by its SHA-256. A ledger records the rule versions each blob
was scanned with and the resulting findings. A run scans only the (blob, rule version) pairs missing
from the ledger, then joins the findings back to every path that references the blob. The ledger
stores offsets, never the secrets themselves. Everything runs as Spark SQL expressions.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pairday.functions.expressions import bind
from pairday.llm.documents import exact_column, clean_text_column
from pairday.operators.skew import salted_join
from pairday.sinks.tables import read_parquet, write_once
from pairday.storage import materialize

_LEDGER_SCHEMA = (
    "blob string, rule_versions array<long>, "
    "findings array<struct<rule_version: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class Rule:
    """Detects one ``kind`` of secret as the leftmost non-overlapping matches of a Java ``pattern``.

    A match whose capture ``group`` is shorter than ``min_length`` is discarded, but still consumes
    its input. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> int:
        """A 64-bit hash of the rule definition, which changes whenever the rule does."""
        definition = repr((self.kind, self.pattern, self.min_length, self.group))
        return int.from_bytes(
            hashlib.sha256(definition.encode()).digest()[:8], signed=True
        )


# Credential assignments, cloud access key IDs and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]{24,}"),
)
# The base rules plus the published formats of other common credentials.
STANDARD_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"),
    Rule("service_token", r"(?:gh[oprsu]_|xox[abprs]-|sk_live_|AIza)[\w-]{20,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


@dataclass(frozen=True)
class ScanLedger:
    """An append-only Parquet table of scan results. Each run commits with a single rename."""

    path: str

    def entries(self, spark: SparkSession) -> DataFrame:
        """Read the applied ``rule_versions`` and their ``findings`` for each run and ``blob``."""
        return read_parquet(spark, [self.path], _LEDGER_SCHEMA)

    def add(self, entries: DataFrame) -> None:
        """Atomically append ``entries`` to the ledger."""
        write_once(entries, self.path, f"run=r{uuid.uuid4().hex}")


def scan_secrets(
    versions: DataFrame,
    ledger: ScanLedger,
    rules: Sequence[Rule] = STANDARD_RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan the ``text`` of ``versions``, update ``ledger`` and return the findings for every row.

    The result has a ``path`` struct of the named columns (e.g. repository, file and commit), the
    content hash ``blob``, and ``findings``. Each finding has a ``kind``, ``start`` and ``end``
    (code points, end exclusive); they are sorted by start, then by position in ``rules``. Null text
    is treated as the empty blob and has no findings. Findings from rules no longer in ``rules``
    stay in the ledger but are not returned.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("a scan needs one or more rules, each of its own kind")
    hashed_texts = versions.select(
        struct(*map(exact_column, path)).alias("path"),
        sha2(clean_text_column(), 256).alias("blob"),
        clean_text_column(),
    ).withColumn("holder", xxhash64("path"))
    paths = materialize(hashed_texts.drop("text"))

    unscanned = materialize(_find_unscanned_blobs(paths, ledger, rules))
    if not unscanned.isEmpty():
        # Take each blob's text from a single path so duplicates never pile up in one task.
        ledger.add(_scan_blobs(hashed_texts.join(unscanned, ["blob", "holder"]), rules))

    findings = _get_current_findings(ledger.entries(versions.sparkSession), rules)
    return salted_join(paths, findings, ["blob"], ["holder"], "left").select(
        "path", "blob", coalesce("findings", array()).alias("findings")
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return array(*(lit(rule.version).cast("long") for rule in rules))


def _find_unscanned_blobs(
    paths: DataFrame, ledger: ScanLedger, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs that need scanning, each with its missing rule versions and one path hash."""
    scanned_versions = flatten(collect_set("rule_versions")).alias("seen")
    missing_versions = array_except(_rule_versions(rules), coalesce("seen", array()))
    return (
        paths.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(
            ledger.entries(paths.sparkSession).groupBy("blob").agg(scanned_versions),
            "blob",
            "left",
        )
        .select("blob", "holder", missing_versions.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the length of each match and its preceding gap, or null if the rule already ran."""
    text, pattern = col("text"), lit(rule.pattern)

    def measure_match(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).cast("long").alias("rule_version"),
            index.alias("place"),
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["group"]) >= rule.min_length).alias("counts"),
        )

    def measure_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        groups = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        zipped = arrays_zip(
            gaps.alias("gap"), matches.alias("whole"), groups.alias("group")
        )
        return when(size(matches) > 0, transform(zipped, measure_match))

    needs_scan = array_contains("rule_versions", lit(rule.version).cast("long"))
    return when(needs_scan, bind(regexp_extract_all(text, pattern, 0), measure_matches))


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan ``blobs`` into ledger entries. End offsets are running sums of gap and match lengths."""
    matches = flatten(array_compact(array(*map(_match_lengths, rules)))).alias(
        "matches"
    )
    running_window = Window.partitionBy("blob", "rule_version").orderBy("place")
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return (
        blobs.select("blob", "rule_versions", matches)
        .dropDuplicates(["blob"])
        .select("blob", "rule_versions", inline_outer("matches"))
        .withColumn("end", F.sum(col("gap") + col("length")).over(running_window))
        .groupBy("blob", "rule_versions")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
    )


def _get_current_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the findings of ``rules`` for each blob that has any, deduplicated across runs."""
    kinds = lit([rule.kind for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding["rule"]).alias("kind")
        return struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    rule_position = array_position(_rule_versions(rules), col("rule_version"))
    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
    return (
        entries.select("blob", inline("findings"))
        .withColumn("rule", rule_position.cast("int"))
        .filter("rule > 0")
        .groupBy("blob")
        .agg(transform(sorted_findings, resolve_kind).alias("findings"))
    )
