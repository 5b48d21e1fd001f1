"""Incremental secret scanning over a version history. Each blob is scanned once per rule version.

The ledger is a directory with one Parquet table per run. Each row records a blob's SHA-256 content
hash, the rule versions applied to it, and the match offsets. The secrets themselves are never
stored. The ledger is append-only, and incomplete runs are ignored.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.llm.frames import (
    fits_broadcast,
    quoted_col,
    materialize,
    clean_text_col,
    workspace,
)
from propensa.sources.files import complete_partitions, mark_complete

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost and non-overlapping. A match is reported if its capture ``group`` has at
    least ``min_length`` characters. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition. Editing a rule triggers a rescan of the full history."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def scan_secrets(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger in ``ledger_dir`` and return the secrets found in each version.

    ``path_cols`` locate a version, for example by repository, commit and file. Each input row is
    returned as those columns plus ``secrets``: an array of (kind, start, end), sorted by start and
    then by rule order. Offsets are in code points, and the end is exclusive.

    A null text is treated as the empty blob, which has no secrets. Texts are never truncated.
    Findings are joined on content hash, so rows with null or duplicate paths and duplicate rows
    all get their findings. Other columns are ignored, and empty input gives an empty result.
    """
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise ValueError("At least one rule is needed, and none may be given twice.")
    spark = versions.sparkSession
    text = clean_text_col(text_col)
    blob_hash = F.unhex(F.sha2(text, 256)).alias("blob")
    path_exprs = [
        quoted_col(name).alias(f"path_{index}") for index, name in enumerate(path_cols)
    ]
    paths = materialize(versions.select(*path_exprs, blob_hash))

    with workspace(spark) as store:
        unscanned = store(
            _find_unscanned_pairs(paths, read_ledger(spark, ledger_dir), rules)
        )
        if not unscanned.isEmpty():
            blobs = _get_unscanned_blobs(
                versions.select(blob_hash, text.alias("text")), unscanned
            )
            run_dir = f"{ledger_dir}/run={uuid.uuid4().hex}"
            _scan_blobs(blobs, rules).write.parquet(run_dir)
            mark_complete(spark, run_dir)

    secrets = materialize(_secrets_by_blob(read_ledger(spark, ledger_dir), rules))
    return paths.join(secrets, "blob", "left").select(
        *(F.col(f"path_{index}").alias(name) for index, name in enumerate(path_cols)),
        F.coalesce("secrets", F.array()).alias("secrets"),
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger rows of all completed runs."""
    run_dirs = [
        f"{ledger_dir}/run={run}"
        for run in complete_partitions(spark, ledger_dir, "run")
    ]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*run_dirs)


def _find_unscanned_pairs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs that need scanning, each with the rule versions not yet applied to it."""
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    required = F.lit([rule.version for rule in rules])
    missing = F.array_except(required, F.coalesce("seen", F.array())).alias(
        "rule_versions"
    )
    blobs = paths.select("blob").distinct().join(scanned, "blob", "left")
    return blobs.select("blob", missing).where(F.size("rule_versions") > 0)


def _get_unscanned_blobs(texts: DataFrame, unscanned: DataFrame) -> DataFrame:
    """Return one row per unscanned blob. For small increments, only new texts are shuffled."""
    if fits_broadcast(unscanned, F.length("blob")):
        texts = texts.join(F.broadcast(unscanned.select("blob")), "blob", "left_semi")
    return texts.dropDuplicates(["blob"]).join(unscanned, "blob")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs and return ledger rows. End offsets are running sums of gap and match lengths."""
    segments = F.flatten(F.array_compact(F.array(*map(_match_and_gap_lengths, rules))))
    running_window = Window.partitionBy("blob", "rule_version").orderBy("step")
    end = F.sum(F.col("gap") + F.col("length")).over(running_window)
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        blobs.select("blob", "rule_versions", F.inline_outer(segments))
        .withColumn("end", end)
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
    )


def _match_and_gap_lengths(rule: SecretRule) -> Column:
    """Return the length of each match and its preceding gap, or null if skipped or unmatched."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("step"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            (F.length(segment["value"]) >= rule.min_length).alias("counts"),
        )

    needs_scan = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return F.when(needs_scan, F.transform(segments, measure_segment))


def _secrets_by_blob(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Group findings for ``rules`` by blob. Retired versions stay in the ledger but are ignored."""
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])

    def to_secret(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["rank"]).alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))
    return (
        ledger.select("blob", F.inline("findings"))
        .withColumn("rank", rank.cast("int"))
        .where(F.col("rank") > 0)
        .groupBy("blob")
        .agg(F.transform(sorted_findings, to_secret).alias("secrets"))
    )
