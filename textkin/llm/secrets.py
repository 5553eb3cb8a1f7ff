"""Detect secrets in every version of every file, with a scan cache to avoid rescanning content.

Each text (blob) is identified by its SHA-256 and each rule by a hash of its definition. The cache
records which rule versions each blob was scanned with and the match offsets, never the secret.
A run scans only the uncached (blob, rule version) pairs, and joins the findings back to all rows
with the same content. Everything is Spark SQL; no Python runs on the executors.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from textkin import storage
from textkin.llm.batches import sanitize_text
from textkin.llm.selection import merge_spans, split_by_bitmap_filter
from textkin.operators import skew


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost matches count if ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever any field does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the published formats of private keys, service tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}+:[^\s/@]{3,128}+@"),
)

_ENTRY_SCHEMA = (
    "blob binary, rules array<string>, findings array<struct<"
    "rule: string, start: long, end: long, byte_start: long, byte_end: long>>"
)


def _content_hash(text: Column) -> Column:
    return unhex(sha2(sanitize_text(text), 256)).alias("blob")


class CachedSecretScanner:
    """Scans DataFrames with a ``text`` column for secrets and caches the results in ``folder``.

    Without a folder, the cache lasts for the lifetime of the application. Entries are
    self-contained, so an interrupted or retried append is safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = RULES,
    ):
        if not rules:
            raise ValueError("there must be a rule")
        self.spark = spark
        self.rules = tuple(dict.fromkeys(rules))
        self.folder = folder or storage.create_temp_folder(spark, "secret-ledger")
        storage.make_folder(spark, self.folder)

    def entries(self) -> DataFrame:
        """Read the cache as ``blob, rules, findings``, with one row per scan of a blob."""
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.folder)

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keys``, such as a path and a revision, with its ``findings``.

        Findings are ``kind, start, end`` in code points (end exclusive), sorted by start and then
        by rule order. A span covers the rule's full match. Null and empty texts have no findings.
        Keys may be null or duplicated: each input row produces one output row.
        """
        keyed = versions.select(
            struct(*keys).alias("keys"), _content_hash(versions["text"])
        )
        blob_refs = storage.stored(keyed)
        blob_findings = self._findings(blob_refs, versions)
        joined = skew.lookup(
            blob_refs, blob_findings, "blob", small=skew.measure(blob_findings).is_small
        )
        findings = transform(
            "findings", lambda finding: finding.dropFields("byte_start", "byte_end")
        )
        return joined.select("keys.*", coalesce(findings, array()).alias("findings"))

    def redact(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        mask: str = "[SECRET]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Return all rows and columns, replacing each merged span of findings with ``mask``.

        If ``length_column`` is given, it is updated to the new character count for redacted rows.
        Rows without findings, including those with null text, are unchanged.
        """
        ref_columns = xxhash64(*keys).alias("keys"), _content_hash(versions["text"])
        blob_refs = storage.stored(versions.select(*ref_columns))
        blob_findings = self._findings(blob_refs, versions)
        rows = versions.select(*ref_columns, struct(versions["*"]).alias("row"))
        clean, candidates = split_by_bitmap_filter(
            rows, rows["blob"], blob_findings.select("blob")
        )
        joined = skew.lookup(candidates, blob_findings, "blob", origin=blob_refs)

        has_findings = col("findings").isNotNull()
        spans = merge_spans(col("findings.byte_start"), col("findings.byte_end"))
        # Binary values allow direct access by offset, whereas strings are scanned from the start.
        text_bytes = when(has_findings, sanitize_text(col("row.text")).cast("binary"))
        joined = joined.select(
            "*", spans.alias("spans"), skew.evaluate_once(text_bytes).alias("data")
        )
        clean_segments = zip_with(
            array_prepend("spans.end", lit(0).cast("long")),
            array_append("spans.start", length("data").cast("long")),
            lambda start, end: substring("data", start + 1, end - start).cast("string"),
        )
        masked = when(has_findings, array_join(clean_segments, mask))
        updates = {"text": col("masked"), length_column: length("masked")}

        def build_output_column(name: str) -> Column:
            original = col("row")[name]
            return (
                coalesce(updates[name], original) if name in updates else original
            ).alias(name)

        joined = joined.select("row", masked.alias("masked")).select(
            *map(build_output_column, versions.columns)
        )
        return clean.select("row.*").union(joined)

    def _findings(self, blob_refs: DataFrame, versions: DataFrame) -> DataFrame:
        self._scan_unseen(blob_refs, versions)
        return storage.stored(self._current_findings(blob_refs))

    def _entries_about(self, blob_refs: DataFrame) -> DataFrame:
        """Prefilter the cache to these blobs so that a small run avoids shuffling a large cache.

        The result may also include entries for other blobs.
        """
        entries = self.entries()
        if entries.count() <= blob_refs.count():
            return entries
        _, candidates = split_by_bitmap_filter(
            entries, entries["blob"], blob_refs.select("blob")
        )
        return candidates

    def _scan_unseen(self, blob_refs: DataFrame, versions: DataFrame) -> None:
        entries = self._entries_about(blob_refs)
        scanned = entries.groupBy("blob").agg(
            flatten(collect_set("rules")).alias("seen")
        )
        active_rules = lit([rule.version for rule in self.rules])
        pending_rules = array_except(active_rules, coalesce("seen", array())).alias(
            "rules"
        )
        blob_counts = blob_refs.groupBy("blob").count().join(scanned, "blob", "left")
        scan_status = storage.stored(blob_counts.select("blob", "count", pending_rules))
        pending = scan_status.filter("size(rules) > 0").drop("count")
        pending_size = skew.measure(pending)
        if not pending_size.rows:
            return
        texts = versions.select(
            _content_hash(versions["text"]),
            sanitize_text(versions["text"]).alias("text"),
        )
        # Duplicates are dropped map-side, so a blob shared by many paths does not become a hot key.
        if pending_size.is_small:
            blobs = texts.join(pending.hint("broadcast"), "blob").dropDuplicates(
                ["blob"]
            )
        else:
            # New blobs that appear in only one row are scanned without shuffling their text.
            duplicated_or_cached = scan_status.filter(
                f"count > 1 OR size(rules) < {len(self.rules)}"
            )
            new_unique, remaining = split_by_bitmap_filter(
                texts, texts["blob"], duplicated_or_cached.select("blob")
            )
            remaining = remaining.dropDuplicates(["blob"]).join(
                pending.hint("shuffle_hash"), "blob"
            )
            blobs = new_unique.withColumn("rules", active_rules).unionByName(remaining)
        _scan_blobs(blobs, self.rules).write.parquet(self.folder, mode="append")

    def _current_findings(self, blob_refs: DataFrame) -> DataFrame:
        """Return ``blob, findings`` for blobs with at least one finding from an active rule."""
        rule_no = array_position(
            lit([rule.version for rule in self.rules]), col("rule")
        )
        kind = get(lit([rule.kind for rule in self.rules]), col("rule_no") - 1)
        finding = struct(kind.alias("kind"), "start", "end", "byte_start", "byte_end")
        sorted_findings = sort_array(
            collect_set(struct("start", "rule_no", finding.alias("found")))
        )
        return (
            self._entries_about(blob_refs)
            .select("blob", inline("findings"))
            .withColumn("rule_no", rule_no.cast("int"))
            .filter("rule_no > 0")
            .groupBy("blob")
            .agg(sorted_findings["found"].alias("findings"))
        )


def _matches(rule: SecretRule) -> Column:
    """For a pending rule, return each match's size and its end relative to the previous end."""
    text, pattern = col("text"), lit(rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        matches.alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def measure_match(part: Column) -> Column:
        gap_and_match = concat(part["gap"], part["match"])
        return struct(
            lit(rule.version).alias("rule"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
            length(part["match"]).alias("size"),
            octet_length(part["match"]).alias("byte_size"),
            length(gap_and_match).alias("step"),
            octet_length(gap_and_match).alias("byte_step"),
        )

    is_pending = array_contains("rules", rule.version)
    return when(is_pending & text.rlike(rule.pattern), transform(parts, measure_match))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan ``blob, text, rules`` rows into cache entries, using a running sum for match offsets."""
    matches = flatten(array_compact(array(*map(_matches, rules))))
    running_window = Window.partitionBy("blob", "rule").orderBy("place")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    finding = expr(
        "struct(rule, `end` - size AS start, `end`, byte_end - byte_size AS byte_start, byte_end)"
    )
    return (
        blobs.select("blob", "rules", posexplode_outer(matches).alias("place", "match"))
        .select("blob", "rules", "place", "match.*")
        .withColumn("end", F.sum("step").over(running_window))
        .withColumn("byte_end", F.sum("byte_step").over(running_window))
        .groupBy("blob", "rules")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
    )
