"""Incremental secret scanning of all file versions, scanning each distinct text only once per rule.

A text (blob) is identified by its SHA-256, and a rule by a hash of its definition. The ledger records the
scanned (blob, rule) pairs and their findings, so later runs scan only pairs with a new blob or a new rule.
It stores offsets, never the secrets themselves. No Python runs on executors.

    <ledger>/findings/scan-<id>/*.parquet    blob, rule_version, start, end
    <ledger>/scanned/scan-<id>/*.parquet     blob, rule_versions
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimledger.functions.columns import pack
from dimledger.llm.documents import text_or_empty
from dimledger.llm.work import Workspace, broadcast_if_small, is_broadcastable, stored
from dimledger.sources.folders import Folder

_TABLE_SCHEMAS = {
    "findings": "blob binary, rule_version string, start int, end int",
    "scanned": "blob binary, rule_versions array<string>",
}
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression for one kind of secret; it must not match the empty string.

    Matches are leftmost and non-overlapping. Matches whose `group` is shorter than `min_length` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so any change to the rule triggers a rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("upper_hex", r"[0-9A-F]{32,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY-----)(?:[A-Za-z0-9+/=\s]*+-----END \1)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


class BlobLedger:
    """The findings of `rules` for all blobs scanned so far, persisted in a folder shared by all executors.

    Findings are written before their blobs are marked as scanned. A failure between the two writes, or a
    concurrent run, causes a redundant scan but does not affect results.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        if not rules:
            raise ValueError("a ledger needs at least one rule")
        self._spark = spark
        self._root = Folder.at(spark, location)
        self._rules = tuple(dict.fromkeys(rules))
        self._versions = F.lit([rule.version for rule in self._rules])

    def scan(self, docs_df: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's `keys` (such as path and revision), `blob` content hash and `findings`.

        A finding is the `(start, end, kind)` of a full match, in code points with an exclusive end.
        Findings are sorted by start, then by rule order. Null text is treated as empty and has no findings.
        Duplicate rows and null keys are preserved, and empty input gives empty output.
        """
        hashed_df = docs_df.select(pack(keys).alias("place"), _content_hash())
        joined_df = hashed_df.join(self._findings_by_blob(docs_df), "blob", "left")
        findings = F.coalesce("findings", F.array()).alias("findings")
        return joined_df.select(
            "place.*", F.lower(F.hex("blob")).alias("blob"), findings
        )

    def redact(
        self,
        docs_df: DataFrame,
        marker: str = "[REDACTED]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Replace each run of overlapping or adjacent findings with `marker`, keeping all rows and columns.

        If given, `length_column` is updated for redacted rows. All other rows, including those with null
        or empty text, are returned unchanged. Duplicate rows are preserved.
        """
        rows_df = docs_df.select(pack(docs_df.columns).alias("row"), _content_hash())
        row, findings = F.col("row"), F.col("findings")

        def update_field_if_matched(name: str, value: Column) -> Column:
            return row.withField(
                name, F.when(findings.isNull(), row[name]).otherwise(value)
            )

        rows_df = rows_df.join(self._findings_by_blob(docs_df), "blob", "left")
        rows_df = rows_df.withColumn(
            "row",
            update_field_if_matched(
                "text", _redact_findings(row["text"], findings, marker)
            ),
        )
        if length_column:
            length = F.length(row["text"]).cast(docs_df.schema[length_column].dataType)
            rows_df = rows_df.withColumn(
                "row", update_field_if_matched(length_column, length)
            )
        return rows_df.select("row.*")

    def update(self, docs_df: DataFrame) -> int:
        """Scan the (blob, rule) pairs not yet in the ledger and return the number of pairs scanned."""
        with Workspace(self._spark, "secret-scan") as workspace:
            return self._scan_unseen(
                docs_df,
                workspace.save(docs_df.select(_content_hash()).distinct()),
                workspace,
            )

    def _scan_unseen(
        self, docs_df: DataFrame, blobs_df: DataFrame, workspace: Workspace
    ) -> int:
        applied_rules = F.flatten(F.collect_set("rule_versions")).alias("done")
        scan_status_df = blobs_df.join(
            self._read("scanned", blobs_df).groupBy("blob").agg(applied_rules),
            "blob",
            "left",
        )
        pending_rules = F.array_except(
            self._versions, F.coalesce("done", F.array())
        ).alias("rule_versions")
        pending_df = workspace.save(
            scan_status_df.select("blob", pending_rules).filter(
                F.size("rule_versions") > 0
            )
        )
        n_pairs = pending_df.agg(F.sum(F.size("rule_versions"))).first()[0] or 0
        if n_pairs:
            texts_df = _prefilter_by_blobs(
                docs_df.select(_content_hash(), text_or_empty()), pending_df
            )
            self._append(
                "findings",
                _scan_for_secrets(
                    texts_df.dropDuplicates(["blob"]).join(pending_df, "blob"),
                    self._rules,
                ),
            )
            self._append("scanned", pending_df)
        return n_pairs

    def _findings_by_blob(self, docs_df: DataFrame) -> DataFrame:
        """Update the ledger and return the `findings` of each `blob` in `docs_df` that has any."""
        rule_rank = F.array_position(self._versions, F.col("rule_version")).cast("int")
        kinds = F.lit([rule.kind for rule in self._rules])
        findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
            lambda finding: finding.withField(
                "kind", F.element_at(kinds, finding["rank"])
            ).dropFields("rank"),
        )
        with Workspace(self._spark, "secret-scan") as workspace:
            blobs_df = workspace.save(docs_df.select(_content_hash()).distinct())
            self._scan_unseen(docs_df, blobs_df, workspace)
            active_findings_df = (
                self._read("findings", blobs_df)
                .withColumn("rank", rule_rank)
                .filter("rank > 0")
            )
            blob_findings_df = stored(
                active_findings_df.groupBy("blob").agg(findings.alias("findings")),
                "secret-findings",
            )
        return broadcast_if_small(
            blob_findings_df, _ENTRY_BYTES * (1 + F.size("findings"))
        )

    def _read(self, table: str, blobs_df: DataFrame) -> DataFrame:
        """Read a superset of the entries for `blobs_df`. A small batch scans a large ledger without shuffling it."""
        folder = (self._root / table).make()
        entries_df = self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            folder.uri, recursiveFileLookup=True
        )
        return (
            entries_df
            if is_broadcastable(entries_df, _ENTRY_BYTES)
            else _prefilter_by_blobs(entries_df, blobs_df)
        )

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.parquet((self._root / table).new_child("scan-").uri)


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _prefilter_by_blobs(df: DataFrame, blobs_df: DataFrame) -> DataFrame:
    """Filter `df` with a map-side semi join if the materialized `blobs_df` is small enough to broadcast."""
    return (
        df.join(F.broadcast(blobs_df.select("blob")), "blob", "left_semi")
        if is_broadcastable(blobs_df, _ENTRY_BYTES)
        else df
    )


def _scan_for_secrets(texts_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Locate matches by a running sum of gap and match lengths, since Spark's regex extraction returns no offsets."""
    matches = F.flatten(F.array(*map(_extract_matches, rules)))
    matches_df = texts_df.select("blob", F.inline(matches))
    running_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    findings_df = matches_df.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window).cast("int")
    ).filter("counts")
    return findings_df.select(
        "blob", "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )


def _extract_matches(rule: SecretRule) -> Column:
    """For each match of a pending rule, return its length, the preceding gap and whether it meets `min_length`."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part, i: F.struct(
            F.lit(rule.version).alias("rule_version"),
            i.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("counts"),
        ),
    )
    rule_applies = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return F.when(rule_applies, matches).otherwise(F.array())


def _redact_findings(text: Column, findings: Column, marker: str) -> Column:
    """Redact `text` by joining the gaps around its findings with `marker`.

    With starts and ends sorted independently, a gap exists exactly where the n-th end precedes the next start.
    """
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), 0)
    gap_ends = F.array_append(findings["start"], F.length(text))
    gaps = F.filter(
        F.arrays_zip(gap_starts.alias("first"), gap_ends.alias("end")),
        lambda gap, i: (gap["first"] < gap["end"]) | (i == 0) | (i == F.size(findings)),
    )

    def join_gaps(characters: Column) -> Column:
        fragments = F.transform(
            gaps,
            lambda gap: F.slice(
                characters, gap["first"] + 1, gap["end"] - gap["first"]
            ),
        )
        return F.array_join(
            F.transform(fragments, lambda fragment: F.array_join(fragment, "")), marker
        )

    # `substring` rescans from the start of the text on each call. Binding the character array once keeps this linear.
    return F.transform(F.array(F.split(text, "")), join_gaps)[0]
