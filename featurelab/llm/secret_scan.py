"""Detect and redact credentials in documents using only built-in Spark functions.

Each rule's pattern is compiled into a Boolean trigram query. The trigram index selects the
candidate documents that satisfy it, and the regex runs only on those. A rule without required
trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.expressions import bind_once, prefix_scan, unique_column_name
from featurelab.llm.trigram_index import build_index, mark_candidates
from featurelab.llm.trigram_query import build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match whose capture ``group`` is shorter than
    ``min_length`` is discarded and not retried at a later offset.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s:/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end)`` sorted by start and then rule order.

    Offsets are zero-based code point positions with exclusive ends. Spans of different kinds may
    overlap, and null or empty text has no spans. Each row is matched on its own text, even if its
    id is null or duplicated. An existing ``spans`` column is overwritten. ``index`` is a
    precomputed ``build_index(docs)``.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    flags_col = unique_column_name(docs, "candidate")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    flagged_df = mark_candidates(
        docs, build_index(docs) if index is None else index, queries, flags_col
    )

    text = F.col("text").cast("string")
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    matches_by_rule = (
        F.when(
            F.col(flags_col)[i] & text.rlike(rule.pattern),
            _split_on_matches(text, rule, i),
        )
        for i, rule in enumerate(rules)
    )
    spans = F.transform(
        F.sort_array(
            F.flatten(
                F.transform(
                    F.array_compact(F.array(*matches_by_rule)), _matches_to_spans
                )
            )
        ),
        lambda span: F.struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return flagged_df.withColumn("spans", spans).drop(flags_col)


def redact_documents(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Redact secrets in the ``text`` column of every row.

    ``n_chars``, if present, is recomputed for redacted rows. All other columns are unchanged, and
    null text stays null.
    """
    spans_df = find_secrets(
        docs.select("doc_id", "text", F.struct("*").alias("row")), rules
    )
    redacted_df = spans_df.withColumn("masked", redact(F.col("text"), F.col("spans")))
    row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("masked")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return redacted_df.select(row.alias("row")).select("row.*")


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each span in ``text`` with ``mask``, merging overlapping spans."""

    def mask_spans(found: Column, characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            segment = F.concat(slice_text(prev_end, span["start"]), F.lit(mask))
            return F.when(span["start"] >= prev_end, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(found, build_segment), ""), suffix)

    def redact_text(found: Column) -> Column:
        max_ends = prefix_scan(found["end"], lambda a, b: F.greatest(a, b))
        result = bind_once(
            F.split(text, ""),
            lambda characters: bind_once(
                max_ends, lambda ends: mask_spans(found, characters, ends)
            ),
        )
        return F.when(F.size(found) > 0, result).otherwise(text)

    return bind_once(spans, redact_text)


def _split_on_matches(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Split the text into a rule's matches and the gaps around them."""
    return F.struct(
        F.lit(rule_idx).alias("rule"),
        F.lit(rule.min_length).alias("min_length"),
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("matches"),
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("groups"),
        F.split(text, rule.pattern).alias("gaps"),
    )


def _matches_to_spans(found: Column) -> Column:
    """Convert ``_split_on_matches`` output to spans, dropping matches whose group is too short.

    Offsets are cumulative sums of the gap and match lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(
            start.alias("start"), found["rule"].alias("rule"), end.alias("end")
        )

    matches = found["matches"]
    lengths = F.transform(
        matches, lambda match, i: F.length(found["gaps"][i]) + F.length(match)
    )
    spans = F.zip_with(matches, prefix_scan(lengths, lambda a, b: a + b), build_span)
    return F.filter(
        spans, lambda _, i: F.length(found["groups"][i]) >= found["min_length"]
    )
