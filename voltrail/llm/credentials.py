"""Detect secrets and link related credential components using only Spark SQL functions.

Strong matches are reported on their own. Weak matches, such as a username, address or short
password, are usually harmless and only matter near a complementary component. All candidates are
converted to intervals, and a weak one is reported if an interval join finds its complement in the
same scope.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from voltrail.llm.documents import (
    document_key,
    evaluate_once,
    sanitized_text,
    with_joined_results,
)
from voltrail.session import truncate_lineage


class CredentialRule(NamedTuple):
    """A detection rule. Secrets are linked with identifiers or endpoints, and vice versa.

    A match is strong, and reported on its own, if it also matches the ``telling`` regex.
    """

    name: str
    is_secret: bool
    pattern: str
    telling: str | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_SECRET_NAME_PATTERN = "(?i)(?:password|passwd|secret|token|api_?key)"

# Rule order breaks ties between findings with the same start offset.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        True,
        f"{_SECRET_NAME_PATTERN}{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        f"^{_SECRET_NAME_PATTERN}{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{8}}",
    ),
    CredentialRule("access", False, "AKIA[A-Z0-9]{12,}", "^"),
    CredentialRule("hex", True, "[0-9a-f]{32,}", "^"),
    CredentialRule(
        "key",
        True,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])(?<![0-9a-f]{40})",
    ),
    CredentialRule(
        "pass",
        True,
        rf"(?i)(?<![a-z])(?:pwd|pass|passphrase|access_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
    ),
    CredentialRule(
        "user",
        False,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|client_?id){_ASSIGNMENT_PATTERN}[\w.@+-]+",
    ),
    CredentialRule("url", False, r"(?<![a-z])[a-z]{2,12}+://[^\s\"'<>]*[\w/]"),
    CredentialRule(
        "host",
        False,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?!://)",
    ),
)

# A blank line ends a scope. It is matched like a rule, using the index after the last rule.
_SCOPE_END_PATTERN = r"\n[\x20\t\r]*\n"

_PROXIMITY_KEYS = ("key", "scope", "stretch")
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, linked boolean>>"


def find_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Add a ``secrets`` array of spans with ``kind``, ``start``, ``end`` and ``linked`` fields.

    Each span covers a full match, using zero-based code point offsets with an exclusive end.
    Matches of one rule are leftmost and non-overlapping; matches of different rules may overlap.
    ``linked`` marks weak matches, which have a non-overlapping complement in the same paragraph
    within ``max_distance`` code points. Spans are sorted by start, then in ``CREDENTIAL_RULES``
    order, and never include the secret value.

    Results depend only on a row's own text, not its ID. Null or empty text yields an empty array.
    """
    candidates = _find_candidates(docs)
    findings = candidates.filter("telling").unionByName(
        _find_linked_candidates(candidates, max_distance)
    )
    span = struct("start", "kind", "end", (~col("telling")).alias("linked"))
    spans_by_key = findings.groupBy("key").agg(
        sort_array(collect_set(span)).alias("found")
    )
    rule_names = array(*(lit(rule.name) for rule in CREDENTIAL_RULES))

    def build_result(raw_spans: Column) -> Column:
        spans = transform(
            raw_spans, lambda s: struct(rule_names[s.kind], s.start, s.end, s.linked)
        )
        return struct(coalesce(spans.cast(_SPANS_SCHEMA), array()).alias("secrets"))

    return with_joined_results(docs, document_key(), spans_by_key, build_result)


def _extract_match_offsets(
    text: Column, rule_index: int, pattern: str, strong_pattern: str | None
) -> Column:
    """Return each match's length and its end offset relative to the previous match's end."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        return struct(
            lit(rule_index).alias("kind"),
            length(match).alias("length"),
            (length(gap) + length(match)).alias("step"),
            (match.rlike(strong_pattern) if strong_pattern else lit(False)).alias(
                "telling"
            ),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        return when(
            size(matches) > 0, zip_with(matches, gaps, build_match_struct)
        ).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), build_match_array)


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return each distinct document's candidate matches as intervals with a ``scope`` index."""

    def extract_matches(text: Column) -> Column:
        rule_matches = [
            _extract_match_offsets(text, i, rule.pattern, rule.telling)
            for i, rule in enumerate(CREDENTIAL_RULES)
        ]
        scope_ends = _extract_match_offsets(
            text, len(CREDENTIAL_RULES), _SCOPE_END_PATTERN, None
        )
        return evaluate_once(
            concat(*rule_matches),
            lambda arr: when(size(arr) > 0, concat(arr, scope_ends)),
        )

    # Use an outer generator so Spark doesn't re-evaluate every regex to filter out empty arrays.
    matches = posexplode_outer(evaluate_once(sanitized_text(), extract_matches)).alias(
        "place", "match"
    )
    match_rows = docs.select(document_key().alias("key"), matches).dropna()
    match_rows = (
        match_rows.select("key", "place", "match.*").distinct().repartition("key")
    )

    rule_window = Window.partitionBy("key", "kind").orderBy("place")
    document_window = Window.partitionBy("key").orderBy("end")
    is_secret = array(*(lit(rule.is_secret) for rule in CREDENTIAL_RULES))[col("kind")]
    with_offsets = match_rows.withColumn("end", F.sum("step").over(rule_window))
    with_scopes = with_offsets.withColumn(
        "scope", count_if(col("kind") == len(CREDENTIAL_RULES)).over(document_window)
    )
    candidates = with_scopes.filter(col("kind") < len(CREDENTIAL_RULES)).select(
        *["key", "scope", "kind", "telling", "end"],
        (col("end") - col("length")).alias("start"),
        is_secret.alias("is_secret"),
    )
    return truncate_lineage(candidates)


def _find_linked_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return weak candidates with a complement within ``max_distance``. May contain duplicates.

    Non-overlapping intervals are closest at their endpoints, so candidates are binned by start and
    end offset and joined on the same or adjacent bins. Bins are narrow enough to hold only a few
    candidates each.
    """
    endpoint_bins = array(
        expr(f"start div {max_distance + 1}"), expr(f"end div {max_distance + 1}")
    )
    binned = candidates.withColumn("stretch", explode(array_distinct(endpoint_bins)))
    nearby_bins = explode(sequence(col("stretch") - 1, col("stretch") + 1))
    weak = binned.filter(~col("telling"))
    other = binned.withColumn("stretch", nearby_bins)
    key_conditions = [
        col(f"weak.{name}") == col(f"other.{name}") for name in _PROXIMITY_KEYS
    ]
    gap = expr("greatest(weak.start - other.end, other.start - weak.end)")
    link_conditions = [
        col("weak.is_secret") != col("other.is_secret"),
        gap.between(0, max_distance),
    ]
    linked = weak.alias("weak").join(
        other.alias("other"), key_conditions + link_conditions, "left_semi"
    )
    return linked.drop("stretch")
