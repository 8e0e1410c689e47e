"""Resolve "304 Not Modified" revisit records in a web archive to their original responses.

When a page hasn't changed, a crawler stores only the 304 response. The payload comes from the
latest earlier full response for the same URL, provided their validators match. The headers are that
response's headers, updated by the 304 (RFC 9111, sections 3.2 and 4.3.4).
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from hingeworks.llm.ordering import with_running_aggregates
from hingeworks.operators.joins import lookup_join
from hingeworks.storage.scratch import stage

# Headers that a 304 can't update: they are connection-specific or describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Query parameters used only for traffic attribution.
TRACKING_PARAMETER = r"(?i)\A(utm_[^=]*|gclid|fbclid|msclkid)(=|\z)"

_ABSOLUTE_URL_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*+://\S++\z"
_UNRESERVED = string.ascii_letters + string.digits + "-._~"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it lacks a scheme or host.

    Lowercases the scheme and host, normalizes percent-encoding, resolves dot segments and sorts the
    query parameters. Drops the user info, default port, tracking parameters and fragment.
    """
    without_fragment = substring_index(trim(url), "#", 1)
    base_url = substring_index(without_fragment, "?", 1)
    raw_origin = substring_index(base_url, "/", 3)
    path = _normalize_percent_encoding(substr(base_url, length(raw_origin) + 2))
    query = substr(without_fragment, length(base_url) + 2)

    origin = regexp_replace(lower(raw_origin), "//.*@", "//")
    origin = regexp_replace(origin, r"\A(?:(http://.*):80|(https://.*):443)\z", "$1$2")
    params = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    sorted_query = when(
        query != "", nullif(array_join(sort_array(params), "&"), lit(""))
    )
    location = concat(origin, _remove_dot_segments(concat(lit("/"), path)))
    return when(
        raw_origin.rlike(_ABSOLUTE_URL_PATTERN), concat_ws("?", location, sorted_query)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``warc.parse_records``.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``.
    ``original_id`` and ``original_captured_at`` identify the latest strictly earlier complete 200
    response, with ties broken by the greatest record id. ``outcome`` is one of:

    - ``validated``: the ETags match or, if either is missing, the Last-Modified dates do.
    - ``unverified``: the two records have no validator type in common.
    - ``validator_mismatch``: the page changed in a capture that is missing from the input.
    - ``no_original``: there is no such response.
    - ``unusable``: the revisit lacks a valid URL or date.

    The first two outcomes include the merged ``headers`` and the original's ``payload``. Duplicate
    revisits are preserved, duplicate responses count once, and other columns are ignored.

    The as-of join is a running maximum over range-sorted narrow rows, so it tolerates URL skew.
    Records are parsed once, payloads are shuffled once, and frequently revisited originals are
    salted.
    """
    is_original = (col("kind") == "response") & (col("status") == 200) & col("complete")
    not_modified = col("profile").rlike("server-not-modified>?$")
    is_revisit = (col("kind") == "revisit") & coalesce(
        not_modified, col("status") == 304
    )
    captures = stage(
        records.filter(is_original | is_revisit).select(
            "record_id",
            "url",
            canonical_url(col("url")).alias("canonical_url"),
            "captured_at",
            (col("kind") == "response").alias("is_original"),
            monotonically_increasing_id().alias("row"),
            "headers",
            "payload",
        ),
        "captures",
    )

    has_url_and_date = isnotnull("canonical_url") & isnotnull("captured_at")
    revisits = with_running_aggregates(
        captures.drop("payload").withColumn(
            "headers", expr("if(is_original, NULL, headers)")
        ),
        ["canonical_url"],
        ["captured_at", "is_original", "row"],
        F.max,
        latest=when(
            has_url_and_date & col("is_original"),
            struct("captured_at", "record_id", "row"),
        ),
    )
    revisits = revisits.filter("NOT is_original").withColumn(
        "original", col("latest.row")
    )
    revisits = stage(revisits, "revisits")

    originals = captures.filter("is_original")
    originals = originals.selectExpr("row AS original", "headers AS stored", "payload")
    matched = lookup_join(
        revisits.filter(isnotnull("original")), originals, ["original"], ["row"]
    )
    joined = matched.unionByName(
        revisits.filter(isnull("original")), allowMissingColumns=True
    )

    old_headers = col("stored")
    new_headers = coalesce("headers", array())
    validators_match = _validators_agree(old_headers, new_headers)
    outcome = (
        when(~has_url_and_date, "unusable")
        .when(isnull("original"), "no_original")
        .when(validators_match.isNull(), "unverified")
        .when(validators_match, "validated")
        .otherwise("validator_mismatch")
    )
    is_resolved = col("outcome").isin("validated", "unverified")
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        col("latest.record_id").alias("original_id"),
        col("latest.captured_at").alias("original_captured_at"),
        when(is_resolved, _merge_headers(old_headers, new_headers)).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _validators_agree(old_headers: Column, new_headers: Column) -> Column:
    """Return whether the validators match, or null if they can't be compared.

    A strong ETag in the 304 matches only the same strong ETag.
    """
    old_etag, new_etag = (
        get(_get_header_values(headers, "etag"), 0)
        for headers in (old_headers, new_headers)
    )
    old_date, new_date = (
        get(_get_header_values(headers, "last-modified"), 0)
        for headers in (old_headers, new_headers)
    )
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    return coalesce(etags_match, new_date == old_date)


def _merge_headers(old_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers the 304 doesn't override, followed by its allowed updates."""
    hop_by_hop = split(
        lower(array_join(_get_header_values(new_headers, "connection"), ",")),
        r"\s*,\s*",
    )

    def is_updatable(header: Column) -> Column:
        name = lower(header["name"])
        return ~name.isin(*PROTECTED_HEADERS) & ~array_contains(hop_by_hop, name)

    def merge(updates: Column) -> Column:
        def is_retained(old: Column) -> Column:
            return forall(updates, lambda new: lower(new["name"]) != lower(old["name"]))

        return concat(F.filter(old_headers, is_retained), updates)

    return transform(array(F.filter(new_headers, is_updatable)), merge)[0]


def _normalize_percent_encoding(component: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_escape(token: Column) -> Column:
        escape = upper(substring(token, 1, 3))
        character = char(conv(substring(token, 2, 2), 16, 10).cast("long"))
        replacement = when(contains(lit(_UNRESERVED), character), character).otherwise(
            escape
        )
        normalized = concat(replacement, substr(token, lit(4)))
        return when(token.rlike(r"\A%\p{XDigit}{2}"), normalized).otherwise(token)

    normalized = array_join(transform(split(component, "(?=%)"), normalize_escape), "")
    return when(component.contains("%"), normalized).otherwise(component)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    padded_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    resolved = aggregate(
        split(substr(padded_path, lit(2)), "/"), lit(""), apply_segment
    )
    return when(path.contains("/."), resolved).otherwise(path)
