"""Resolve a web archive's "not modified" revisit records to their original content.

When a server reports that a page is unchanged, the crawler stores only the response headers. Each
such revisit is matched to the latest prior full response by an as-of join on canonical URL. If
their validators match, the revisit inherits that response's payload, with headers updated according
to HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join never sorts all captures of a URL in one task. Captures are aggregated to one row per
timestamp and sorted within hourly buckets; only one row per bucket is sorted across buckets.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.frames import store
from tillsight.llm.warc import canonical_url, header_value

# Headers that a "not modified" response may update. Excludes hop-by-hop headers and those that
# describe the stored payload, such as its length and encoding.
REFRESHED_HEADERS = frozenset(
    "age cache-control content-location date etag expires last-modified vary".split()
)
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
PERIOD_SECONDS = 3600


def resolve_revisits(
    records: DataFrame,
    refreshed_headers: Collection[str] = REFRESHED_HEADERS,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Return one row for each not-modified revisit in the output of ``parse_records``.

    These are revisit records with the not-modified profile, plus responses or revisits with status
    304. A full response has status 200 and is not truncated. Each row contains
    ``record_id, url, canonical_url, captured_at``, the ``original_id`` and ``original_at`` of the
    latest strictly earlier full response, and an ``outcome``:

    - ``resolved``: the strongest shared validator matches. The order of precedence is payload
      digest, ETag, then Last-Modified; ``validator`` names the one used.
    - ``unvalidated``: the records share no validator, so the match is accepted unverified.
    - ``validator_mismatch``, ``no_original``, or ``unreadable`` (null or invalid URL or timestamp).

    Only the first two have merged ``headers`` and a ``payload``, which may be empty or large. When
    responses tie on timestamp, the highest record id is used. Duplicate revisits produce duplicate
    rows, responses are deduplicated, and other or null records are ignored. Empty input returns no
    rows.
    """
    is_full_response = (
        (F.col("type") == "response")
        & (F.col("http_status") == 200)
        & ~F.col("truncated")
    )
    is_revisit = F.col("type").isin("response", "revisit") & (
        F.col("http_status") == 304
    )
    is_revisit |= (F.col("type") == "revisit") & F.col("profile").contains(
        NOT_MODIFIED_PROFILE
    )
    captures = store(
        records.select(
            "record_id",
            "url",
            canonical_url(F.col("url")).alias("canonical_url"),
            "captured_at",
            "payload_digest",
            F.coalesce("headers", F.array()).alias("headers"),
            F.when(is_full_response, _identity()).alias("identity"),
            is_revisit.alias("is_revisit"),
        )
    )
    matched = captures.filter("is_revisit").join(
        _find_latest_prior_responses(captures, period_seconds),
        ["canonical_url", "captured_at"],
        "left",
    )

    validator_matches = {
        name: reader("") == reader("original.")
        for name, reader in _get_validator_readers().items()
    }
    outcome = (
        F.when(F.isnull("canonical_url") | F.isnull("captured_at"), "unreadable")
        .when(F.isnull("original"), "no_original")
        .when(F.coalesce(*validator_matches.values()).isNull(), "unvalidated")
        .when(F.coalesce(*validator_matches.values()), "resolved")
        .otherwise("validator_mismatch")
    )
    is_accepted = F.col("outcome").isin("resolved", "unvalidated")
    resolved = store(
        matched.withColumn("outcome", outcome).select(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            "outcome",
            F.coalesce(
                *(
                    F.when(is_match.isNotNull(), name)
                    for name, is_match in validator_matches.items()
                )
            ).alias("validator"),
            F.col("original.record_id").alias("original_id"),
            F.col("original.captured_at").alias("original_at"),
            F.when(is_accepted, _merge_headers(refreshed_headers)).alias("headers"),
            F.when(is_accepted, F.col("original.identity")).alias("identity"),
        )
    )
    payloads = records.filter(is_full_response).select(_identity(), "payload")
    return _with_payloads(resolved, _deduplicate_payloads(payloads, captures))


def _identity() -> Column:
    """Build a join key that distinguishes responses even with missing or duplicate record ids."""
    return F.struct("record_id", F.xxhash64("payload").alias("checksum")).alias(
        "identity"
    )


def _get_validator_readers() -> dict[str, Callable[[str], Column]]:
    """Return functions that read each validator for a given column prefix, strongest first."""
    revisit_algorithm, original_algorithm = (
        F.lower(F.substring_index(digest, ":", 1))
        for digest in ("payload_digest", "original.payload_digest")
    )
    same_algorithm = revisit_algorithm == original_algorithm
    return {
        "payload_digest": lambda prefix: F.when(
            same_algorithm, F.lower(f"{prefix}payload_digest")
        ),
        "etag": lambda prefix: F.regexp_replace(
            header_value(F.col(f"{prefix}headers"), "etag"), "^W/", ""
        ),
        "last_modified": lambda prefix: header_value(
            F.col(f"{prefix}headers"), "last-modified"
        ),
    }


def _find_latest_prior_responses(captures: DataFrame, period_seconds: int) -> DataFrame:
    """Return the latest prior response, as ``original``, for each revisit URL and timestamp."""
    response = F.struct(
        "captured_at", "record_id", "identity", "payload_digest", "headers"
    )
    by_timestamp = store(
        captures.filter(F.col("is_revisit") | F.isnotnull("identity"))
        .dropna(subset=["canonical_url", "captured_at"])
        .groupBy("canonical_url", "captured_at")
        .agg(
            F.max(F.when(F.isnotnull("identity"), response)).alias("response"),
            F.max("is_revisit").alias("is_revisit"),
        )
        .withColumn("period", F.floor(F.unix_seconds("captured_at") / period_seconds))
    )

    def get_prior_response(order_col: str, *partition_cols: str) -> Column:
        url_window = Window.partitionBy("canonical_url", *partition_cols).orderBy(
            order_col
        )
        preceding_window = url_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last("response", ignorenulls=True).over(preceding_window)

    prior_period_responses = store(
        by_timestamp.groupBy("canonical_url", "period")
        .agg(F.max("response").alias("response"))
        .select(
            "canonical_url", "period", get_prior_response("period").alias("carried")
        )
        .dropna(subset="carried")
    )
    return store(
        by_timestamp.withColumn("recent", get_prior_response("captured_at", "period"))
        .filter("is_revisit")
        .join(prior_period_responses, ["canonical_url", "period"], "left")
        .select(
            "canonical_url",
            "captured_at",
            F.coalesce("recent", "carried").alias("original"),
        )
    )


def _merge_headers(refreshed_headers: Collection[str]) -> Column:
    """Upsert the revisit's refreshable headers into the original's, replacing all values per name."""
    names = sorted(name.lower() for name in refreshed_headers)
    updates = F.filter("headers", lambda header: header["name"].isin(names))
    unchanged = F.filter(
        "original.headers",
        lambda header: ~F.array_contains(updates["name"], header["name"]),
    )
    return F.concat(unchanged, updates)


def _deduplicate_payloads(payloads: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one payload per response, shuffling only those that are duplicated in ``captures``."""
    key_counts = captures.dropna(subset="identity").groupBy("identity").count()
    duplicate_keys = store(key_counts.filter(F.col("count") > 1))
    if duplicate_keys.isEmpty():
        return payloads
    unique, duplicates = (
        payloads.join(duplicate_keys, "identity", how) for how in ("anti", "semi")
    )
    return unique.union(duplicates.distinct())


def _with_payloads(resolved: DataFrame, payloads: DataFrame) -> DataFrame:
    matched = resolved.filter(F.isnotnull("identity")).join(payloads, "identity")
    unmatched = resolved.filter(F.isnull("identity"))
    return matched.unionByName(unmatched, allowMissingColumns=True).drop("identity")
