"""Resolve a crawl's "not modified" revisit records to their original responses.

When a server returns 304, the crawler stores no body. The body comes from the latest earlier full
response for the same URL, provided that their validators match (RFC 9111, section 4.3.4), and the
newer headers update the older ones (section 3.2).

The as-of join uses only URLs and timestamps. It is partitioned into short time buckets to avoid
skew from frequently fetched URLs. Bodies are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
)

from hiremill.llm.corpus import let
from hiremill.operators.joins import lookup
from hiremill.scratch import keeps_only_result, materialize

# Connection-specific headers, which are always dropped.
HOP_BY_HOP_HEADERS = (
    *("connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info"),
    *("proxy-authorization", "proxy-connection", "te", "upgrade"),
)

# Headers that describe the stored body. A response without a body cannot override them.
BODY_DEPENDENT_HEADERS = (
    *(
        "content-digest",
        "content-encoding",
        "content-length",
        "content-md5",
        "content-range",
    ),
    *("content-type", "trailer", "transfer-encoding"),
)

# Query parameters that track the visitor and don't identify the page.
TRACKING_PARAMETER_PATTERN = (
    "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|jsessionid|phpsessid)(=|$)"
)

_TIME_BUCKET_MICROSECONDS = 600_000_000


def canonical_url(url: Column) -> Column:
    """Normalize an HTTP(S) URL to the form ``example.com/a?x=1``. Return null for other input.

    Strips the scheme, user info, ``www.``, default port, fragment and tracking parameters,
    lowercases the host, and sorts the query parameters.
    """
    url_pattern = r"(?is)^[<\s]*https?://(?:[^/?#@]*@)?([^/?#>\s]+)([^?#>]*)\??([^#>]*)"
    host, path, query = (
        regexp_extract(trim(url), url_pattern, group) for group in (1, 2, 3)
    )
    query_params = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    normalized_host = regexp_replace(lower(host), r"^www\.|\.?(:80|:443|:)?$", "")
    normalized_query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    path_and_query = concat_ws("?", regexp_replace(path, "^$", "/"), normalized_query)
    return concat(nullif(normalized_host, lit("")), path_and_query)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records`` (``warc.RECORD_SCHEMA``).

    Each row has ``record_id``, ``target_uri``, the canonical ``url``, ``warc_date``, and the
    ``original_id`` and ``original_date`` of the latest strictly earlier response with status 200
    and an untruncated body. ``outcome`` is one of:

    - ``resolved``: the row has the merged ``http_headers`` and the original's ``payload``;
    - ``no_original``: there is no such response, or the revisit has no URL or no date;
    - ``validator_mismatch``: the revisit has a different ETag or, if it has no ETag, a different
      Last-Modified value. A revisit with neither validator passes this check;
    - ``digest_mismatch``: both have a payload digest, and they differ.

    Timestamp ties between responses go to the greatest record id. Revisits are not deduplicated.
    Null headers are treated as empty. Other records and other columns are ignored.
    """
    is_full = expr("warc_type = 'response' AND http_status = 200 AND truncated IS NULL")
    is_revisit = expr("""warc_type = 'revisit'
        AND coalesce(endswith(profile, '/server-not-modified'), http_status = 304)""")
    records = records.select(
        *("record_id", "target_uri", "payload_digest", "warc_etag"),
        col("warc_date").cast("timestamp"),
        canonical_url(col("target_uri")).alias("url"),
        expr(
            "filter(coalesce(http_headers, array()), h -> h.name IS NOT NULL) AS headers"
        ),
        coalesce("payload", lit(b"")).alias("payload"),
        is_full.alias("is_full"),
        is_revisit.alias("is_revisit"),
    )
    originals = (
        records.filter("is_full")
        .groupBy("url", col("warc_date").alias("original_date"))
        .agg(
            F.max(struct("record_id", "payload_digest", "headers", "payload")).alias(
                "original"
            )
        )
    )
    revisits = _with_original_dates(
        records.filter("is_full OR is_revisit").drop("payload")
    )
    is_resolved = col("outcome") == "resolved"
    return (
        lookup(revisits, originals, "url", "original_date")
        .withColumn("outcome", _revisit_outcome())
        .select(
            *("record_id", "target_uri", "url", "warc_date", "outcome"),
            col("original.record_id").alias("original_id"),
            "original_date",
            when(is_resolved, _merge_headers()).alias("http_headers"),
            when(is_resolved, col("original.payload")).alias("payload"),
        )
    )


@keeps_only_result
def _with_original_dates(records: DataFrame) -> DataFrame:
    """Return each revisit with the ``original_date`` of its URL's latest earlier full response.

    Each time bucket needs only one value from earlier buckets: their latest full response date.
    """
    records = materialize(
        records.withColumn("headers", expr("if(is_revisit, headers, NULL)"))
    )
    fetch_times = (
        records.dropna(subset=["url", "warc_date"])
        .groupBy("url", "warc_date")
        .agg(
            expr("max(if(is_full, warc_date, NULL)) full"),
            expr("count_if(is_revisit) asked"),
        )
        .withColumn(
            "slice", expr(f"unix_micros(warc_date) div {_TIME_BUCKET_MICROSECONDS}")
        )
    )

    def get_previous_response_date(order_col: str, *partition_cols: str) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("full").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    prior_bucket_dates = (
        fetch_times.groupBy("url", "slice")
        .agg(F.max("full").alias("full"))
        .select(
            "url", "slice", get_previous_response_date("slice", "url").alias("carried")
        )
    )
    original_dates = (
        fetch_times.join(prior_bucket_dates, ["url", "slice"])
        .withColumn("nearby", get_previous_response_date("warc_date", "url", "slice"))
        .filter("asked > 0")
        .selectExpr(
            "url", "warc_date", "asked", "coalesce(nearby, carried) AS original_date"
        )
    )
    revisits = records.filter("is_revisit")
    return lookup(
        revisits, materialize(original_dates), "url", "warc_date", counts="asked"
    )


def _header_values(headers_col: str, name: str) -> Column:
    return F.filter(headers_col, lambda header: lower(header["name"]) == name)["value"]


def _revisit_outcome() -> Column:
    """Classify a revisit by comparing its validators and digest with the original's.

    A strong ETag must match exactly; a weak ETag may differ by its ``W/`` prefix.
    """

    def get_header_pair(name: str) -> list[Column]:
        return [
            trim(get(_header_values(column, name), 0))
            for column in ("headers", "original.headers")
        ]

    (etag, original_etag), (modified, original_modified) = get_header_pair(
        "etag"
    ), get_header_pair("last-modified")
    etag_matches = let(
        coalesce(etag, trim("warc_etag")), lambda tag: _etags_match(tag, original_etag)
    )
    validators_match = coalesce(
        etag_matches, modified == coalesce(original_modified, lit("")), lit(True)
    )
    return (
        when(isnull("original"), "no_original")
        .when(~validators_match, "validator_mismatch")
        .when(
            upper("payload_digest") != upper("original.payload_digest"),
            "digest_mismatch",
        )
        .otherwise("resolved")
    )


def _etags_match(revisit_etag: Column, original_etag: Column) -> Column:
    original_etag = coalesce(original_etag, lit(""))
    return (revisit_etag == original_etag) | (
        revisit_etag == concat(lit("W/"), original_etag)
    )


def _merge_headers() -> Column:
    """Return the original's headers that are not overridden, followed by the revisit's headers."""

    def drop_headers(headers: Column | str, names: Column) -> Column:
        def filter_headers(excluded_names: Column) -> Column:
            return F.filter(
                headers, lambda h: ~array_contains(excluded_names, lower(h["name"]))
            )

        return let(names, filter_headers)

    def get_end_to_end_headers(headers_col: str, *extra_exclusions: str) -> Column:
        static_names = lit(",".join((*HOP_BY_HOP_HEADERS, *extra_exclusions)))
        connection_options = lower(
            concat_ws(",", _header_values(headers_col, "connection"))
        )
        excluded_names = concat(
            split(static_names, ","), split(replace(connection_options, lit(" ")), ",")
        )
        return drop_headers(headers_col, excluded_names)

    def apply_overrides(revisit_headers: Column) -> Column:
        overridden_names = transform(
            revisit_headers, lambda header: lower(header["name"])
        )
        return concat(
            drop_headers(get_end_to_end_headers("original.headers"), overridden_names),
            revisit_headers,
        )

    return let(
        get_end_to_end_headers("headers", *BODY_DEPENDENT_HEADERS), apply_overrides
    )
