"""Write and assemble WARC captures: the request, response and metadata records that a crawler writes for one fetch."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.llm.tables import Materializer, scratch_tables
from linktally.llm.warc_files import Record, write_records
from linktally.sinks.scratch import materialized

RESPONSE = "response"
REVISIT = "revisit"
RESOURCE = "resource"
REQUEST = "request"
METADATA = "metadata"

_RESPONSE_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BASE32_DIGITS = string.ascii_uppercase + "234567"
_RADIX32_DIGITS = string.digits + string.ascii_uppercase[:22]


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, as is conventional in WARC files."""
    groups = (
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*groups), _RADIX32_DIGITS, _BASE32_DIGITS)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write each row of `pages` (page_id, url, html) to a new directory as a request, a response and a metadata record.

    The payload is the UTF-8 html, or empty if null; the metadata record holds the page_id. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the row with the largest (page_id, url) is written as the response and
    the rest as revisits. Duplicate rows each produce a capture, at most one of which is that response. A null page_id
    sorts lowest, and a null url is written as `about:blank`. Empty input produces an archive with no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.struct("page_id", "url").alias("page"), payload.alias("payload")
    )
    payloads = payloads.withColumns(
        {"digest": payload_digest("payload"), "size": F.length("payload")}
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with scratch_tables(pages.sparkSession) as materialize:
        write_records(
            _build_records(
                _build_captures(payloads, min_revisit_bytes, materialize), date
            ),
            output_dir,
        )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: capture_id and the record structs response, request, metadata (array) and original.

    `records` must have record_id, record_type, concurrent_to and refers_to; any other columns are included in the
    structs. The response may also be a revisit or a resource; original is the record that a revisit refers to, if
    present in the input. Concurrent-to links are followed in either direction, for up to two hops.

    A record linked to several responses is assigned to the nearest, with ties broken by smallest id. Records that reach
    no response are grouped under their first concurrent_to id, or else their own, with a null response. If a capture
    has several requests, the one with the smallest id is returned. Records are deduplicated by id; those with a null id
    or another record type are dropped.
    """
    is_capture_type = F.col("record_type").isin(
        RESPONSE, REVISIT, RESOURCE, REQUEST, METADATA
    )
    nested = records.filter(is_capture_type & F.col("record_id").isNotNull()).select(
        F.struct("*").alias("record")
    )
    record_id = F.col("record.record_id")
    record_type = F.col("record.record_type")
    is_response = record_type.isin(RESPONSE, REVISIT, RESOURCE)
    with scratch_tables(records.sparkSession) as materialize:
        deduplicated = materialize(
            nested.withColumn("id", record_id).dropDuplicates(["id"])
        )
        with_response_id = deduplicated.join(
            _find_nearest_responses(deduplicated, is_response), "id", "left"
        )
        fallback_id = F.coalesce("response_id", F.get("record.concurrent_to", 0), "id")
        captures = with_response_id.groupBy(
            F.when(is_response, record_id).otherwise(fallback_id).alias("capture_id")
        ).agg(
            F.min_by("record", F.when(is_response, record_id)).alias("response"),
            F.min_by("record", F.when(record_type == REQUEST, record_id)).alias(
                "request"
            ),
            F.array_sort(
                F.collect_list(F.when(record_type == METADATA, F.col("record"))),
                _compare_by_record_id,
            ).alias("metadata"),
        )
        return materialized(_with_originals(materialize(captures), deduplicated))


def extract_page_id(metadata_record: Column) -> Column:
    """Extract the page_id that `archive_pages` wrote to a metadata record."""
    return F.regexp_extract(
        metadata_record["payload"].cast("string"), r"page-id: (-?\d+)", 1
    ).try_cast("bigint")


def _compare_by_record_id(one: Column, other: Column) -> Column:
    return (one["record_id"] > other["record_id"]).cast("int") - (
        one["record_id"] < other["record_id"]
    ).cast("int")


def _find_nearest_responses(records: DataFrame, is_response: Column) -> DataFrame:
    """Return the nearest response_id for each id within two hops of a response."""
    directed_edges = records.select(
        "id", F.explode("record.concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "id"))
    direct = edges.join(
        records.filter(is_response).select(F.col("id").alias("other")), "other"
    )
    direct = direct.select("id", F.col("other").alias("response_id"))
    # Most records link directly to a response, so only the unmatched ones need a second hop.
    unmatched = edges.join(direct, "id", "anti").join(
        records.filter(is_response), "id", "anti"
    )
    indirect = unmatched.join(direct.toDF("other", "response_id"), "other").select(
        "id", "response_id"
    )
    paths = direct.withColumn("steps", F.lit(1)).union(
        indirect.withColumn("steps", F.lit(2))
    )
    return paths.groupBy("id").agg(
        F.min(F.struct("steps", "response_id"))["response_id"].alias("response_id")
    )


def _with_originals(captures: DataFrame, records: DataFrame) -> DataFrame:
    refers_to = F.col("response.refers_to")
    originals = records.select("id", F.col("record").alias("original"))
    revisits = (
        captures.filter(refers_to.isNotNull())
        .join(originals, refers_to == F.col("id"), "left")
        .drop("id")
    )
    return captures.filter(refers_to.isNull()).unionByName(
        revisits, allowMissingColumns=True
    )


def _build_captures(
    payloads: DataFrame, min_revisit_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return one row per input row: page, digest, size, copy (its number among duplicates), and payload or original.

    Each task shuffles only one copy of each deduplicated payload.
    """
    should_deduplicate = F.col("size") >= min_revisit_bytes
    page_counts = materialize(
        payloads.groupBy(
            "page",
            "digest",
            "size",
            F.when(~should_deduplicate, F.col("payload")).alias("payload"),
        ).count()
    )
    originals = materialize(
        page_counts.filter(should_deduplicate)
        .groupBy("digest")
        .agg(F.max("page").alias("original"))
    )
    copies = page_counts.join(originals, "digest", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    remaining = copies.filter(
        ~F.col("page").eqNullSafe(F.col("original")) | (F.col("copy") > 1)
    ).drop("count")
    responses = (
        payloads.filter(should_deduplicate)
        .groupBy("digest", "size")
        .agg(
            F.max("page").alias("page"),
            F.first("payload").alias("payload"),
            F.lit(1).alias("copy"),
        )
    )
    return responses.unionByName(remaining, allowMissingColumns=True)


def _record_id(
    record_type: str, page_col: str = "page", copy_col: Column | str = "copy"
) -> Column:
    """Build a deterministic name-based UUID, so that a revisit can reference its original without a lookup."""
    name = F.concat_ws(
        " ", F.lit(record_type), "date", F.to_json(page_col), "digest", copy_col
    )
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_records(captures: DataFrame, date: str) -> DataFrame:
    is_revisit = F.col("original").isNotNull()
    enriched = captures.withColumn("date", F.lit(date)).withColumns(
        {
            "response_id": _record_id(RESPONSE),
            "uri": F.make_valid_utf8(F.coalesce("page.url", F.lit("about:blank"))),
        }
    )
    host, target = (
        F.regexp_extract("uri", r"://([^/?#\s]*)/?([^#\s]*)", group) for group in (1, 2)
    )
    request = _record_struct(
        record_id=_record_id(REQUEST),
        record_type=F.lit(REQUEST),
        content_type=F.lit("application/http; msgtype=request"),
        http_head=F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1\r\nHost: "), host),
    )
    response = _record_struct(
        record_id=F.col("response_id"),
        record_type=F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        refers_to=F.when(is_revisit, _record_id(RESPONSE, "original", F.lit(1))),
        profile=F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        payload_digest=F.concat(F.lit("sha1:"), "digest"),
        content_type=F.lit("application/http; msgtype=response"),
        concurrent_to=F.array(),
        http_head=F.format_string(_RESPONSE_HEAD, "size"),
        payload=F.col("payload"),
    )
    metadata = _record_struct(
        record_id=_record_id(METADATA),
        record_type=F.lit(METADATA),
        content_type=F.lit("application/warc-fields"),
        payload=F.concat(F.lit("page-id: "), "page.page_id", F.lit("\r\n")).cast(
            "binary"
        ),
    )
    return enriched.select(F.inline(F.array(request, response, metadata)))


def _record_struct(**fields: Column) -> Column:
    with_defaults = {
        "date": F.col("date"),
        "target_uri": F.col("uri"),
        "concurrent_to": F.array("response_id"),
    } | fields
    return F.struct(
        *(with_defaults.get(name, F.lit(None)).alias(name) for name in Record._fields)
    )
