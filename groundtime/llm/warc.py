"""Read and write web pages as WARC archives, using a table with one row per record chunk.

A payload of any size is a sequence of rows (`record_id`, `chunk_no`, `data`). Writers and readers
stream these rows and update the digest incrementally, so task memory is bounded by chunk size
rather than record size.
"""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundtime.llm.batches import iter_bounded_slices
from groundtime.llm.stores import new_file, open_file, require_empty_folder
from groundtime.llm.warc_files import (
    ArchiveError,
    format_warc_digest,
    read_records,
    write_record,
)
from groundtime.operators.skew import Lookup
from groundtime.sources import files
from groundtime.sources.scratch import stage

CHUNK_BYTES = 64 << 10

# The WARC 1.1 profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_READ_SCHEMA = (
    "record_id string, chunk_no bigint, data binary, bytes_so_far bigint, digest_so_far string, "
    "headers map<string, string>"
)
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096


def chunk_pages(
    pages: DataFrame, min_revisit_bytes: int = 1000, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert `pages` (`page_id`, `url`, `html`) to chunked WARC records. Chunk 0 holds the metadata in `head`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a
    response, and the others become revisits that refer to it and have no data. Null ids sort lowest,
    and ties are broken by record id. Null HTML is treated as empty, a null URL becomes `about:blank`,
    and whitespace in URLs is percent-encoded. Rows equal in all three columns map to one record;
    other columns are ignored.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    record_hash = "md5(to_json(struct(page_id, url, payload_digest)))"
    records = (
        pages.select(
            F.col("page_id").cast("bigint"),
            url.alias("url"),
            F.expr("binary(coalesce(html, '')) as payload"),
        )
        .selectExpr(
            "*",
            "bigint(length(payload)) as payload_bytes",
            "sha1(payload) as payload_digest",
        )
        .withColumn(
            "record_id",
            F.regexp_replace(
                F.expr(record_hash),
                "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
                "urn:uuid:$1-$2-3$3-8$4-$5",
            ),
        )
    )
    responses = Lookup(
        records.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.max(F.struct("page_id", "record_id", "url")).alias("response"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
        .drop("pages")
    )
    return (
        responses.join(records, ["payload_digest"], "left")
        .withColumn(
            "response", F.expr("if(response.record_id != record_id, response, null)")
        )
        .withColumn("payload", F.expr("if(response is null, payload, binary(''))"))
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(length(payload) - 1, 0) div {chunk_bytes})) as chunk_no",
        )
        .selectExpr(
            "record_id",
            "chunk_no",
            f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) as data",
            "if(chunk_no = 0, struct(page_id, url, payload_bytes, payload_digest, response), null) as head",
        )
    )


def write_archives(
    chunks: DataFrame, folder: str, captured_at: datetime, archive_bytes: int = 1 << 30
) -> int:
    """Write chunks in the `chunk_pages` schema, in any order, to the empty `folder` and return the record count.

    Output rolls over to a new `.warc.gz` file once `archive_bytes` is reached. Each file is named after
    its first record, so task retries are idempotent. A missing or corrupt chunk raises an error, and
    the `_SUCCESS` marker is written only on completion.
    """
    spark = chunks.sparkSession
    uri = require_empty_folder(spark, folder)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_bounded_slices(batch["data"])
            for row in batch[part].to_pylist()
        )
        records = groupby(rows, itemgetter("record_id"))
        for first_record in records:
            num_records = bytes_written = 0
            with new_file(
                uri, f"{hashlib.sha1(first_record[0].encode()).hexdigest()}.warc.gz"
            ) as file:
                for _, record_chunks in chain([first_record], records):
                    num_records, bytes_written = (
                        num_records + 1,
                        bytes_written + _write_page(file, record_chunks, warc_date),
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch({"records": [num_records]})

    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    total_records = (
        sorted_chunks.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
    )
    files.touch(spark, f"{folder}/_SUCCESS")
    return total_records or 0


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all record payloads from the `.warc` and `.warc.gz` files at `path`, streaming each file in one task.

    Each row has `record_id`, `chunk_no`, `data`, and the payload's running length (`bytes_so_far`) and
    hex SHA-1 (`digest_so_far`). Only a record's last chunk has `headers`, keyed by lowercase name. An
    empty payload yields one empty chunk. A corrupt archive raises an error that includes its URI.
    """
    schema = to_arrow_schema(StructType.fromDDL(_READ_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            for chunk in _read_archive_chunks(uri, chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += len(chunk["data"])
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    archives = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return archives.select(F.col("_metadata.file_path").alias("uri")).mapInArrow(
        read_partition, _READ_SCHEMA
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record from `read_chunks`, resolving revisits to the referenced payload's length and digest.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the
    referenced page), `url`, `record_id` and `payload_record_id` (the record holding the payload chunks).
    If a revisit's response is missing from `chunks`, the columns derived from it are null.
    """
    records = stage(
        chunks.where("headers is not null").selectExpr(
            "record_id",
            "try_cast(headers['warc-page-id'] as bigint) as page_id",
            "headers['warc-type'] as record_type",
            "headers['warc-target-uri'] as url",
            "btrim(headers['warc-refers-to'], '<>') as response_id",
            "bytes_so_far",
            "digest_so_far",
        )
    )
    is_revisit = F.expr("record_type <=> 'revisit'")
    referenced_ids = (
        records.where(is_revisit).selectExpr("response_id as record_id").distinct()
    )
    responses = Lookup(
        records.join(referenced_ids, "record_id", "semi")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(
            F.max(
                F.struct("page_id", "bytes_so_far", "digest_so_far", "record_id")
            ).alias("response")
        )
    )

    def resolve_payload_field(name: str) -> Column:
        return F.when(is_revisit, F.col("response")[name]).otherwise(F.col(name))

    return responses.join(records, ["response_id"], "left").select(
        "page_id",
        resolve_payload_field("bytes_so_far").alias("payload_bytes"),
        resolve_payload_field("digest_so_far").alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
        "url",
        "record_id",
        resolve_payload_field("record_id").alias("payload_record_id"),
    )


def _write_page(file: pa.NativeFile, chunks: Iterator[dict], warc_date: str) -> int:
    first_chunk = next(chunks)
    if first_chunk["head"] is None:
        raise ArchiveError(f"Record {first_chunk['record_id']} lacks its first chunk")
    metadata = first_chunk["head"]
    response = first_chunk["head"]["response"]
    http_head = _HTTP_HEAD.format(metadata["payload_bytes"]).encode()
    headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": f"<{first_chunk['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": metadata["url"],
        "WARC-Page-ID": metadata["page_id"],
        "WARC-Payload-Digest": format_warc_digest(metadata["payload_digest"]),
        "WARC-Profile": response and _REVISIT_PROFILE,
        "WARC-Refers-To": response and f"<{response['record_id']}>",
        "WARC-Refers-To-Target-URI": response and response["url"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_head)
        + (0 if response else metadata["payload_bytes"]),
    }
    payload = (
        []
        if response
        else _iter_verified_payload(
            chain([first_chunk], chunks),
            first_chunk["record_id"],
            metadata["payload_digest"],
        )
    )
    return write_record(file, headers, chain([http_head], payload))


def _iter_verified_payload(
    chunks: Iterable[dict], record_id: str, sha1_hex: str
) -> Iterator[bytes]:
    digest = hashlib.sha1()
    for _, duplicates in groupby(chunks, itemgetter("chunk_no")):
        data = next(duplicates)["data"]
        digest.update(data)
        yield data
    if digest.hexdigest() != sha1_hex:
        raise ArchiveError(f"The chunks of record {record_id} do not match its digest")


def _read_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    with open_file(uri) as file:
        stream = io.BufferedReader(file, 1 << 20)
        try:
            yield from read_records(
                gzip.open(stream) if uri.endswith(".gz") else stream, chunk_bytes
            )
        except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(f"{uri}: {error}") from error
