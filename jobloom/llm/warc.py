"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC files.

Archives are rows of ``path`` and ``content``, as returned by Spark's ``binaryFile`` source. A task holds one file in
memory (conventionally about 100 MB in both formats) and emits its records in batches of a few megabytes.
"""

import gzip
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.llm.archive_formats import arc_records, warc_records
from jobloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    estimate_hash_table_bytes,
    join_group_summary,
)
from jobloom.sources.files import Location
from jobloom.sources.scratch import checkpoint

_BATCH_BYTES = 2 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def load_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load the files at a path as rows of ``path`` and ``content``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )


def _extract_records(
    archives: DataFrame, parse_records: Callable[[bytes], Iterator[dict]], fields: str
) -> DataFrame:
    schema = StructType.fromDDL(
        f"path string, offset long, {fields}, head binary, payload binary, problem string"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches):
        buffer, buffered_bytes = [], 0
        for path, content in (row for batch in batches for row in zip(*batch.columns)):
            for record in parse_records(content.as_py() or b""):
                buffer.append(record | {"path": path.as_py()})
                buffered_bytes += len(record.get("payload", b"")) + 1000
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return archives.select("path", "content").mapInArrow(parse_batches, schema)


def read_arc(archives: DataFrame) -> DataFrame:
    """Return one row per ARC record: ``path``, ``offset``, header fields, HTTP ``head`` (if any) and ``payload``.

    ``problem`` describes a corrupt record or marks a byte range with no record. Null content is treated as empty.
    """
    fields = "version int, url string, address string, date string, mime string, checksum string"
    return _extract_records(archives, arc_records, fields)


def read_warc(archives: DataFrame) -> DataFrame:
    """Return one row per WARC record: ``path``, ``offset``, ``headers``, HTTP ``head`` (if any) and ``payload``.

    Header names are lowercased. ``problem`` describes any corruption, including a block digest mismatch. Null content
    is treated as empty.
    """
    return _extract_records(archives, warc_records, "headers map<string, string>")


def with_digest(df: DataFrame, name: str, content: Column | str) -> DataFrame:
    """Add the content's Base32-encoded SHA-1, as used in WARC. Every ten hex digits map to eight Base32 characters."""
    base32_chunks = [
        F.lpad(F.conv(F.substring(name, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    digest = F.translate(
        F.concat(*base32_chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
    return df.withColumn(name, F.sha1(content)).withColumn(name, digest)


def _with_warc_metadata(records: DataFrame) -> DataFrame:
    """Add the WARC fields that ARC lacks. Record ids are name-based UUIDs, so the conversion is reproducible."""
    record_hash = F.sha1(
        F.concat(F.to_json(F.struct("path", "offset", "url", "date")), "digest")
    )
    uuid = F.regexp_replace(
        record_hash,
        r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )
    iso_date = F.regexp_replace(
        F.rpad("date", 14, "0"), r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    date = F.when(iso_date.try_cast("timestamp_ntz").isNotNull(), iso_date).otherwise(
        "1970-01-01T00:00:00"
    )
    url = F.col("url")
    record_type = F.when(url.startswith("filedesc:"), "warcinfo")
    record_type = record_type.when(
        (F.length("head") > 0) | url.startswith("dns:"), "response"
    ).otherwise("resource")
    fields = {
        "record_id": uuid,
        "warc_date": F.concat(date, F.lit("Z")),
        "type": record_type,
    }
    enriched = with_digest(records, "digest", "payload").withColumns(fields)
    return enriched.withColumn("url", F.regexp_replace(url, r"\s", "%20"))


def _find_revisits(records: DataFrame, precedence: Column) -> DataFrame:
    """Find responses that duplicate a higher-precedence response's payload, with the original's id, URL and date."""
    sort_cols = [precedence.isNull().alias("unranked"), precedence.alias("precedence")]
    capture = F.struct(*sort_cols, "record_id", "url", "warc_date").alias("capture")
    dedup_key = F.struct("digest", F.xxhash64("payload")).alias("content")
    responses = checkpoint(
        records.where("type = 'response' AND problem IS NULL").select(
            dedup_key, capture
        )
    )
    first_captures = responses.groupBy("content").agg(
        F.min("capture").alias("first"), F.count("*").alias("captures")
    )
    duplicates = join_group_summary(
        responses, first_captures.where("captures > 1"), "content"
    )
    original_cols = (
        F.col("first")[name].alias(f"first_{name}")
        for name in ("record_id", "url", "warc_date")
    )
    return checkpoint(
        duplicates.where("capture != first")
        .select("capture.record_id", *original_cols)
        .distinct()
    )


def _serialise(records: DataFrame) -> DataFrame:
    """Serialize each record to WARC bytes. Revisit records keep their own HTTP head and omit the payload."""
    is_revisit = F.col("first_record_id").isNotNull()
    is_warcinfo = F.col("type") == "warcinfo"
    block = F.when(is_revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("warc_date"),
        "WARC-Target-URI": F.when(~is_warcinfo, F.col("url")),
        "WARC-IP-Address": F.when(
            ~is_warcinfo & (F.col("address") != "0.0.0.0"), F.col("address")
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("first_record_id"),
        "WARC-Refers-To-Target-URI": F.col("first_url"),
        "WARC-Refers-To-Date": F.col("first_warc_date"),
        "WARC-Truncated": F.when(F.col("problem").isNotNull(), "unspecified"),
        "WARC-Payload-Digest": F.when(~is_warcinfo, F.concat(F.lit("sha1:"), "digest")),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), "block_digest"),
        "Content-Type": F.when(
            F.length("head") > 0, "application/http; msgtype=response"
        ).otherwise(
            F.coalesce(
                F.regexp_substr("mime", F.lit(r"^\S+/[ -~]+")),
                F.lit("application/octet-stream"),
            )
        ),
        "Content-Length": F.length("block").cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast("binary")
    separator = F.lit(b"\r\n\r\n")
    blocks = with_digest(records.withColumn("block", block), "block_digest", "block")
    return blocks.select(
        F.concat(header, separator, "block", separator).alias("record")
    )


def _write_gzip_records(
    records: DataFrame, output_dir: Location, compression_level: int
) -> None:
    """Write one gzip member per record using Spark's text writer, whose commit protocol tolerates task failures.

    The writer always appends a line separator to each row. A gzip member ends with its uncompressed size in
    little-endian order, so a NUL separator can double as its last byte. If a record is so large that this byte is
    nonzero, an empty member is appended.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, compression_level, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    @F.arrow_udf("binary")
    def compress_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (compress_record(record.as_py()) for record in batch), pa.binary()
        )

    records.select(compress_batch("record").cast("string")).write.text(
        output_dir.path, compression="none", lineSep="\0"
    )
    for name in output_dir.children():
        if name.endswith(".txt"):
            (output_dir / name).move_to(output_dir / name.replace(".txt", ".warc.gz"))


def convert_arc_to_warc(
    archives: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    compression_level: int = 1,
) -> None:
    """Convert ARC files to WARC 1.1, writing one ``.warc.gz`` file per task to a new directory.

    File descriptions become ``warcinfo`` records, HTTP and DNS captures become ``response`` records, and the rest
    become ``resource`` records. Responses are deduplicated by payload, including empty payloads: the first is kept
    and the others become ``revisit`` records that refer to it. ``precedence``, an expression over the ``read_arc``
    columns, defines the order (earliest first by default), with nulls last and ties broken by record id. Only digests
    are shuffled, unless there are too many revisits to broadcast.

    Corrupt records are kept and marked as truncated; ``read_arc`` reports them, along with byte ranges that contain
    no record. Invalid dates default to the Unix epoch. A null or empty file produces no records, and a duplicated
    file produces its records twice. Other columns are ignored, and empty input produces an empty archive.
    """
    records = _with_warc_metadata(read_arc(archives).where("url IS NOT NULL"))
    revisits = _find_revisits(
        records, F.col("warc_date") if precedence is None else precedence
    )
    if estimate_hash_table_bytes(revisits) <= MAX_BROADCAST_BYTES:
        revisits = F.broadcast(revisits)
    _write_gzip_records(
        _serialise(records.join(revisits, "record_id", "left")),
        Location(archives.sparkSession, output_dir),
        compression_level,
    )
