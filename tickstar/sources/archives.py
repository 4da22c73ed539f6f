"""Landed ZIP archives: inspection, line extraction and the raw zone.

Archives arrive as a binary-file listing (``path``, ``modificationTime``,
``length``, ``content``), the shape of ``spark.read.format("binaryFile")``.
A ZIP does not split, so each archive is handled by one task; its CSV member
is decompressed as a stream in fixed-size chunks and emitted as bounded
Arrow batches of lines, never materialised whole or written to local disk.

An archive is readable when it is a valid ZIP with exactly one member whose
name ends in ``.csv`` (any case, any folder).  Its member is checked end to
end (CRC included) before any line is emitted, so a truncated archive yields
a quarantine record and no partial lines.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstar.functions.calendar import (
    archive_file_date,
    batch_of_archive_path,
    file_base_name,
)
from tickstar.session import ship_package
from tickstar.sources.manifest import utc_date

CHUNK_BYTES = 4 << 20
BATCH_LINES = 65536

# What reading a damaged ZIP raises, depending on the byte that is wrong.
DAMAGED = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, struct.error,
           OSError, EOFError, ValueError, OverflowError, NotImplementedError, RuntimeError)

INSPECT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _open_member(content: bytes) -> tuple[zipfile.ZipFile | None, zipfile.ZipInfo | None, str | None]:
    """Open the archive and find its single CSV member, or say why not."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
    except DAMAGED:
        return None, None, "corrupt"
    csvs = [i for i in infos if not i.is_dir() and i.filename.lower().endswith(".csv")]
    if not csvs:
        return None, None, "no_csv_member"
    if len(csvs) > 1:
        return None, None, "many_csv_members"
    return zf, csvs[0], None


def _raw_lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[bytes]:
    """Lines of a member split at ``\\n`` with a directly preceding ``\\r`` removed;
    text after the last ``\\n`` is a line only if non-empty."""
    rest = b""
    with zf.open(info) as stream:
        while True:
            chunk = stream.read(CHUNK_BYTES)
            if not chunk:
                break
            parts = (rest + chunk).split(b"\n")
            rest = parts.pop()
            for p in parts:
                yield p[:-1] if p.endswith(b"\r") else p
    if rest:
        yield rest


def _count_lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> int | None:
    """Line count of the member, or None when it cannot be read to the end."""
    try:
        return sum(1 for _ in _raw_lines(zf, info))
    except DAMAGED:
        return None


def inspect_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: one summary row per archive (reason NULL when readable)."""
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            zf, info, reason = _open_member(bytes(content))
            member, lines = None, None
            if reason is None:
                lines = _count_lines(zf, info)
                if lines is None:
                    reason = "corrupt"
                else:
                    member = info.filename
            out.append((path, reason, member, lines))
        yield pd.DataFrame(out, columns=["path", "reason", "member", "lines"]).astype(
            {"lines": "Int64"}
        )


def _extract(validate: bool):
    def extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                zf, info, reason = _open_member(bytes(content))
                if reason is not None:
                    continue
                if validate and _count_lines(zf, info) is None:
                    continue
                buf: list[tuple] = []
                for n, raw in enumerate(_raw_lines(zf, info)):
                    buf.append((path, info.filename, n, raw.decode("utf-8", errors="replace")))
                    if len(buf) >= BATCH_LINES:
                        yield pd.DataFrame(buf, columns=["path", "member", "line_no", "line"])
                        buf = []
                if buf:
                    yield pd.DataFrame(buf, columns=["path", "member", "line_no", "line"])

    return extract_batches


def _one_archive_per_task(archives: DataFrame) -> DataFrame:
    # Only the path and the bytes travel to Python.  A binary-file scan packs
    # files into input partitions of at most spark.sql.files.maxPartitionBytes
    # (a larger file gets a partition of its own), which bounds the archive
    # bytes an Arrow batch can hold; lines go out in batches of BATCH_LINES.
    return archives.select("path", "content")


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Per archive: why it cannot be read (NULL if readable), its CSV member and line count."""
    ship_package(archives.sparkSession)
    return _one_archive_per_task(archives).mapInPandas(inspect_batches, INSPECT_SCHEMA)


def extract_lines(archives: DataFrame, validate: bool = True) -> DataFrame:
    """Numbered text lines of every readable archive's CSV member.

    With ``validate`` each member is read to the end before its lines are
    emitted; pass ``False`` when the archives are known to be readable.
    """
    ship_package(archives.sparkSession)
    return _one_archive_per_task(archives).mapInPandas(_extract(validate), LINES_SCHEMA)



def archive_inventory(archives: DataFrame) -> DataFrame:
    """Every landed archive: batch, readability, member, line count, revision status."""
    meta = archives.select("path", "modificationTime")
    inspected = inspect_archives(archives)
    rows = meta.join(inspected, "path")
    name = file_base_name("path")
    readable = F.col("reason").isNull()
    rows = rows.select(
        "path",
        batch_of_archive_path("path").alias("BatchId"),
        readable.alias("readable"),
        "reason",
        "member",
        "lines",
        name.rlike(r"(?i)_r[0-9]+\.zip$").alias("is_revision"),
        "modificationTime",
        F.datediff(utc_date("modificationTime"), archive_file_date(batch_of_archive_path("path"))).cast(
            "int"
        ).alias("landed_days_after"),
    )
    # A later readable archive of the same batch supersedes this one.  The
    # latest readable landing per batch is one aggregate row per batch.
    latest = rows.where("readable").groupBy("BatchId").agg(
        F.max(F.struct("modificationTime", "path")).alias("last")
    )
    return rows.join(latest, "BatchId", "left").select(
        "path",
        "BatchId",
        "readable",
        "reason",
        "member",
        "lines",
        "is_revision",
        (
            F.col("last").isNotNull()
            & (F.struct("modificationTime", "path") < F.col("last"))
        ).alias("superseded"),
        "landed_days_after",
    )
