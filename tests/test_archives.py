"""Archive extraction, inventory and raw-zone staging on archives built here.

All archives and tick lines below are made up for the test.
"""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tickstar.plans import raw_zone
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import ARCHIVE_SCHEMA
from tickstar.session import scratch_path
from tickstar.sources import archives as arch
from tickstar.streaming import ingest

HEADER = "Comm,Contract_Type,Mth_Code,Year,Strike,Trade_Date,Log_Time,Price,Msg_Code,Volume"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


GOOD = f"\ufeff{HEADER}\r\nAB,F,H,2024,0,20240102,090000,10.5,T,3\r\n\r\nAB,F,H,2024,0,20240102,090001,10.6,B,1\r\ntail".encode()
REVISED = f"{HEADER}\nAB,F,H,2024,0,20240102,090000,10.5,T,3\n".encode()
CASES = [
    ("/landing/tkx_20240102_a00.zip", dt.datetime(2024, 1, 3, 12), _zip({"tkx_20240102_a00.csv": GOOD})),
    ("/landing/tkx_20240102_a00_r1.zip", dt.datetime(2024, 1, 4, 18), _zip({"tkx_20240102_a00.csv": REVISED})),
    ("/landing/tkx_20240103_a00.zip", dt.datetime(2024, 1, 4, 12), _zip({"tkx_20240103_a00.csv": HEADER.encode()})),
    (
        "/landing/tkx_20240104_a00.zip",
        dt.datetime(2024, 1, 9, 12),
        _zip({"EXPORT/TKX_20240104_A00.CSV": REVISED, "readme.txt": b"hello"}),
    ),
    ("/landing/tkx_20240105_a00.zip", dt.datetime(2024, 1, 6, 12), _zip({})),
    ("/landing/tkx_20240108_a00.zip", dt.datetime(2024, 1, 9, 12), _zip({"a.csv": REVISED, "b.csv": REVISED})),
    ("/landing/tkx_20240109_a00.zip", dt.datetime(2024, 1, 10, 12), _zip({"tkx_20240109_a00.csv": REVISED * 50})[:-40]),
    ("/landing/tkx_20240110_a00.zip", dt.datetime(2024, 1, 11, 12), b"not a zip at all"),
]


def expected_lines(content: bytes):
    """Brute-force reading of an archive by the extraction rules."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = [i for i in zf.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv")]
        if len(members) != 1:
            return None
        data = zf.read(members[0])
    except (zipfile.BadZipFile, OSError, EOFError):
        return None
    parts = data.split(b"\n")
    rest = parts.pop()
    lines = [p[:-1] if p.endswith(b"\r") else p for p in parts]
    if rest:
        lines.append(rest)
    return members[0].filename, [line.decode("utf-8") for line in lines]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(p, m, len(c), c) for p, m, c in CASES]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_extract_matches_brute_force(landed):
    got = {}
    for r in arch.extract_lines(landed).collect():
        got.setdefault(r["path"], []).append((r["line_no"], r["line"], r["member"]))
    expected = {}
    for path, _, content in CASES:
        read = expected_lines(content)
        if read is not None:
            member, lines = read
            expected[path] = [(i, line, member) for i, line in enumerate(lines)]
    assert {k: sorted(v) for k, v in got.items()} == expected
    assert got["/landing/tkx_20240102_a00.zip"][0][1].startswith("\ufeff")
    assert ("/landing/tkx_20240103_a00.zip") in got and len(got["/landing/tkx_20240103_a00.zip"]) == 1


def test_inventory(landed):
    inv = {r["path"]: r for r in arch.archive_inventory(landed).collect()}
    assert inv["/landing/tkx_20240105_a00.zip"]["reason"] == "no_csv_member"
    assert inv["/landing/tkx_20240108_a00.zip"]["reason"] == "many_csv_members"
    assert inv["/landing/tkx_20240109_a00.zip"]["reason"] == "corrupt"
    assert inv["/landing/tkx_20240110_a00.zip"]["reason"] == "corrupt"
    first = inv["/landing/tkx_20240102_a00.zip"]
    assert first["readable"] and first["superseded"] and not first["is_revision"]
    assert first["lines"] == 5 and first["BatchId"] == "tkx_20240102_a00"
    rev = inv["/landing/tkx_20240102_a00_r1.zip"]
    assert rev["is_revision"] and not rev["superseded"] and rev["landed_days_after"] == 2
    assert inv["/landing/tkx_20240104_a00.zip"]["member"] == "EXPORT/TKX_20240104_A00.CSV"
    assert inv["/landing/tkx_20240104_a00.zip"]["landed_days_after"] == 5


def test_raw_zone_keeps_last_readable_archive_per_batch(spark, landed):
    root = scratch_path(spark, "zone-test")
    raw_zone.stage_archives(landed, f"{root}/zone", f"{root}/q")
    raw_zone.stage_archives(landed, f"{root}/zone", f"{root}/q")  # a re-run changes nothing
    zone = raw_zone.read_zone(spark, f"{root}/zone")
    per_batch = {r["BatchId"]: r["path"] for r in zone.select("BatchId", "path").distinct().collect()}
    assert per_batch["tkx_20240102_a00"] == "/landing/tkx_20240102_a00_r1.zip"
    assert set(per_batch) == {"tkx_20240102_a00", "tkx_20240103_a00", "tkx_20240104_a00"}
    assert zone.where(F.col("BatchId") == "tkx_20240102_a00").count() == 2
    assert zone.groupBy("BatchId", "line_no").count().where("count > 1").count() == 0
    quarantined = {r["path"] for r in spark.read.parquet(f"{root}/q").collect()}
    assert "/landing/tkx_20240110_a00.zip" in quarantined


def _ingested(spark, *batches):
    """Fact, dimension and ledger after the given micro-batches."""
    root = scratch_path(spark, "ingest-unit")
    wh = Warehouse(spark, f"{root}/wh")
    for number, batch in enumerate(batches):
        ingest.ingest_batch(wh, batch, number, f"{root}/raw", f"{root}/q")
    codes = {r["CommodityCode"]: r["Commodity_Key"] for r in wh.read("Dim_Commodity").collect()}
    zone = sorted(map(tuple, spark.read.parquet(f"{root}/raw").select("BatchId", "path", "line_no", "line").collect()))
    quarantined = sorted(r["path"] for r in spark.read.parquet(f"{root}/q/archives").collect())
    return sorted(map(tuple, wh.fact().collect())), codes, zone, quarantined, ingest.ingest_ledger(wh)


def test_many_archives_at_once_end_like_one_at_a_time(spark, landed):
    line = "{},F,H,2024,0,20240102,090000,10.5,T,3\n"
    more = [
        ("/landing/tkx_20240108_a00.zip", dt.datetime(2024, 1, 8), [HEADER + "\n", line.format("ZZ"), line.format("MM")]),
        ("/landing/tkx_20240108_a00_r1.zip", dt.datetime(2024, 1, 9), [HEADER + "\n", line.format("AA")]),
        ("/landing/tkx_20240108_a00_r2.zip", dt.datetime(2024, 1, 10), [HEADER + "\n", "no good line\n"]),
    ]
    archives = [(p, t, 0, bytearray(_zip({"x.csv": "".join(x).encode()}))) for p, t, x in more]
    landed = landed.where(F.col("path").contains("20240110")).union(spark.createDataFrame(archives, ARCHIVE_SCHEMA))
    order = [r["path"] for r in landed.orderBy("modificationTime", "path").collect()]
    together = _ingested(spark, landed)
    apart = _ingested(spark, *[landed.where(F.col("path") == path) for path in order])
    assert together[:4] == apart[:4]
    assert together[1] == {"MM": 0, "ZZ": 1, "AA": 2}
    outcome = {r["path"].rsplit("/")[-1]: (r["attempts"], r["outcome"], r["rows_written"]) for r in together[4].collect()}
    assert outcome["tkx_20240108_a00.zip"] == (1, "superseded", 0) and outcome["tkx_20240108_a00_r1.zip"] == (1, "loaded", 1)
    assert outcome["tkx_20240108_a00_r2.zip"] == (1, "no good line", 0) and outcome["tkx_20240110_a00.zip"] == (1, "corrupt", 0)


def test_a_load_that_stopped_is_repeated_and_on_record(spark, landed, monkeypatch):
    root, landed = scratch_path(spark, "ingest-stopped"), landed.where(~F.col("path").contains("20240103"))
    wh = Warehouse(spark, f"{root}/wh")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(wh, "write_fact", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.ingest_batch(wh, landed, 0, f"{root}/raw", f"{root}/q")
    assert {(r["attempts"], r["outcome"]) for r in ingest.ingest_ledger(wh).collect()} == {(1, None)}
    ingest.ingest_batch(wh, landed, 0, f"{root}/raw", f"{root}/q")
    assert {r["attempts"] for r in ingest.ingest_ledger(wh).collect()} == {2}
    whole = _ingested(spark, landed)
    assert sorted(map(tuple, wh.fact().collect())) == whole[0]
    assert sorted(r["path"] for r in spark.read.parquet(f"{root}/q/archives").collect()) == whole[3]


def test_damage_at_any_byte_is_one_unreadable_archive(spark):
    """One byte changed at every place; the archive either still reads or gives a reason."""
    good = _zip({"a.csv": REVISED})
    damaged = [(str(i), good[:i] + bytes([good[i] ^ 255]) + good[i + 1:]) for i in range(len(good))]
    rows = arch.inspect_archives(spark.createDataFrame(damaged, "path string, content binary")).collect()
    assert len(rows) == len(good) and {r["reason"] for r in rows} == {None, "corrupt", "no_csv_member"}
