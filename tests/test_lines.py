"""Header binding and line parsing on staged lines built here (all made up for the test)."""

from tickstar.sources.lines import headers, parse_lines

HEADER = "Comm,Contract_Type,Mth_Code,Year,Strike,Trade_Date,Log_Time,Price,Msg_Code,Volume"
REORDERED = "Price,Log_Time,Trade_Date,Mth_Code,Year,Volume,Comm,Msg_Code,Strike,Contract_Type"

LINES = [
    # a file in the usual order, CRLF line ends and a BOM on the header
    ("f1.csv", 0, "\ufeff" + HEADER + "\r"),
    ("f1.csv", 1, "AB,F,H,2024,0,20240102,090005,10.5,T,3\r"),
    ("f1.csv", 2, '"AB ",F,h,2024,0,20240102,090006,,B,1\r'),
    ("f1.csv", 3, "\r"),
    ("f1.csv", 4, "AB,F,H,2024,0,20240102,090007,n/a,T,1\r"),
    ("f1.csv", 5, "AB,F,H,2024,0,20240102,090007,1,5,T,1\r"),
    ("f1.csv", 6, "#========\r"),
    ("f1.csv", 7, "END OF DATA,3 RECORDS\r"),
    ("f1.csv", 8, "AB,F,H,2024,0,20240102,090008,12.5.1,T,1\r"),
    ("f1.csv", 9, "AB,F,H,99999999999,0,20240102,090008,1.0,T,1\r"),
    ("f1.csv", 10, "AB,F,H,-0024,+0,20240102,000001,-.5,T,-7\r"),
    # a reordered header
    ("f2.csv", 0, REORDERED),
    ("f2.csv", 1, "980,020438,20240131,G,2024,1,PIJ,A,0,F"),
    ("f2.csv", 1, "980,020438,20240131,G,2024,1,PIJ,A,0,F"),
    # a file whose header is wrong, and a file without a header line
    ("f3.csv", 0, "Comm,Type,Mth_Code,Year,Strike,Trade_Date,Log_Time,Price,Msg_Code,Volume"),
    ("f3.csv", 1, "AB,F,H,2024,0,20240102,090005,10.5,T,3"),
    ("f4.csv", 1, "AB,F,H,2024,0,20240102,090005,10.5,T,3"),
]


def _df(spark):
    return spark.createDataFrame(LINES, "archive string, line_no bigint, line string")


def test_headers(spark):
    h = {r["archive"]: r for r in headers(_df(spark)).collect()}
    assert h["f1.csv"]["header_ok"] and not h["f1.csv"]["reordered"]
    assert h["f2.csv"]["header_ok"] and h["f2.csv"]["reordered"]
    assert not h["f3.csv"]["header_ok"]
    assert h["f4.csv"]["header"] is None and not h["f4.csv"]["header_ok"]


def test_parse(spark):
    ticks, bad = parse_lines(_df(spark))
    got = {(r["archive"], r["line_no"]): r for r in ticks.collect()}
    assert set(got) == {("f1.csv", 1), ("f1.csv", 2), ("f1.csv", 10), ("f2.csv", 1)}
    assert got[("f1.csv", 1)]["Log_Time"] == 90005 and got[("f1.csv", 1)]["Price"] == 10.5
    assert got[("f1.csv", 2)]["Comm"] == "AB " and got[("f1.csv", 2)]["Mth_Code"] == "h"
    assert got[("f1.csv", 2)]["Price"] is None
    neg = got[("f1.csv", 10)]
    assert (neg["Year"], neg["Strike"], neg["Price"], neg["Volume"]) == (-24, 0.0, -0.5, -7)
    f2 = got[("f2.csv", 1)]
    assert (f2["Comm"], f2["Price"], f2["Log_Time"], f2["Volume"], f2["Contract_Type"]) == ("PIJ", 980.0, 20438, 1, "F")
    bad_keys = {(r["archive"], r["line_no"]) for r in bad.collect()}
    assert {("f1.csv", n) for n in (4, 5, 6, 7, 8, 9)} <= bad_keys
    assert ("f3.csv", 0) in bad_keys and ("f4.csv", 0) in bad_keys
    assert ("f1.csv", 3) not in bad_keys


def test_csv_files_on_storage(spark, tmp_path):
    """Day files written here (made up for the test) parse like staged lines."""
    from tickstar.sources.csv_files import read_tick_csv

    (tmp_path / "tkx_20240102_a00.csv").write_text(
        HEADER + "\r\nAB,F,H,2024,0,20240102,090005,10.5,T,3\r\n\r\nAB,F,H,2024,0,20240102,090006,n/a,T,1\r\n"
    )
    (tmp_path / "tkx_20240103_a00.csv").write_text(REORDERED + "\n980,020438,20240103,G,2024,1,PIJ,A,0,F")
    ticks, bad = read_tick_csv(spark, str(tmp_path))
    got = {(r["archive"], r["line_no"]): r for r in ticks.collect()}
    assert set(got) == {("tkx_20240102_a00.csv", 1), ("tkx_20240103_a00.csv", 1)}
    assert got[("tkx_20240103_a00.csv", 1)]["Comm"] == "PIJ"
    assert {(r["archive"], r["line_no"]) for r in bad.collect()} == {("tkx_20240102_a00.csv", 3)}


def test_odd_bytes_and_line_ends_in_csv_files(spark):
    """Files made up for the test, with damaged lines and headers."""
    from tickstar.sources.csv_files import check_csv_lines, good_ticks, quarantined

    good = b"AB,F,H,2024,0,20240102,090005,10.5,T,3"
    files = {
        "/a/x.csv": b"\xef\xbb\xbf" + HEADER.encode() + b"\r\n" + good + b"\n" + good + b"\r\n\n" + b"\xff" + good + b"\n" + good + b"\r",
        "/b/x.csv": HEADER.encode() + b"\n" + good,
        "/qty.csv": HEADER.replace("Volume", "Qty").encode() + b"\n" + good,
        "/header.csv": HEADER.encode(),
        "/empty.csv": b"",
    }
    checked = check_csv_lines(spark.createDataFrame(list(files.items()), "path string, content binary"))
    assert sorted((r["path"], r["line_no"], r["Volume"]) for r in good_ticks(checked).collect()) == [
        ("/a/x.csv", 1, 3), ("/a/x.csv", 2, 3), ("/a/x.csv", 5, 3), ("/b/x.csv", 1, 3)]
    assert sorted((r["path"], r["line_no"], r["reason"]) for r in quarantined(checked).collect()) == [
        ("/a/x.csv", 4, "not UTF-8"), ("/qty.csv", 0, "file header")]


def test_quotes_enclose_a_field_only_from_its_start(spark):
    """Lines made up for the test."""
    from pyspark.sql import functions as F

    from tickstar.sources.lines import split_fields

    lines = {
        'a,"b,c",d': ["a", '"b,c"', "d"], '"a""b",': ['"a""b"', ""], ',"",': ["", '""', ""], 'a"b,c"': ['a"b', 'c"'],
        '"a,b': None, 'a,"b': None, '"a"b,c': None, 'a,"b"",c': None, '"' + '""' * 20_000 + '"': ['"' + '""' * 20_000 + '"'],
    }
    got = spark.createDataFrame([(t,) for t in lines], "t string").select("t", split_fields(F.col("t")).alias("f")).collect()
    assert {r["t"]: r["f"] for r in got} == lines


def test_stray_line_ends_and_open_quotes_are_bad(spark):
    good = "AB,F,H,2024,0,20240102,090005,10.5,T,3"
    lines = [HEADER, good.replace("AB", '"AB'), good + "\r\r", good.replace("2024,0", "2024\n,0"), good + "\r"]
    ticks, bad = parse_lines(spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "archive string, line_no long, line string"))
    assert [r["line_no"] for r in ticks.collect()] == [4] and sorted(r["line_no"] for r in bad.collect()) == [1, 2, 3]


def test_large_file_is_read_by_several_tasks(spark, tmp_path):
    """One file with 20,000 lines, cut into blocks of 64 KB, gives every line its own number."""
    from tickstar.sources.csv_files import read_tick_csv

    rows = [f"AB,F,H,2024,0,20240102,090005,10.5,T,{i}" if i % 7 else "" if i % 2 else f"bad {i}" for i in range(1, 20_001)]
    (tmp_path / "tkx_20240102_a00.csv").write_text("\r\n".join([HEADER, *rows]))
    (tmp_path / "tkx_20240103_a00.csv").write_text(REORDERED + "\n980,020438,20240103,G,2024,1,PIJ,A,0,F\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 << 10))
    try:
        assert spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count() > 10
        ticks, bad = read_tick_csv(spark, str(tmp_path))
        got = [(r["line_no"], r["Volume"]) for r in ticks.where("Comm = 'AB'").collect()]
        wrong = [(r["line_no"], r["line"]) for r in bad.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(got) == [(i, i) for i in range(1, 20_001) if i % 7]
    assert sorted(wrong) == [(i, f"bad {i}") for i in range(14, 20_001, 14)]
