"""Landed CSV day files loaded one after another in plain Python, to compare Spark's results with."""

from __future__ import annotations

import csv
import datetime as dt
import re

from tickstar.schemas import TICK_COLUMNS

INTEGER, DECIMAL = re.compile(r"[+-]?[0-9]+"), re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _value(column, text):
    """The typed value; fails for text that is no plain number of the column's kind."""
    if text == "":
        return None
    if column in ("Strike", "Price"):
        return float(DECIMAL.fullmatch(text)[0])
    if column in ("Year", "Trade_Date", "Log_Time", "Volume"):
        number = int(INTEGER.fullmatch(text)[0])
        return number if -(2**31) <= number < 2**31 else int("too large")
    return text


def good_lines(content: bytes) -> list[tuple[int, dict]]:
    """Line number and tick of every good line."""
    lines = [line.removesuffix(b"\r") for line in content.split(b"\n")]
    header = lines[0].decode("utf-8", "replace").removeprefix("\ufeff").split(",")
    found = []
    for number, line in enumerate(lines[1:], 1) if sorted(header) == sorted(TICK_COLUMNS) else []:
        try:
            fields = next(csv.reader([line.decode()], strict=True))
            if len(fields) == len(header):
                found.append((number, {c: _value(c, v) for c, v in zip(header, fields)}))
        except (ValueError, TypeError, StopIteration, csv.Error):
            pass
    return found


def real_day(key):
    try:
        return dt.datetime.strptime(str(key), "%Y%m%d").date() if key and key > 10**7 else None
    except ValueError:
        return None


def batch(path: str) -> str:
    return path.rsplit("/", 1)[-1].removesuffix(".csv")


def loads(files):
    """After all loads of each moment: the moment and the ticks that every batch then holds."""
    held, order = {}, sorted(files, key=lambda f: (f["modificationTime"], f["path"]))
    for i, f in enumerate(order):
        if lines := good_lines(f["content"] or b""):
            held[batch(f["path"])] = lines
        if i + 1 == len(order) or order[i + 1]["modificationTime"] > f["modificationTime"]:
            yield f["modificationTime"], held


def summary_versions(files) -> set[tuple]:
    """Every version of the summary, from a recount of all held ticks after each moment."""
    open_, done = {}, set()
    for at, held in loads(files):
        groups: dict = {}
        for lines in held.values():
            for _, t in lines:
                if t["Msg_Code"] == "T" and t["Comm"] is not None and (day := real_day(t["Trade_Date"])):
                    groups.setdefault((t["Comm"], day), []).append(t)
        now = {}
        for key, ticks in groups.items():
            volumes, prices = ([t[c] for t in ticks if t[c] is not None] for c in ("Volume", "Price"))
            now[key] = (len(ticks), sum(volumes) if volumes else None, max(prices, default=None), min(prices, default=None))
        for key in set(open_) | set(now):
            if key in open_ and open_[key][1] != now.get(key):
                since, was = open_.pop(key)
                done.add((*key, since, at, *was))
            if key in now and key not in open_:
                open_[key] = (at, now[key])
    return done | {(*key, since, None, *state) for key, (since, state) in open_.items()}


def tape(files) -> list[tuple]:
    """Messages of the final fact in time order, numbered within each day."""
    held = dict([*loads(files)][-1][1]) if files else {}
    rows = []
    for name, lines in held.items():
        for number, t in lines:
            day, clock = real_day(t["Trade_Date"]), t["Log_Time"]
            if t["Msg_Code"] in ("A", "B", "T") and day and clock is not None and 0 <= clock < 240000 and clock % 100 < 60 and clock // 100 % 100 < 60:
                time = dt.datetime.combine(day, dt.time(clock // 10000, clock // 100 % 100, clock % 100))
                rows.append((day, time, name, number, *[t[c] for c in ("Comm", "Contract_Type", "Mth_Code", "Year", "Strike", "Msg_Code", "Price", "Volume")]))
    rows.sort(key=lambda r: r[:4])
    count: dict = {}
    out = []
    for day, time, name, _, *rest in rows:
        count[day] = count.get(day, 0) + 1
        out.append((day, count[day], time, name, *rest))
    return out
