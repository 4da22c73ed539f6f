"""The exchange's published file listing, as fetched snapshots.

Each snapshot row holds one fetch: when it happened, the HTTP status and the
JSON payload ``{"items": [{"key", "Date", "Data File"}, ...], "count": n}``.
The payload is parsed with ``from_json`` against a declared schema (no
schema inference pass), items are exploded with their position, and every
later step is a plain DataFrame transformation.  Dates of fetches are taken
in UTC from the instant itself, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstar.functions.calendar import file_base_name, listing_date_label, parse_listing_date

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Data File", T.StringType()),
    ]
)
_STRICT = {"allowSingleQuotes": "false"}


def utc_date(ts: F.Column | str) -> F.Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots with ``items`` parsed (NULL when the payload is missing,
    not valid JSON or holds no items array).

    Items are parsed one by one, so an odd one gets NULL fields and the others
    stay.  The payload is read as the first of two array elements: text after
    its closing brace then makes the array invalid or moves its end.
    """
    framed = F.from_json(F.concat(F.lit("["), "payload", F.lit(',"end"]')), "array<string>", _STRICT)
    whole = F.col("payload").rlike(r"^\s*\{") & (F.size(framed) == 2) & (F.get(framed, F.lit(1)) == "end")
    texts = F.from_json(F.get(framed, F.lit(0)), "items array<string>", _STRICT).getField("items")
    item = lambda text: F.from_json(F.when(text.startswith("{"), text), ITEM_SCHEMA, _STRICT)
    return snapshots.dropDuplicates().withColumn("items", F.when(whole, F.transform(texts, item)))


def manifest_scan(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten every parsable listing to one row per item.

    Returns ``(items, rejected)``: the items (fetched_at, pos, key, Date,
    data_file) and the fetches whose payload is NULL or not a JSON object
    with an items array.
    """
    parsed = parse_snapshots(snapshots)
    items = parsed.where(F.col("items").isNotNull()).select(
        "fetched_at", F.posexplode("items").alias("pos", "item")
    ).select(
        "fetched_at",
        F.col("pos").cast("int"),
        F.col("item.key").alias("key"),
        F.col("item.Date").alias("Date"),
        F.col("item").getField("Data File").alias("data_file"),
    )
    rejected = parsed.where(F.col("items").isNull()).select(
        "fetched_at",
        "http_status",
        F.when(F.col("payload").isNull(), "missing payload")
        .otherwise("not a JSON object with an items array")
        .alias("reason"),
    )
    return items, rejected


def drop_incomplete(items: DataFrame) -> DataFrame:
    """Items whose key, Date and file name are all present (empty strings count)."""
    return items.where(
        F.col("key").isNotNull() & F.col("Date").isNotNull() & F.col("data_file").isNotNull()
    )


def latest_entries(items: DataFrame) -> DataFrame:
    """Per fetch, the complete entry with the latest parsed date (lowest position on ties)."""
    dated = drop_incomplete(items).withColumn("file_date", parse_listing_date("Date")).where(
        F.col("file_date").isNotNull()
    )
    # Latest date first, then lowest position; key and file name only break
    # ties between two listings fetched at the same instant.
    best = F.min_by(
        F.struct("pos", "key", "file_date", "data_file"),
        F.struct(
            (-F.unix_date("file_date")).alias("neg_day"),
            F.col("pos"),
            F.col("key"),
            F.col("data_file"),
        ),
    )
    return dated.groupBy("fetched_at").agg(best.alias("e")).select(
        "fetched_at", "e.pos", "e.key", "e.file_date", "e.data_file"
    )


def manifest_fresh(snapshots: DataFrame, as_of: str) -> DataFrame:
    """Whether the previous day's file is published as of ``as_of`` (``yyyy-MM-dd``),
    judged from the last listing fetched by then that has a complete entry."""
    items, _ = manifest_scan(snapshots)
    latest = latest_entries(items).where(utc_date("fetched_at") <= F.to_date(F.lit(as_of)))
    last = latest.agg(F.max_by(F.struct("fetched_at", "key", "file_date", "data_file"), "fetched_at").alias("e"))
    return last.where(F.col("e").isNotNull()).select(
        F.to_date(F.lit(as_of)).alias("as_of"),
        "e.fetched_at",
        "e.key",
        "e.file_date",
        "e.data_file",
        (F.col("e.file_date") == F.date_sub(F.to_date(F.lit(as_of)), 1)).alias("fresh"),
    )


def manifest_fresh_daily(snapshots: DataFrame) -> DataFrame:
    """``manifest_fresh`` evaluated as of every day on which a listing was fetched.

    For each such day D: the last fetch on or before D with a complete entry,
    its newest entry and whether that entry is dated D - 1.
    """
    items, _ = manifest_scan(snapshots)
    latest = latest_entries(items).withColumn("fetch_date", utc_date("fetched_at"))
    days = snapshots.select(utc_date("fetched_at").alias("as_of")).distinct()
    # Both sides are one row per fetch or per day, so this stays small; the
    # as-of step is a carry-forward window over the union ordered by time.
    marks = latest.select(
        F.col("fetch_date").alias("as_of"),
        F.lit(0).alias("_kind"),
        F.struct("fetched_at", "key", "file_date", "data_file").alias("e"),
    )
    probes = days.select("as_of", F.lit(1).alias("_kind"), F.lit(None).cast(marks.schema["e"].dataType).alias("e"))
    frame = Window.orderBy("as_of", "_kind", F.col("e.fetched_at")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = marks.unionByName(probes).select(
        "as_of", "_kind", F.last("e", ignorenulls=True).over(frame).alias("e")
    )
    return carried.where((F.col("_kind") == 1) & F.col("e").isNotNull()).select(
        "as_of",
        "e.fetched_at",
        "e.key",
        "e.file_date",
        "e.data_file",
        (F.col("e.file_date") == F.date_sub(F.col("as_of"), 1)).alias("fresh"),
    )


def previous_day_label(snapshots: DataFrame) -> DataFrame:
    """Per UTC fetch day, the previous calendar day written as the listing writes dates."""
    days = snapshots.select(utc_date("fetched_at").alias("fetch_date")).distinct()
    return days.select("fetch_date", listing_date_label(F.date_sub("fetch_date", 1)).alias("label"))


def manifest_pick_archive(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per successful fetch, the archive to download: the newest complete entry if it
    is dated the day before the fetch.  Returns ``(picks, skipped)``."""
    ok = snapshots.where(F.col("http_status") == 200)
    items, rejected = manifest_scan(ok)
    picks = latest_entries(items).where(
        F.col("file_date") == F.date_sub(utc_date("fetched_at"), 1)
    ).select("fetched_at", "key", "file_date", "data_file")
    failed = snapshots.dropDuplicates().where(
        F.col("http_status").isNull() | (F.col("http_status") != 200)
    ).select("fetched_at", "http_status", F.lit("failed status").alias("reason"))
    return picks, failed.unionByName(rejected)


def csv_name(data_file: str) -> F.Column:
    """Name of the CSV file that a listed archive holds: its last three characters become ``csv``."""
    kept = F.greatest(F.length(data_file) - 3, F.lit(0))
    return F.concat(F.left(F.col(data_file), kept), F.lit("csv"))


def archive_names(items: DataFrame, url_template: str) -> DataFrame:
    """Download address and CSV member name of every distinct complete entry."""
    pairs = drop_incomplete(items).select("key", "data_file").distinct()
    return pairs.select(
        "key",
        "data_file",
        F.replace(F.lit(url_template), F.lit("{key}"), F.col("key")).alias("url"),
        csv_name("data_file").alias("csv_name"),
    )


def missed_files(snapshots: DataFrame, day_files: DataFrame) -> DataFrame:
    """Every day file ever listed: when it was first listed, picked by a daily run, and landed.

    ``status`` is ``not_landed``, ``missed`` (landed, but no run picked it) or ``loaded``.
    """
    file = ["file_date", "data_file"]
    items, _ = manifest_scan(snapshots)
    listed = (
        items.where(F.col("key").isNotNull() & (F.col("data_file") != ""))
        .withColumn("file_date", parse_listing_date("Date")).where(F.col("file_date").isNotNull())
        .groupBy(*file).agg(F.min("fetched_at").alias("first_listed_at"))
    )
    picks, _ = manifest_pick_archive(snapshots)
    picked = picks.groupBy(*file).agg(F.min("fetched_at").alias("picked_at"))
    landed = day_files.groupBy(file_base_name("path").alias("_name")).agg(F.min("modificationTime").alias("landed_at"))
    status = F.when(F.col("landed_at").isNull(), "not_landed").when(F.col("picked_at").isNull(), "missed").otherwise("loaded")
    return (
        listed.join(picked, file, "left").join(landed, csv_name("data_file") == F.col("_name"), "left")
        .select(*file, "first_listed_at", "picked_at", "landed_at", status.alias("status"))
    )


def manifest_changes(snapshots: DataFrame) -> DataFrame:
    """Entries added, removed and altered between successive parsable listings."""
    parsed = parse_snapshots(snapshots).where(F.col("items").isNotNull())
    fetches = parsed.select("fetched_at").distinct()
    # One row per fetch: a global window over fetches is small (a few a day).
    order = Window.orderBy("fetched_at")
    pairs = fetches.select("fetched_at", F.lag("fetched_at").over(order).alias("previous_fetched_at"))
    items, _ = manifest_scan(snapshots)
    per_key = items.where(F.col("key").isNotNull()).groupBy("fetched_at", "key").agg(
        F.min_by(F.struct("Date", "data_file"), F.struct("pos", "Date", "data_file")).alias("v")
    )
    cur = per_key.join(pairs, "fetched_at").select(
        "fetched_at", "previous_fetched_at", "key", F.col("v").alias("cur")
    )
    prev_items = per_key.select(F.col("fetched_at").alias("earlier"), "key", F.col("v").alias("prev"))
    later = pairs.where(F.col("previous_fetched_at").isNotNull()).select(
        F.col("fetched_at").alias("later"), F.col("previous_fetched_at").alias("earlier")
    )
    prev = prev_items.join(later, "earlier").select(F.col("later").alias("fetched_at"), "key", "prev")
    both = cur.where(F.col("previous_fetched_at").isNotNull()).drop("previous_fetched_at").join(
        prev, ["fetched_at", "key"], "full_outer"
    )
    same = F.col("cur.Date").eqNullSafe(F.col("prev.Date")) & F.col("cur.data_file").eqNullSafe(
        F.col("prev.data_file")
    )
    counts = both.groupBy("fetched_at").agg(
        F.count(F.when(F.col("prev").isNull(), F.lit(1))).alias("added"),
        F.count(F.when(F.col("cur").isNull(), F.lit(1))).alias("removed"),
        F.count(F.when(F.col("cur").isNotNull() & F.col("prev").isNotNull() & ~same, F.lit(1))).alias(
            "changed"
        ),
    )
    return (
        pairs.where(F.col("previous_fetched_at").isNotNull())
        .join(counts, "fetched_at", "left")
        .select(
            "fetched_at",
            "previous_fetched_at",
            F.coalesce("added", F.lit(0)).cast("long").alias("added"),
            F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
            F.coalesce("changed", F.lit(0)).cast("long").alias("changed"),
        )
    )
