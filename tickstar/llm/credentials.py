"""Secrets in texts, written with DataFrame functions only.

Strong patterns (a key with a long value, an access id, a long hex string)
are reported by themselves.  Weak parts of a credential (a login name, a short
password, the address of a service) mean little alone: each is reported only
if a part that completes it stands within the same scope of the text, found by
an interval join of the parts on their places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import stored

_IS = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i:(password|passwd|secret|token|api_?key)){_IS}([A-Za-z0-9+/_.=-]+)"
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Strong kinds, in the order in which spans of one start are listed; weak kinds follow.
STRONG = ("assign", "access", "hex")
WEAK = {
    "identifier": rf"\b(?i:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?){_IS}[A-Za-z0-9._@+-]{{3,}}",
    "secret": rf"\b(?i:pass(?:word|wd)?|pwd|secret|token|api_?key|private_?key){_IS}[A-Za-z0-9+/_.=!@#-]{{4,}}",
    "endpoint": rf"\b(?i:(?:https?|ftp|postgres(?:ql)?|mysql|redis|mongodb|amqp)://[^\s\"'<>]+|(?:host|endpoint|server){_IS}[A-Za-z0-9.-]{{3,}})",
}
KINDS = (*STRONG, *WEAK)
CHUNK = 128
_SECRET_WORDS = ("pass", "pwd", "secret", "token", "api", "private")


def _chained(items: Column, first: Column, follow: Callable[[Column, Column], Column]) -> Column:
    """What ``follow(previous, item)`` gives for each item of an array in turn, ``first`` being the first previous one.

    An array grows by being copied, so results are gathered in short arrays
    that are joined at the end.
    """
    def of_chunk(before: Column, chunk: Column) -> Column:
        return F.aggregate(chunk, F.array(before), lambda found, x: F.concat(found, F.array(follow(F.element_at(found, -1), x))))

    def of_all(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(CHUNK))
        return F.aggregate(starts, F.array(F.array(first)), lambda found, i: F.concat(
            found, F.array(of_chunk(F.element_at(F.element_at(found, -1), -1), F.slice(every, i, F.lit(CHUNK))))))

    # As the variable of a function, the items are found once and not again for each short array.
    gathered = F.transform(F.array(items), of_all)[0]
    # Each short array begins with the last result of the one before.
    return F.flatten(F.transform(gathered, lambda found: F.slice(found, 2, CHUNK)))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern as (start, rank, end, hit), in code points.

    Splitting at the pattern gives the texts between the matches, whose
    lengths, with those of the matches, give each place.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    match = "struct<start:int,rank:int,end:int,hit:string>"

    def following(previous: Column, x: Column) -> Column:
        start = previous["end"] + F.length(x["gap"])
        return F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(x["hit"])).alias("end"), x["hit"].alias("hit"))

    first = F.struct(F.lit(0).alias("start"), F.lit(0).alias("rank"), F.lit(0).alias("end"), F.lit("").alias("hit")).cast(match)
    found = _chained(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), first, following)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{match}>"))


def _any_word(text: Column, words: tuple[str, ...]) -> Column:
    lower = F.lower(text)
    return F.greatest(*[F.contains(lower, F.lit(w)) for w in words])


def _scan(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Strong spans and weak parts of each document, keyed by its id and a hash of its text."""
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,hit:string>>")
    has_word = _any_word(body, _SECRET_WORDS)
    assigned = F.filter(
        _matches(body, ASSIGN, "assign"), lambda m: F.length(F.regexp_extract(m["hit"], ASSIGN, 2)) >= 12)
    strong = F.concat(
        F.when(has_word, assigned).otherwise(none),
        F.when(F.contains(body, F.lit("AKIA")), _matches(body, ACCESS, "access")).otherwise(none),
        _matches(body, HEX, "hex"),
    )
    weak = F.concat(*[_matches(body, pattern, kind) for kind, pattern in WEAK.items()])
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"]))
    return docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("text_hash"), bare(strong).alias("strong"),
        # Only a secret word or a hex string can complete a weak part.
        F.when(has_word | body.rlike(HEX), bare(weak)).otherwise(bare(none)).alias("weak"),
    )


def _completed(scanned: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a completing part at most ``scope`` characters away, per document.

    Secrets complete identifiers and endpoints, and the other way round.  The
    join meets parts in stretches of ``scope`` characters, which hold few: a weak
    part in all that it touches, the others also in those beside them.
    """
    ranks = {kind: i for i, kind in enumerate(KINDS)}
    key = ["doc_id", "text_hash"]
    parts = (
        scanned.where(F.size("weak") > 0)
        .select(*key, F.explode(F.concat("strong", "weak")).alias("p")).select(*key, "p.*").distinct()
        .withColumn("is_secret", F.col("rank").isin(ranks["assign"], ranks["hex"], ranks["secret"]))
    )
    stretches = lambda beside: F.explode(F.sequence(
        F.floor(F.col("start") / scope) - beside, F.floor(F.col("end") / scope) + beside))
    others = parts.select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("start").alias("_start"),
        F.col("end").alias("_end"), (~F.col("is_secret")).alias("_completes"),
        stretches(1).alias("_stretch"),
    )
    near = (
        F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash"))
        & (F.col("stretch") == F.col("_stretch")) & (F.col("is_secret") == F.col("_completes"))
        & (F.col("_start") - F.col("end") <= scope) & (F.col("start") - F.col("_end") <= scope)
        & ((F.col("_start") >= F.col("end")) | (F.col("start") >= F.col("_end")))
    )
    return (
        parts.where(F.col("rank") >= len(STRONG)).withColumn("stretch", stretches(0)).join(others, near, "left_semi")
        .groupBy(*key).agg(F.collect_set(F.struct("start", "rank", "end")).alias("completed"))
    )


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """Rows (doc_id, text_hash, secrets), one for each row of ``docs``.

    ``secrets`` lists (kind, start, end) by start, then kind; places count code
    points from 0, the end exclusive.  Weak parts that lie in a strong span are
    left out.  A null or empty text has none.
    """
    scanned = stored(_scan(docs, doc_id, text), "secret-parts")
    completed = _completed(scanned, scope).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "completed")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash"))
    kinds = F.array(*map(F.lit, KINDS))
    new = F.filter(F.coalesce("completed", F.array().cast("array<struct<start:int,rank:int,end:int>>")), lambda w: ~F.exists(
        "strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    return scanned.join(completed, same, "left").select(
        "doc_id", "text_hash",
        F.transform(F.array_sort(F.concat("strong", new)), lambda s: F.struct(
            F.element_at(kinds, s["rank"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"),
    )


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in its text replaced by ``mask``; all columns and rows stay."""
    found = (
        find_secrets(docs, doc_id, text).where(F.size("secrets") > 0).dropDuplicates(["doc_id", "text_hash"])
        .select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("secrets").alias("_secrets"))
    )
    body = F.col(text)
    same = F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64(body) == F.col("_hash"))

    def following(previous: Column, s: Column) -> Column:
        """The text since the last secret and the mask in place of this one; nothing if that one covers it."""
        at = previous["at"]
        before = F.substring(body, at + 1, F.greatest(s["start"] - at, F.lit(0)))
        return F.struct(
            F.greatest(at, s["end"]).alias("at"), F.when(s["end"] <= at, F.lit("")).otherwise(F.concat(before, F.lit(mask))).alias("piece"))

    pieces = _chained(F.col("_secrets"), F.struct(F.lit(0).alias("at"), F.lit("").alias("piece")), following)
    rest = F.substring(body, F.array_max(F.transform("_secrets", lambda s: s["end"])) + 1, F.length(body))
    masked = F.concat(F.array_join(F.transform(pieces, lambda p: p["piece"]), ""), rest)
    return docs.join(found, same, "left").withColumn(
        text, F.when(F.col("_secrets").isNull(), body).otherwise(masked)).select(*docs.columns)
