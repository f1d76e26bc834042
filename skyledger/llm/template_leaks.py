"""Benchmark questions in a corpus, also with other numbers and names.

Text becomes a template: each number, name and unit turns into one
placeholder, however many words it has.  Runs of eight template words are
hashed and joined with those of the benchmark.  Where enough of a question is
found, the words behind its placeholders are compared: the same value in the
question must stand for the same value in the document throughout.  Runs of
plain words are joined too, for copies that lost their capitals or stops.
Questions shorter than a run are found word for word, by shorter runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import settings

#: Template words in a hashed run: 2 ** DOUBLINGS.
DOUBLINGS = 3

#: The same for items with fewer words than that.  Items that are shorter still
#: say too little to tell a copy from chance.
SHORT_DOUBLINGS = 2

#: Least share of a question's runs that a document must hold.
MIN_SHARE = 0.4

#: Runs count as one stretch if their places shifted by up to half as many words.
BAND = 32

#: A run table or a list of found documents up to this size is broadcast.
BROADCAST_ROWS = 1_000_000

#: Units that count as such right after a number.
UNITS = (
    "mm|cm|dm|m|km|in|inches|ft|feet|yd|yards|mi|miles|mg|g|kg|t|oz|lb|lbs|ml|cl|l|litres|liters|gal|"
    "s|sec|seconds|min|minutes|h|hours|days|weeks|months|years|mph|kmh|c|f|k|pa|hpa|bar|w|kw|j|kj|cal|"
    "kcal|v|a|hz|khz|mhz|ghz|b|kb|mb|gb|tb|usd|eur|gbp|dollars|cents|euros|pounds|percent"
)

_NAME, _NUMBER, _UNIT, _OPENING, _JOINT = "\x01", "\x02", "\x03", "\x04", "\x05"


def plain_words(text: Column) -> Column:
    """The text's words in lower case, one space apart."""
    return F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def typed_words(text: Column) -> Column:
    """The text's words in lower case, one space apart, with a mark before each
    name, number and unit.

    Neighbouring capitalised words are one name, and a number's digits are one
    word with what separates them.  A capitalised word that opens a sentence
    may be a name or not, so it has a mark of its own."""
    text = F.regexp_replace(text, r"[\x01\x04\x05]", " ")
    text = F.regexp_replace(
        text, r"(\p{N})(?:[^\p{L}\p{N}\s]|[ \u00A0\u202F](?=\p{N}{3}(?!\p{N})))(?=\p{N})", f"$1{_JOINT}"
    )
    text = F.regexp_replace(
        text, r"[ '’-](?=\p{Lu})(?<=(?<![\p{L}\p{N}])\p{Lu}[\p{L}\p{N}]{0,40}[ '’-])", _JOINT
    )
    text = F.regexp_replace(text, r"([\p{Ll}\p{N},;] )(?=\p{Lu})", f"$1{_NAME}")
    text = F.regexp_replace(text, r"(?=\p{Lu})(?<![\p{L}\p{N}\x01\x05])", _OPENING)
    plain = F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\x01\x04\x05]+", " ")))
    numbers = F.regexp_replace(plain, r"( |^)(?=\p{N})", f"$1{_NUMBER}")
    return F.regexp_replace(numbers, rf"(\x02[\p{{N}}\x05]+ )\x01?(?=(?:{UNITS})(?: |$))", f"$1{_UNIT}")


def template(typed: Column) -> Column:
    """Typed words with only the mark left of each marked word; sentence
    openings count as names."""
    named = F.regexp_replace(typed, r"[\x01\x04][^ ]+", _NAME)
    return F.regexp_replace(named, r"([\x02\x03])[^ ]+", "$1")


def with_runs(rows: DataFrame, short: bool) -> DataFrame:
    """``rows`` with ``runs`` and ``plain_runs`` in place of ``typed`` and
    ``plain``: hashes of all runs of 2 ** DOUBLINGS words, in order.  Those of
    two neighbouring runs make the hash of one twice as long.  ``short_runs``
    are plain runs of 2 ** SHORT_DOUBLINGS words, and empty unless ``short``."""
    rows = rows.withColumns({
        "runs": F.transform(F.split(template(F.col("typed")), " "), lambda w: F.xxhash64(w)),
        "plain_runs": F.transform(F.split("plain", " "), lambda w: F.xxhash64(w, F.lit("plain"))),
    }).drop("typed", "plain")
    rows = rows.withColumn("short_runs", F.array().cast("array<bigint>"))
    for k in range(DOUBLINGS):
        if short and k == SHORT_DOUBLINGS:
            rows = rows.withColumn("short_runs", F.col("plain_runs"))
        for name in ("runs", "plain_runs"):
            left = F.greatest(F.size(name) - 2**k, F.lit(0))
            pairs = F.zip_with(F.slice(name, 1, left), F.slice(name, 1 + 2**k, left), lambda a, b: F.xxhash64(a, b))
            rows = rows.withColumn(name, pairs)
    return rows


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds at least
    ``min_share`` of the item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  ``share`` is the part of the item's runs found in one stretch,
    ``slots`` the number of its placeholders there and ``changed`` how many of
    them hold another value than in the item; both are 0 where only the plain
    words match.  An item of four to seven words must be there as a whole, word
    for word.  Null texts and items of fewer words match nothing.  Repeated rows
    count once."""
    settings.checkpoint_root(docs.sparkSession)
    text = F.col("text")
    items = benchmark.filter("item_id is not null and text is not null").select(
        "item_id", F.xxhash64("text").alias("version"), typed_words(text).alias("typed"), plain_words(text).alias("plain")
    ).distinct()
    own = with_runs(items, short=True)
    kinds = {"runs": own, "plain_runs": own, "short_runs": own.filter(F.size("plain_runs") == 0)}
    wanted = reduce(DataFrame.union, [
        rows.select(
            "item_id", "version", F.lit(kind).alias("kind"), F.size(kind).alias("all_runs"),
            F.posexplode_outer(kind).alias("item_at", "run"),
        )
        for kind, rows in kinds.items()
    ])
    any_short = not wanted.filter("kind = 'short_runs' and run is not null").isEmpty()
    seen = docs.select("doc_id", typed_words(text).alias("typed"), plain_words(text).alias("plain"))
    seen = with_runs(seen, any_short)
    # The outer form, as Spark would compute the runs again to filter for the other.
    seen = seen.select("doc_id", F.posexplode_outer(F.concat(*kinds)).alias("at", "run"))
    pair = ["doc_id", "item_id", "version", "kind", "all_runs"]
    shifts = (
        seen.filter("doc_id is not null")
        .join(_broadcast_if_small(wanted), "run")
        .groupBy(*pair, (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("held"))
    )
    # Bands overlap by half, so near shifts are together in one of them.
    bands = F.array(F.floor(F.col("shift") / BAND) * 2, F.floor(F.col("shift") / BAND + 0.5) * 2 + 1)
    stretches = shifts.withColumn("band", F.explode(bands)).groupBy(*pair, "band").agg(
        F.sort_array(F.collect_list(F.struct(F.size("held").alias("n"), "shift", "held")), asc=False).alias("parts")
    )
    places = lambda part, held: F.transform(held, lambda at: F.struct(at.alias("item_at"), part["shift"].alias("shift")))
    # Each run of the item counts at the shift that holds most of the item.
    joined = F.aggregate(
        "parts",
        F.array().cast("array<struct<item_at:int,shift:int>>"),
        lambda known, part: F.concat(known, places(part, F.array_except(part["held"], known["item_at"]))),
    )
    single = F.transform("parts", lambda part: places(part, part["held"]))
    is_short = F.col("kind") == "short_runs"
    found = (
        stretches.select(*pair, F.explode(F.when(is_short, single).otherwise(F.concat(F.array(joined), single))).alias("places"))
        .filter(F.size("places") >= F.when(is_short, 1.0).otherwise(min_share) * F.col("all_runs"))
        .withColumn("share", F.size("places") / F.col("all_runs"))
        .checkpoint()
    )
    templates = found.filter("kind = 'runs'")
    # Only the documents found are read again, for the words behind the marks.
    texts = docs.select("doc_id", "text").join(_broadcast_if_small(templates.select("doc_id").distinct()), "doc_id")
    both = (
        texts.select("doc_id", F.split(typed_words(text), " ").alias("theirs"))
        .join(templates, "doc_id")
        .join(items.select("item_id", "version", F.split("typed", " ").alias("ours")), ["item_id", "version"])
    )
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.transform(
        F.sequence(p["item_at"], p["item_at"] + 2**DOUBLINGS - 1),
        lambda at: F.struct(
            at.alias("at"), F.get("ours", at).alias("ours"), F.get("theirs", at + p["shift"]).alias("theirs")
        ),
    ))))
    slots = F.filter(words, lambda p: p["ours"].rlike(r"^[\x01-\x04]"))
    checked = both.select("doc_id", "item_id", "share", slots.alias("slots")).checkpoint()
    # What opens a sentence is often no name, and may differ each time.
    named = F.transform(
        F.filter("slots", lambda p: ~p["ours"].startswith(_OPENING) & ~p["theirs"].startswith(_OPENING)),
        lambda p: F.struct(p["ours"].alias("ours"), p["theirs"].alias("theirs")),
    )
    stands_for = F.size(F.array_distinct(named)) == F.size(F.array_distinct(named["ours"]))
    differs = lambda p: F.substring(p["ours"], 2, 1 << 30) != F.substring(p["theirs"], 2, 1 << 30)
    count = lambda found: F.size(F.array_distinct(found["at"]))
    good = checked.filter(stands_for).select(
        "doc_id", "item_id", "share", count(F.col("slots")).alias("slots"), count(F.filter("slots", differs)).alias("changed")
    )
    # Where a template was compared, its values decide.
    copies = found.filter("kind != 'runs'").join(checked.select("doc_id", "item_id").distinct(), ["doc_id", "item_id"], "left_anti")
    return (
        good.union(copies.select("doc_id", "item_id", "share", F.lit(0), F.lit(0)))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("share", "slots", "changed")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = leaked_items(docs, benchmark, min_share).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def corpus_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return leaked_items(read("documents"), read("benchmark"))
