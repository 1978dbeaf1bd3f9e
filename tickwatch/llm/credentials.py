"""Secrets in texts, and weak candidates that count only together.

Clear cases (an assigned password or token, a cloud access id, a long run of
hex digits) are always reported. A login name, a short password or a service
address is no secret by itself. Such candidates are reported when parts that
complete each other stand in one scope: they are joined by position to the
nearest part of each other role in the same text.

Everything here is DataFrame functions; no Python runs in tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.tables import kept, read_table, small

SCOPE = 200  # characters within which parts belong together

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)" + VALUE + "([A-Za-z0-9+/_.=-]+)"
# Patterns, the kinds of their matches and the role of these. A pattern with two
# kinds gives the first if its value is long, else the second.
PATTERNS = (
    (ASSIGN, ("assign", "short"), "secret"),
    ("AKIA[A-Z0-9]{12,}", ("access",), "identifier"),
    ("[0-9a-f]{32,}", ("hex",), "secret"),
    (r"(?i)\b(user|username|login|account|client_?id)" + VALUE + "([A-Za-z0-9@+/_.-]{3,})", ("login",), "identifier"),
    (r"\b[a-z][a-z0-9+]{1,11}://[A-Za-z0-9._~:/?#@!$&*+,;=%-]{4,}", ("endpoint",), "endpoint"),
)
# In the order in which kinds with equal starts are listed; the first three are reported by themselves.
KINDS = ("assign", "access", "hex", "short", "login", "endpoint")
BASE = KINDS[:3]
LONG = 8  # characters that an assigned value has at least if it is a secret by itself
MASK = "[removed]"


def _matches(text: Column, number: int) -> Column:
    """Matches of one pattern in order: kind, role, length, and the length of the text since the last match."""
    pattern, kinds, role = PATTERNS[number]

    def describe(match: Column) -> Column:
        long = F.char_length(F.regexp_extract(match, pattern, 2)) >= LONG if len(kinds) == 2 else F.lit(True)
        return F.struct(F.when(long, kinds[0]).otherwise(kinds[-1]).alias("kind"), F.char_length(match).alias("length"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    pairs = F.arrays_zip(F.transform(found, describe).alias("found"), gaps.alias("gap"))
    rows = F.transform(
        F.filter(pairs, lambda p: p["found"].isNotNull()),
        lambda p, i: F.struct(
            F.lit(number).alias("pattern"), i.alias("i"), p["found"]["kind"].alias("kind"), F.lit(role).alias("role"),
            p["found"]["length"].alias("length"), p["gap"].alias("gap"),
        ),
    )
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast(PARTS))


PARTS = "array<struct<pattern:int,i:int,kind:string,role:string,length:int,gap:int>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """The reported spans of every whole text, one row per input row.

    Columns: ``doc_id``, ``text_key`` (MD5 of a text with matches, else null)
    and ``spans``, an array of (start, kind number, end) in that order, by code
    points, end exclusive. Null and empty texts have no spans. Repeated rows
    and rows without an id stay rows of their own.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    parts = F.concat(*(_matches(text, k) for k in range(len(PATTERNS))))
    found = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"), parts.alias("parts")).select(
        "doc_id", "parts", F.when(F.size("parts") > 0, F.md5("text")).alias("text_key"), F.monotonically_increasing_id().alias("row")
    )
    found = kept(found)
    none = found.filter(F.size("parts") == 0).select("doc_id", "text_key", F.array().cast(SPANS).alias("spans"))

    so_far = Window.partitionBy("row", "pattern").orderBy("i")
    placed = (
        found.filter(F.size("parts") > 0)
        .select("row", "doc_id", "text_key", F.inline("parts"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .select("row", "doc_id", "text_key", "kind", "role", (F.col("end") - F.col("length")).alias("start"), "end")
    )
    base = placed.filter(F.col("kind").isin(*BASE))
    reported = base.select("row", "doc_id", "text_key", "start", "kind", "end").unionByName(_linked(placed))
    number = F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int")
    spans = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", number.alias("kind"), "end"))).alias("spans"))
    some = found.filter(F.size("parts") > 0).select("row", "doc_id", "text_key").join(spans, "row", "left")
    return none.unionByName(some.select("doc_id", "text_key", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _linked(placed: DataFrame) -> DataFrame:
    """Weak candidates with complementary parts in scope.

    A short secret needs an identifier or an endpoint, a login a secret, and an
    endpoint both others. Texts are cut into stretches of one scope. A
    candidate is joined with the first and last part of each role in its own
    and the two neighbouring stretches, which include the nearest ones, so the
    join gives a few rows for each candidate however many parts a text has.
    """
    stretch = F.floor(F.col("start") / SCOPE)
    ends = placed.groupBy("row", stretch.alias("stretch"), F.col("role").alias("other")).agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    weak = placed.filter(~F.col("kind").isin(*BASE)).withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    near = (F.abs(F.col("first") - F.col("start")) <= SCOPE) | (F.abs(F.col("last") - F.col("start")) <= SCOPE)
    has = lambda role: F.bool_or(F.col("other") == role)
    return (
        weak.join(ends, ["row", "stretch"])
        .filter(near)
        .groupBy("row", "doc_id", "text_key", "start", "kind", "end")
        .agg(has("identifier").alias("identifier"), has("secret").alias("secret"), has("endpoint").alias("endpoint"))
        .filter(
            F.when(F.col("kind") == "short", F.col("identifier") | F.col("endpoint"))
            .when(F.col("kind") == "login", F.col("secret"))
            .otherwise(F.col("identifier") & F.col("secret"))
        )
        .select("row", "doc_id", "text_key", "start", "kind", "end")
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row: counts of the clear kinds, a digest of their spans, and all spans as text."""
    name = lambda s: F.concat_ws(":", F.element_at(F.lit(list(KINDS)), s["kind"]), s["start"], s["end"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k + 1)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] <= len(BASE))
    return find_secrets(docs).select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(BASE)),
        F.sha2(F.array_join(F.transform(base, name), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", name), ",").alias("spans"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every reported span replaced by a mark; all rows and columns stay.

    ``n_chars``, if there is one, follows the new text.
    """
    found = find_secrets(docs).filter(F.size("spans") > 0).select("doc_id", "text_key", "spans").dropDuplicates(["doc_id", "text_key"])
    found = small(kept(found))
    # What stays lies between the furthest end so far and the next start.
    state = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("kept")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["kept"])
            .otherwise(F.concat(a["kept"], F.array(F.substring("document.text", a["at"] + 1, s["start"] - a["at"]))))
            .alias("kept"),
        ),
    )
    rest = lambda a: F.array_join(F.concat(a["kept"], F.array(F.substring("document.text", a["at"] + 1, F.char_length("document.text")))), MASK)
    packed = docs.select(F.struct(*docs.columns).alias("document"))
    same = F.col("document.doc_id").cast("long").eqNullSafe(found["doc_id"]) & (F.md5("document.text") == found["text_key"])
    masked = packed.join(found, same, "left").select(
        "document", F.when(F.col("spans").isNull(), F.col("document.text")).otherwise(F.transform(F.array(state), rest)[0]).alias("new")
    )
    new = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        changed = ~F.col("new").eqNullSafe(F.col("document.text"))
        new["n_chars"] = F.when(changed, F.char_length("new")).otherwise(F.col("document.n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every whole document."""
    return secret_report(read_table(spark, data_dir, "documents"))
