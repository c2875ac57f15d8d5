"""Secret scanning with multipart credential linking, in DataFrame expressions only.

Strong patterns (a secret assigned to a telling name, an access key, a long hex
run) are reported wherever they occur. Weak parts are not: a user name, a short
password or an endpoint alone leaks nothing. They are reported only when
complementary parts stand in the same paragraph or block of settings, which ends
at a blank line, however long the parts are and whatever stands between them. Each
secret is linked with the nearest user name and the nearest endpoint there, by the
gap between their intervals, so that other names and links stay.

Regular expressions give matches without positions, so a text is also split at
the matches: the running sum of gap and match lengths is where each match lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm.workspace import stored

_VALUE = r"[A-Za-z0-9+/_.=-]+"
_IS = r"""["']?\x20*[:=]\x20*["']?"""

# Kind, pattern, the group whose length counts, and its least length.
STRONG = (
    ("assign", rf"((?i:password|passwd|secret|token|api_?key)){_IS}({_VALUE})", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
WEAK = (
    ("identifier", rf"(?i:user(?:name)?|login|account|client_?id|access_?id){_IS}([A-Za-z0-9@._+-]+)", 1, 3),
    ("part", rf"(?i:password|passwd|pass|pwd|secret|token|api_?key|credential|private_?key){_IS}([^\s\"',;]+)", 1, 4),
    ("endpoint", rf"(?:[a-z][a-z0-9+.]{{1,15}}://|(?i:host|server|endpoint){_IS})([A-Za-z0-9\[][^\s\"'<>,;]*)", 1, 3),
)
PARAGRAPH_END = ("break", r"\n[\x20\t]*\n", 0, 2)
KINDS = [kind for kind, *_ in (*STRONG, *WEAK)]
MASK = "[secret]"


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (kind, gap before the match, its length, whether it counts), in text order."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    value = whole if group == 0 else F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length)
    rows = F.transform(
        F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("size"), value.alias("value")),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].alias("gap"), m["size"].alias("size"), (m["value"] >= least).alias("counts")),
    )
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:string,gap:int,size:int,counts:boolean>>"))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, with ``secrets``: (kind, start, end, strong) in text order.

    Positions count code points, ends are exclusive. Strong kinds are ``assign``,
    ``access`` and ``hex``. A weak ``part`` (a short secret) needs an identifier or an
    endpoint in its paragraph. A weak ``identifier`` must be the nearest one to a secret
    there, and so must an ``endpoint``, which also needs an identifier. Strong finds
    count as such complements. A null or empty text has an empty array; repeated rows are scanned each for itself.
    """
    content = F.col(text)
    weak = [_matches(content, *kind) for kind in WEAK]
    # Paragraph ends matter only to texts with weak parts.
    breaks = F.when(F.size(F.concat(*weak)) > 0, _matches(content, *PARAGRAPH_END)).otherwise(F.slice(weak[0], 1, 0))
    found = F.concat(*[_matches(content, *kind) for kind in STRONG], *weak, breaks)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.monotonically_increasing_id().alias("__row"), F.struct(F.lit(0).alias("__one"), *others).alias("__doc"), found.alias("__found"))
    rows = rows.select("__row", "__doc", F.posexplode_outer("__found").alias("__at", "__m")).repartition("__row")

    # The document's own columns ride on its first row only.
    in_kind = Window.partitionBy("__row", "__m.kind").orderBy("__at")
    end = F.sum(F.col("__m.gap") + F.col("__m.size")).over(in_kind)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("__m.size")).withColumn("kind", F.col("__m.kind"))
    rows = rows.where("kind IS NULL OR __m.counts")

    in_text = Window.partitionBy("__row").orderBy("start")
    paragraph = F.count(F.when(F.col("kind") == "break", 1)).over(in_text.rangeBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("paragraph", paragraph)
    together = Window.partitionBy("__row", "paragraph")

    before = together.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    after = together.orderBy("start").rowsBetween(1, Window.unboundedFollowing)

    def beside(*kinds: str) -> Column:
        return F.count(F.when(F.col("kind").isin(*kinds), 1)).over(together) > 0

    def looks_back(*kinds: str) -> Column:
        """For a secret: whether the nearest of these parts ends before it (true) or begins behind it (false); null without any."""
        one = F.col("kind").isin(*kinds)
        gap_before = F.col("start") - F.max(F.when(one, F.col("end"))).over(before)
        gap_after = F.min(F.when(one, F.col("start"))).over(after) - F.col("end")
        nearest = F.when(gap_after.isNull() | (gap_before <= gap_after), gap_before.isNotNull()).otherwise(F.lit(False))
        return F.when(is_secret & (gap_before.isNotNull() | gap_after.isNotNull()), nearest)

    def chosen(looks: str, *kinds: str) -> Column:
        """Whether a secret has this part as its nearest one. If any has, so has the first behind it or the last before it."""
        alike = F.when(F.col("kind").isin(*kinds), F.col("start"))
        secret = F.when(is_secret, F.col("start"))
        none_between = F.coalesce(F.min(alike).over(after) > F.min(secret).over(after), F.lit(True))
        by_next = none_between & F.first(looks, ignorenulls=True).over(after)
        none_between = F.coalesce(F.max(alike).over(before) < F.max(secret).over(before), F.lit(True))
        by_last = none_between & ~F.last(looks, ignorenulls=True).over(before)
        return F.coalesce(by_next, F.lit(False)) | F.coalesce(by_last, F.lit(False))

    kind = F.col("kind")
    is_secret = kind.isin("assign", "hex", "part")
    names = ("access", "identifier")
    rows = rows.withColumns({"__to_name": looks_back(*names), "__to_place": looks_back("endpoint")})
    identifier, endpoint = beside(*names), beside("endpoint")
    reported = (
        kind.isin("assign", "access", "hex")
        | ((kind == "identifier") & chosen("__to_name", *names))
        | ((kind == "part") & (identifier | endpoint))
        | ((kind == "endpoint") & identifier & chosen("__to_place", "endpoint"))
    )
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind).cast("int")
    span = F.struct(F.col("start"), rank.alias("rank"), F.col("end"), kind.alias("kind"))
    rows = rows.withColumn("span", F.when(reported, span))
    grouped = rows.groupBy("__row").agg(F.first("__doc").alias("__doc"), F.array_sort(F.collect_list("span")).alias("__spans"))
    secrets = F.transform(
        "__spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), (s["rank"] <= len(STRONG)).alias("strong"))
    )
    return grouped.select(*[F.col("__doc").getField(c).alias(c) for c in docs.columns if c != text and c != "secrets"], secrets.alias("secrets"))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every secret found replaced by ``[secret]``; all other text stays.

    A column ``n_chars`` is brought in step with the text.
    """
    key = [F.xxhash64(text).alias("__k1"), F.xxhash64(F.lit(1), F.col(text)).alias("__k2")]
    found = find_secrets(docs.select(text, *key), text).where(F.size("secrets") > 0).dropDuplicates(["__k1", "__k2"])
    found = stored(found.withColumnRenamed("secrets", "__secrets"), "secrets")
    joined = docs.select("*", *key).join(found, ["__k1", "__k2"], "left")
    content = F.col(text)
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def put(done: Column, s: Column) -> Column:
        begins, ends = s["start"].cast("long"), s["end"].cast("long")
        more = F.concat(done["out"], F.substring(content, (done["at"] + 1).cast("int"), (begins - done["at"]).cast("int")), F.lit(MASK))
        return F.struct(
            F.when(begins >= done["at"], more).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], ends).alias("at"),
        )

    masked = F.aggregate("__secrets", start, put, lambda done: F.concat(done["out"], F.substring(content, (done["at"] + 1).cast("int"), F.char_length(content))))
    changed = {text: F.when(F.col("__secrets").isNotNull(), masked).otherwise(content)}
    out = joined.withColumns(changed)
    if "n_chars" in docs.columns and text != "n_chars":
        out = out.withColumn("n_chars", F.when(F.col("__secrets").isNotNull(), F.char_length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    strong = F.filter("secrets", lambda s: s["strong"])
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in STRONG]
    return found.select("doc_id", *counts, F.sha2(joined(strong).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
