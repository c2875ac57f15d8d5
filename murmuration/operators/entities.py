"""Named-entity detection and the per-entity sentiment rows.

The default detector matches a gazetteer of ``(surface, entity_type, score)``:
case-insensitive, at word edges, with one optional leading ``#`` included in
the match, taken left to right with the longest surface winning at each place
and no overlaps. It compiles the gazetteer into one regular expression shaped
as a prefix tree and runs it JVM-side; one ``regexp_replace`` pass brackets
every match, and each match's code-point offset comes from the lengths of the
pieces before it.

A detector is any function ``text -> Column`` returning
``ARRAY<STRUCT<begin: INT, Entity: STRING, Score: DOUBLE, Type: STRING>>`` in
text order, so a caller's model can replace the gazetteer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.schemas import POSITION

Detector = Callable[[Column], Column]

# Gazetteers above this size are too large for one alternation pattern.
MAX_INLINE_SURFACES = 5_000

_EDGE = "A-Za-z0-9_"


@cache
def _upper_forms() -> dict[str, list[str]]:
    """For each lower-case character the other characters that lower-case to it alone."""
    forms: dict[str, list[str]] = {}
    for ch in map(chr, range(0x110000)):
        if ch.lower() != ch:
            forms.setdefault(ch.lower(), []).append(ch)
    return forms


def _java_literal(ch: str) -> str:
    """One lower-case character as a Java regular expression that also matches its upper-case forms."""
    if ch in _upper_forms():
        return "[" + ch + "".join(_upper_forms()[ch]) + "]"
    if ch.isascii() and ch.isalnum():
        return ch
    if ch == "\\":
        return "\\\\"
    return "\\Q" + ch + "\\E"


def _trie_pattern(surfaces: Iterable[str]) -> str:
    """One alternation-free regex for many surfaces, as a prefix tree.

    At each node the next character selects at most one branch, so a failing
    position costs one comparison instead of one per surface. Optional
    continuations are greedy, so the longest surface that fits is tried first
    and shorter ones only on backtracking.
    """
    trie: dict = {}
    for s in surfaces:
        node = trie
        for ch in s.lower():
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        ends = "" in node
        branches = [_java_literal(ch) + emit(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        return f"(?:{body})?" if ends else body

    return emit(trie)


# Marker characters that bracket each match in a copy of the text.
_OPEN, _CLOSE = "\u0000", "\u0001"


def gazetteer_detector(entries: Iterable[tuple[str, str, float]]) -> Detector:
    """A detector for ``(surface, entity_type, score)`` entries."""
    # Of surfaces that differ only in case, the best scored one speaks for all.
    best = {s.lower(): (s, t, float(sc)) for s, t, sc in sorted((e for e in entries if e[0]), key=lambda e: float(e[2]))}
    entries = list(best.values())
    if not entries:
        return lambda text: F.when(text.isNotNull(), F.array().cast(
            "array<struct<begin:int,Entity:string,Score:double,Type:string>>"))
    pattern = f"#?(?<![{_EDGE}])(?:{_trie_pattern(s for s, _, _ in entries)})(?![{_EDGE}])"
    lookup = F.create_map(*[
        x for s, t, sc in entries
        for x in (F.lit(s.lower()), F.struct(F.lit(t).alias("Type"), F.lit(sc).alias("Score")))
    ])

    def detect(text: Column) -> Column:
        # One scan marks every match: gap, OPEN, match, CLOSE, gap, ... Splitting on
        # OPEN gives the first gap, then one "match CLOSE gap" piece per match.
        # Marker characters in the text itself become spaces, which match as little and are as long.
        marked = F.regexp_replace(F.translate(text, _OPEN + _CLOSE, "  "), F.lit(pattern), F.lit(_OPEN + "$0" + _CLOSE))
        pieces = F.split(marked, _OPEN)
        head = F.length(F.element_at(pieces, 1))
        tail = F.slice(pieces, 2, 1 << 30)
        matches = F.transform(tail, lambda p: F.substring_index(p, _CLOSE, 1))
        widths = F.transform(tail, lambda p: F.length(p) - 1)
        found = F.transform(
            matches,
            lambda m, i: F.struct(
                (head + F.aggregate(F.slice(widths, 1, i), F.lit(0), lambda acc, w: acc + w)).cast("int")
                .alias("begin"),
                m.alias("Entity"),
                F.element_at(lookup, F.lower(F.regexp_replace(m, "^#", "")))["Score"].alias("Score"),
                F.element_at(lookup, F.lower(F.regexp_replace(m, "^#", "")))["Type"].alias("Type"),
            ),
        )
        return F.when(text.isNotNull(), found)

    return detect


def detector_from_gazetteer(gazetteer: DataFrame, max_surfaces: int = MAX_INLINE_SURFACES) -> Detector:
    """Load a gazetteer table into the default detector after checking its size."""
    rows = gazetteer.select("surface", "entity_type", "score").limit(max_surfaces + 1).collect()
    if len(rows) > max_surfaces:
        raise ValueError(f"gazetteer has more than {max_surfaces} surfaces; pass a model-backed detector")
    return gazetteer_detector((r.surface, r.entity_type, r.score) for r in rows)


def entity_rows(detail: DataFrame, detector: Detector) -> DataFrame:
    """One row per match in a detail row's text, each carrying the whole detail row."""
    cols = [c for c in detail.columns if c not in POSITION]
    found = detect_entities(detail.withColumn("text", F.col("tweetText")), detector, keep=cols)
    return found.select(*POSITION, "entity_index", *cols, "Entity", "Score", "Type")


def detect_entities(tweets: DataFrame, detector: Detector, keep: Iterable[str] = ()) -> DataFrame:
    """One row per match: the position, kept columns, ``entity_index``, ``begin``,
    ``Entity``, ``Score``, ``Type``. A tweet without matches gives no rows; the
    explode is per row, so there is no shuffle."""
    keep = list(keep)
    found = tweets.select(*POSITION, *keep, F.posexplode(detector(F.col("text"))).alias("entity_index", "m"))
    return found.select(
        *POSITION, *keep,
        F.col("entity_index").cast("int"),
        F.col("m.begin").alias("begin"),
        F.col("m.Entity").alias("Entity"),
        F.col("m.Score").alias("Score"),
        F.col("m.Type").alias("Type"),
    )
