"""Finding names of a table in texts, however many names there are.

Texts and names meet in joins, so neither has to fit into one expression or one
task. A name can only begin where a word begins or where a character that is no
word character follows another one, and it begins with the text's word (or
character) there, its head:

1. Every place of a text is joined by its head with the lengths of the names that
   have this head: one row per head, however common it is.
2. The stretches of these lengths are joined with the names themselves.
3. Of the names found in one text, the first and longest are kept.

Spark broadcasts the name tables while they are small and shuffles beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.functions.entities import clean_entity
from murmuration.schemas import POSITION

_PIECE = "[a-z0-9_]+|[^a-z0-9_]"
_WORD = "^[a-z0-9_]"
# Capital dotted I is the only character whose lower-case form is longer than itself, so one character stands for it.
_DOTTED_I, _LOWER_DOTTED_I, _STAND_IN = "\u0130", "i\u0307", "\ue000"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def lowered(text: Column) -> Column:
    """The text in lower case, every character at its old place."""
    return F.lower(F.translate(text, _DOTTED_I, _STAND_IN))


def known_names(entity_rows: DataFrame) -> DataFrame:
    """(name, Type) for every cleaned spelling in ``Entity``; of several types the most frequent, then the smallest."""
    name = F.regexp_replace(clean_entity(F.col("Entity")), _EDGE_SPACE, "")
    counts = entity_rows.select(name.alias("name"), "Type").where("name <> ''").groupBy("name", "Type").count()
    most = F.min(F.when(F.col("Type").isNotNull(), F.struct(-F.col("count"), "Type")))
    return counts.groupBy("name").agg(most.alias("most")).select("name", "most.Type")


def gazetteer_names(gazetteer: DataFrame) -> DataFrame:
    """(name, Score, Type) of a gazetteer; of surfaces that differ only in case the best scored one speaks for all."""
    best = F.max(F.struct(F.col("score").cast("double").alias("Score"), F.col("entity_type").alias("Type"))).alias("best")
    return gazetteer.where("surface <> ''").groupBy(F.lower("surface").alias("name")).agg(best).select("name", "best.*")


def _places(text: Column) -> Column:
    """``ARRAY<STRUCT<at, head>>``: the places (from 1) of a lower-cased text where a name may begin."""
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), 0)
    none = F.array().cast("array<struct<at:int,head:string>>")
    start = F.struct(F.lit(1).alias("at"), F.lit(" ").alias("before"), none.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        opens = ~piece.rlike(r"^\s") & ~(state["before"].rlike(_WORD) & ~piece.rlike(_WORD))
        here = F.array(F.struct(state["at"].alias("at"), piece.alias("head")))
        return F.struct(
            (state["at"] + F.length(piece)).alias("at"), piece.alias("before"), F.when(opens, F.concat(state["found"], here)).otherwise(state["found"]).alias("found")
        )

    return F.aggregate(pieces, start, step, lambda state: state["found"])


def _first_and_longest(found: Column) -> Column:
    """Keep matches from left to right, the longest at each place, none over another.

    ``found`` is sorted by place, longest first. One ``#`` before a name belongs to it unless the match before took it.
    """

    def step(state: Column, match: Column) -> Column:
        tagged = F.when(match["tagged"] & (match["at"] - 1 > state["end"]), 1).otherwise(0)
        begin = match["at"] - 1 - tagged
        kept = F.array(F.struct(begin.alias("begin"), (match["size"] + tagged).alias("size"), match["info"].alias("info")))
        free = match["at"] > state["end"]
        return F.struct(
            F.when(free, match["at"] + match["size"] - 1).otherwise(state["end"]).alias("end"),
            F.when(free, F.concat(state["kept"], kept)).otherwise(state["kept"]).alias("kept"),
        )

    nothing = F.transform(F.filter(found, lambda m: F.lit(False)), lambda m: F.struct(m["at"].alias("begin"), m["size"].alias("size"), m["info"].alias("info")))
    return F.aggregate(found, F.struct(F.lit(0).alias("end"), nothing.alias("kept")), step, lambda state: state["kept"])


def tag_names(tweets: DataFrame, names: DataFrame) -> DataFrame:
    """One row per name found: position, ``entity_index``, ``begin``, ``Entity`` and the name's other columns.

    ``tweets`` has one row per position, with ``text``; ``names`` has different lower-case
    names in ``name``. Case does not matter. A match begins and ends beside characters other
    than ASCII letters, digits and the underscore, and takes in one ``#`` directly before it.
    Matches are taken from left to right, the longest at each place, and don't overlap.
    ``tweets`` is read twice; pass a stored table if it is costly to compute.
    """
    info = [c for c in names.columns if c != "name"]
    names = names.where("name <> ''").select(F.replace("name", F.lit(_LOWER_DOTTED_I), F.lit(_STAND_IN)).alias("name"), F.struct(*info).alias("info"))
    head = F.regexp_extract("name", _PIECE, 0)
    lengths = names.groupBy(head.alias("head")).agg(F.collect_set(F.length("name")).alias("sizes"))

    texts = tweets.where("text IS NOT NULL").select(*POSITION, "text", lowered(F.col("text")).alias("lower"))
    places = texts.select(*POSITION, F.inline(_places(F.col("lower")))).join(lengths, "head")
    places = places.groupBy(*POSITION).agg(F.collect_list(F.struct("at", "sizes")).alias("places"))
    stretches = texts.join(places, POSITION).select(*POSITION, "lower", F.inline("places"))
    stretches = stretches.select(*POSITION, "lower", "at", F.explode("sizes").alias("size")).where(F.col("at") + F.col("size") - 1 <= F.length("lower"))
    after = F.substring(F.col("lower"), F.col("at") + F.col("size"), F.lit(1))
    stretches = stretches.where(~after.rlike(_WORD)).select(
        *POSITION, "at", "size", F.substring(F.col("lower"), F.col("at"), F.col("size")).alias("name"),
        ((F.col("at") > 1) & (F.substring(F.col("lower"), F.col("at") - 1, F.lit(1)) == "#")).alias("tagged"),
    )
    found = stretches.join(names, "name").groupBy(*POSITION).agg(
        F.array_sort(F.collect_list(F.struct("at", (-F.col("size")).alias("order"), "size", "tagged", "info"))).alias("found")
    )
    kept = texts.join(found, POSITION).select(*POSITION, "text", F.posexplode(_first_and_longest(F.col("found"))).alias("entity_index", "m"))
    entity = F.substring(F.col("text"), F.col("m.begin") + 1, F.col("m.size"))
    return kept.select(*POSITION, F.col("entity_index").cast("int"), F.col("m.begin").alias("begin"), entity.alias("Entity"), "m.info.*")
