"""Breweries that are listed under several ids.

Two ids are the same brewery if they share a city and a way to reach it, and
their names are nearly equal.  Only listings that share city and contact are
compared, and among those only names that share a piece of text: if at most
``t`` characters differ, one of ``t + 1`` pieces of the shorter name stands
unchanged in the longer one, close to its old place.  So a contact that very
many listings share is never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.operators.components import components
from tapline.sources.staging import staged

#: One character in so many of the longer name may differ.
LETTERS_PER_EDIT = 5
#: Longer names are compared whole with the others of their city and contact that are about as long.
LONG_NAME = 100


def website_host(url: Column) -> Column:
    """The host of a lower-case address, without scheme and 'www.'."""
    return F.regexp_extract(url, r"^(?:https?://)?(?:www\.)?([^/?#:]*)", 1)


def contact_rows(listings: DataFrame) -> DataFrame:
    """(id, name, contact) for every contact of a listing; a contact includes the city."""
    name = F.trim(F.regexp_replace(F.lower("name"), " +", " "))
    contacts = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("phone", F.regexp_replace("phone", "[^0-9]", "")), ("post", F.lower("postal_code")),
        ("web", website_host(F.lower("website_url"))))))
    rows = listings.where("id IS NOT NULL AND city <> ''").select(
        "id", name.alias("name"), F.lower("city").alias("city"), F.explode(contacts).alias("by"))
    return rows.where("name <> '' AND by.value <> ''").select(
        "id", "name", F.to_json(F.array("city", "by.kind", "by.value")).alias("contact")).distinct()


def _piece(length: Column, edits: Column, turn: Column) -> tuple[Column, Column]:
    """Start and length of one of ``edits + 1`` pieces of a name, counted from 0."""
    start = F.floor(turn * length / (edits + 1))
    return start, F.floor((turn + 1) * length / (edits + 1)) - start


def _key(text: Column, length: Column, edits: Column, turn: Column, start: Column, size: Column) -> Column:
    return F.xxhash64(length, edits, turn, F.substr(text, (start + 1).cast("int"), size.cast("int")))


def own_pieces(name: Column) -> Column:
    """Keys of the pieces of a name, for every number of edits that a longer name may allow."""
    size = F.char_length(name)
    least, most = F.greatest(F.floor(size / LETTERS_PER_EDIT), F.lit(1)), F.floor(size / (LETTERS_PER_EDIT - 1))
    keys = F.flatten(F.transform(F.sequence(least, most), lambda edits: F.transform(
        F.sequence(F.lit(0), edits), lambda turn: _key(name, size, edits, turn, *_piece(size, edits, turn)))))
    none = F.array().cast("array<bigint>")
    return F.concat(F.when((most >= 1) & (size <= LONG_NAME), keys).otherwise(none), F.when(
        size * LETTERS_PER_EDIT > LONG_NAME * (LETTERS_PER_EDIT - 1), F.array(F.lit(0).cast("bigint"))).otherwise(none))


def near_pieces(name: Column) -> Column:
    """Keys of the pieces that a name at most as long has, if few enough characters differ."""
    size = F.char_length(name)
    edits = F.floor(size / LETTERS_PER_EDIT)

    def found(length: Column, turn: Column) -> Column:
        start, width = _piece(length, edits, turn)
        longer = size - length
        # Edits before and after the piece limit how far it can have moved.
        first = F.greatest(start - turn, start + longer - (edits - turn), F.lit(0))
        last = F.least(start + turn, start + longer + (edits - turn), size - width)
        return F.when(first <= last, F.transform(F.sequence(first, last), lambda at: _key(
            name, length, edits, turn, at, width))).otherwise(F.array().cast("array<bigint>"))

    keys = F.flatten(F.transform(F.sequence(size - edits, size), lambda length: F.flatten(F.transform(
        F.sequence(F.lit(0), edits), lambda turn: found(length.cast("int"), turn)))))
    return F.when(size > LONG_NAME, F.array(F.lit(0).cast("bigint"))).when(edits >= 1, F.array_distinct(keys))


def same_breweries(listings: DataFrame) -> DataFrame:
    """(id, brewery_id, ids) for every id that is one of several of a brewery.

    ``brewery_id`` is the least id of the group, by code point, and ``ids`` the
    group's size.  Matches chain.  Case counts only in ids; NULL and empty
    values never match.
    """
    rows = staged(contact_rows(listings), "contacts")
    shared = rows.groupBy("contact").agg(F.min("id").alias("least"), F.max("id").alias("most")).where(
        "least <> most").select("contact")
    # From here on only listings that share city and contact with another id.
    named = staged(rows.join(shared, "contact").groupBy("contact", "name").agg(
        F.min("id").alias("first")), "contact-names")
    equal = rows.join(named, ["contact", "name"]).where("id <> first").select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    shorter = named.select("contact", F.col("name").alias("short"), F.col("first").alias("a"),
                           F.explode(own_pieces(F.col("name"))).alias("key"))
    longer = named.select("contact", F.col("name").alias("long"), F.col("first").alias("b"),
                          F.explode(near_pieces(F.col("name"))).alias("key"))
    size = F.greatest(F.char_length("short"), F.char_length("long"))
    near = shorter.join(longer, ["contact", "key"]).where("a <> b AND short <> long").where(
        F.levenshtein("short", "long") * LETTERS_PER_EDIT <= size).select("a", "b")
    found = components(equal.unionByName(near))
    groups = found.groupBy("component").agg((F.count("*") + 1).alias("ids"))
    members = found.select("node", "component").unionByName(
        groups.select(F.col("component").alias("node"), "component"))
    return members.join(groups, "component").select(
        F.col("node").alias("id"), F.col("component").alias("brewery_id"), "ids")
