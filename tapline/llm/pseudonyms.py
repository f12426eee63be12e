"""Format-preserving pseudonyms for personal data, with built-in SQL functions only.

Numbers, dates, addresses and keys found in a text are validated and then
permuted by a keyed Feistel network within their own format: a card number
stays a card number with a right check digit, a date a date.  The same value
gets the same pseudonym in every document, so records stay linked; nobody
without the key can go back.

A Feistel network splits a value in two and changes one half after the other by
a keyed hash of the other half, which can always be undone and so never maps
two values to one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import corpus_table, free_name, let

ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})(?![\d/-])"
PHONE = (r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+\d(?:[ .-]?\d){7,13}(?!\d)|"
         r"(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?!\d|[.-]\d)")
#: Access keys, and hexadecimal secrets of 32 digits or more.
SECRET = r"\b(?:AKIA[0-9A-Z]{16}|[0-9A-Fa-f]{32,})\b"
KINDS = {"email": EMAIL, "address": ADDRESS, "date": DATE, "secret": SECRET, "phone": PHONE}
#: Groups of digits, one space or hyphen apart, up to where another kind begins.  Cards are
#: looked for among them, since other numbers may stand beside a card.
GROUP = r"\d++(?!-(?!\d))"
KINDS["card"] = (r"(?<![\d-])(?=\d(?:[ -]?\d){12})" + GROUP
                 + f"(?:[ -](?!{'|'.join(KINDS.values())}){GROUP})*+")
PERSONAL = "|".join(KINDS.values())
#: So many numbers of four digits beside its cards make a row a table of numbers, not a list of cards.
TABLE_NUMBERS = 4
#: How cards are usually written.
USUAL_CARD = r"^[2-6](?:\d{12,18}|\d{3}([ -])\d{4}\1\d{4}\1\d{1,4}(?:\1\d{3})?|\d{3}([ -])\d{6}\2\d{4,5})$"
CARD_DIGITS = (13, 19)
#: The 72,684 days from 1901 to 2099 as a product, which splits them in two halves.
FIRST_DAY, DAY_HALVES = "1901-01-01", (108, 673)


def _digest(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 256)


def permute_number(value: Column, halves: tuple[int, int], key: str) -> Column:
    """Permutes the numbers from 0 to the product of ``halves``, less 1."""
    a, b = halves

    def step(s: Column, turn: Column) -> Column:
        moved = lambda half, other, size: (half + F.conv(F.substr(
            _digest(key, turn, other), F.lit(1), F.lit(12)), 16, 10).cast("long")) % size
        even = turn % 2 == 0
        return F.struct(F.when(even, moved(s["l"], s["r"], a)).otherwise(s["l"]).alias("l"),
                        F.when(even, s["r"]).otherwise(moved(s["r"], s["l"], b)).alias("r"))

    start = F.struct(F.floor(value / b).cast("long").alias("l"), (value % b).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step,
                       lambda s: s["l"] * b + s["r"])


def permute_text(text: Column, key: str) -> Column:
    """Permutes ASCII letters and digits; each stays a digit, a small or a capital letter."""
    def shifted(half: Column, digest: Column) -> Column:
        def char(c: Column, i: Column) -> Column:
            by = F.conv(F.substr(digest, i % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            turned = lambda first, size: F.char(F.lit(first) + (F.ascii(c) - first + by) % size)
            return (F.when(c.between("0", "9"), turned(48, 10)).when(c.between("a", "z"), turned(97, 26))
                    .when(c.between("A", "Z"), turned(65, 26)).otherwise(c))
        return F.array_join(F.transform(F.split(half, ""), char), "")

    def step(s: Column, turn: Column) -> Column:
        return F.struct(s["r"].alias("l"), let(
            _digest(key, turn, s["r"]), lambda d: shifted(s["l"], d)).alias("r"))

    cut = F.floor(F.char_length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), cut).alias("l"), F.substr(text, cut + 1).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step,
                       lambda s: F.concat(s["l"], s["r"]))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order; separators stay."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substr(digits, F.char_length(digits_of(F.substr(
            text, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled; a card's ends in 0."""
    def add(total: Column, pair: Column) -> Column:
        return total + F.when(pair["even"], pair["d"]).otherwise(
            F.floor(pair["d"] / 5) + pair["d"] * 2 % 10)
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(
        c.cast("long").alias("d"), (i % 2 == 0).alias("even")))
    return F.aggregate(places, F.lit(0).cast("long"), add)


def is_card(digits: Column) -> Column:
    return F.when(F.char_length(digits).between(*CARD_DIGITS), luhn_sum(digits) % 10 == 0).otherwise(False)


def _card(found: Column, key: str) -> Column:
    """First digit kept, the check digit computed anew; null if it is no card."""
    def changed(d: Column) -> Column:
        size = F.char_length(d)
        body = F.concat(F.left(d, F.lit(1)), permute_text(F.substr(d, F.lit(2), size - 2), key))
        return let(body, lambda b: F.concat(b, (
            (10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return let(digits_of(found), lambda d: F.when(
        is_card(d), with_digits(found, changed(d))))


def card_pieces(found: Column) -> Column:
    """``found``, a match of the card pattern, cut into cards and what stands between them.

    A card is one or more whole groups with a right check digit.  One in a usual
    form goes before others that overlap it, then the first, then the longest.
    In a long row of four-digit numbers only unbroken numbers count, since one in
    ten runs of groups has a right check digit by chance.
    """
    def end(cards: Column, i: Column) -> Column:
        return F.coalesce(F.get(cards, i)["at"] - F.get(cards, i)["less"], F.lit(0))

    def cards(groups: Column) -> Column:
        def window(at: Column, size: Column) -> Column:
            text = F.regexp_replace(F.array_join(F.slice(groups, at + 1, size), ""), "^[ -]", "")
            return F.struct(at.alias("at"), (~text.rlike(USUAL_CARD)).alias("odd"), (-size).alias("less"),
                            text.alias("text"))

        every = F.flatten(F.transform(groups, lambda g, i: F.filter(F.transform(
            F.sequence(F.lit(1), F.least(F.lit(CARD_DIGITS[1]), F.size(groups) - i)),
            lambda size: window(i, size)), lambda c: let(digits_of(c["text"]), is_card))))
        return let(every, lambda c: let(F.filter(c, lambda x: ~x["odd"]), lambda usual: F.array_sort(
            F.filter(c, lambda x: ~x["odd"] | ~F.exists(usual, lambda u: (
                u["at"] < x["at"] - x["less"]) & (x["at"] < u["at"] - u["less"]))))))

    def apart(cards: Column) -> Column:
        """The cards that don't overlap an earlier one."""
        none = F.filter(cards, lambda c: F.lit(False))
        return F.aggregate(cards, none, lambda kept, c: F.when(
            end(kept, F.size(kept) - 1) <= c["at"], F.concat(kept, F.array(c))).otherwise(kept))

    def likely(groups: Column, cards: Column) -> Column:
        fours = F.size(F.filter(groups, lambda g: g.rlike(r"^[ -]?\d{4}$")))
        taken = F.aggregate(cards, F.lit(0), lambda n, c: n - c["less"])
        return F.filter(cards, lambda c: (c["less"] == -1) | (fours - taken < TABLE_NUMBERS))

    def cut(groups: Column, cards: Column) -> Column:
        between = lambda a, b: F.array_join(F.slice(groups, a + 1, b - a), "")
        mark = lambda c: F.regexp_extract(F.get(groups, c["at"]), "^[ -]?", 0)
        return F.concat(
            F.flatten(F.transform(cards, lambda c, i: F.array(
                F.concat(between(end(cards, i - 1), c["at"]), mark(c)), c["text"]))),
            F.array(between(end(cards, F.size(cards) - 1), F.size(groups))))

    return let(F.regexp_extract_all(found, F.lit(r"[ -]?\d+"), F.lit(0)),
               lambda groups: let(let(let(cards(groups), apart), lambda c: likely(groups, c)), lambda c: cut(groups, c)))


def _phone(found: Column, key: str) -> Column:
    """The last ten digits permuted; a country code before them stays."""
    return let(digits_of(found), lambda d: let(F.greatest(F.char_length(d) - 10, F.lit(0)), lambda n:
               with_digits(found, F.concat(F.left(d, n), permute_text(F.substr(d, n + 1), key)))))


def _address(found: Column, key: str) -> Column:
    """An IPv4 address permuted among all; null if a part is over 255."""
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    number = let(permute_number(value, (65536, 65536), key), lambda n: F.concat_ws(".", *(
        F.shiftright(n, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0))))
    return F.when(F.forall(parts, lambda p: p < 256), number)


def _date(found: Column, key: str) -> Column:
    """A day from 1901 to 2099 permuted among them; null if it is no such day."""
    def moved(pattern: str) -> Column:
        first = F.lit(FIRST_DAY).cast("date")
        day = F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), first)
        return let(day, lambda n: F.when(
            n.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1), F.date_format(
                F.date_add(first, permute_number(n, DAY_HALVES, key).cast("int")), pattern)))

    return F.coalesce(*(moved(p) for p in ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")))


def is_whole(found: Column, kind: str) -> Column:
    return found.rlike(f"^(?:{KINDS[kind]})$")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of a piece of personal data; what fails validation stays as it is."""
    host = F.substring_index(found, ".", -1)
    email = F.concat(permute_text(F.substr(found, F.lit(1), F.char_length(found)
                                           - F.char_length(host)), key), host)
    changes: dict[str, Callable[[], Column]] = {
        "email": lambda: email, "address": lambda: _address(found, key),
        "date": lambda: _date(found, key), "secret": lambda: permute_text(found, key),
        "card": lambda: _card(found, key), "phone": lambda: _phone(found, key)}
    result = F.lit(None).cast("string")
    for kind in reversed(KINDS):
        result = F.when(is_whole(found, kind), changes[kind]()).otherwise(result)
    return F.coalesce(result, found)


def with_pseudonyms(df: DataFrame, key: str, text: str = "text",
                    count: str | None = None) -> DataFrame:
    """``df`` with personal data in column ``text`` replaced; ``count`` names a column for how many.

    Whole texts are searched.  A null text stays null with a count of 0.
    """
    def replaced(found: Column) -> Column:
        """A match with its personal data replaced, and how many pieces changed."""
        pieces = F.when(is_whole(found, "card"), card_pieces(found)).otherwise(F.array(found))
        return let(pieces, lambda old: let(F.transform(old, lambda m: pseudonym(m, key)), lambda new: F.struct(
            F.array_join(new, "").alias("text"),
            F.size(F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda x: x)).alias("n"))))

    def changed(found: Column) -> Column:
        between = F.split(F.col(text), PERSONAL, -1)
        return let(F.transform(found, replaced), lambda new: F.struct(
            F.array_join(F.transform(between, lambda part, i: F.concat(
                part, F.coalesce(F.get(new, i)["text"], F.lit("")))), "").alias("text"),
            F.aggregate(new, F.lit(0), lambda n, x: n + x["n"]).alias("n")))

    found = F.regexp_extract_all(F.col(text), F.lit(PERSONAL), F.lit(0))
    result = let(found, lambda m: F.when(F.size(m) > 0, changed(m)).otherwise(
        F.struct(F.col(text).alias("text"), F.lit(0).alias("n"))))
    name = free_name(df, "personal")
    packed = df.select("*", F.inline(F.array(F.struct(result.alias(name)))))
    columns = [F.col(f"{name}.text").alias(c) if c == text else F.col(f"`{c}`")
               for c in df.columns if c != count]
    return packed.select(*columns, *([F.col(f"{name}.n").alias(count)] if count else []))


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str = "tapline") -> DataFrame:
    """Every document with pseudonyms for personal data; real data need a secret ``key``."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, key, count="n_replaced")
