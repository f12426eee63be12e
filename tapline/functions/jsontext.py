"""Column expressions over raw JSON text: API page bodies and listing records.

All of them run inside the JVM (Jackson-based JSON functions and the variant
type), so classifying and conforming raw text stays in whole-stage codegen and
never round-trips through Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcomes of one requested API page.
PAGE_OK = "ok"
PAGE_EMPTY = "empty"
PAGE_FAILED = "failed"


# Rejects quotes and numbers that Spark reads by default but JSON doesn't have.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Marks a number that is kept as text; strings of JSON hold no such character unescaped.
NUMBER_MARK = "\u0001"
# A number that Spark would write in another way: with a fraction or an exponent, or minus zero.
REWRITTEN_NUMBER = r"[:\[,]\s*-?(?:\d+[.eE]|0)"
NUMBER = r"(?<![\w.+-])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?![\w.+-]|\s*:)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def marked_numbers(text: Column) -> Column:
    """JSON text with its numbers as marked strings, so that parsing keeps them as written.

    Texts without a number that parsing would rewrite stay as they are.  Only
    valid numbers outside strings and keys change, so broken text stays broken.
    """
    # Without escaped quotes, every second piece between quotes is outside strings.
    # A number has a sign of the array or object on either side, so shorter pieces hold none.
    hidden = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\u0002")), F.lit('\\"'), F.lit("\u0003"))
    outside = lambda part: F.regexp_replace(part, NUMBER, '"\\\\u0001$0"')
    marked = F.array_join(F.transform(F.split(hidden, '"', -1), lambda part, i: F.when(
        (i % 2 == 0) & (F.length(part) > 2), outside(part)).otherwise(part)), '"')
    shown = F.replace(F.replace(marked, F.lit("\u0003"), F.lit('\\"')), F.lit("\u0002"), F.lit("\\\\"))
    return F.when(text.rlike(REWRITTEN_NUMBER) & ~text.rlike("[\u0001-\u0003]"), shown).otherwise(text)


def plain_numbers(text: Column) -> Column:
    """Text parsed from ``marked_numbers``, a value or JSON, with its numbers as they were."""
    inner = F.regexp_replace(text, r'"\\u0001([^"]*)"', "$1")
    return F.when(text.startswith(NUMBER_MARK), F.substr(text, F.lit(2))).when(
        text.contains("\\u0001"), inner).otherwise(text)


def strict_value(text: Column, schema: str) -> Column:
    """The JSON value ``text`` holds, as ``schema``; NULL unless it is exactly one such value.

    Spark's JSON functions ignore what follows the first complete value.  Here
    the text becomes the first of two elements of an array, and the value counts
    only if the second one, a checksum of the text, is found where it belongs.
    ``schema`` is an array of strings or a map from strings.
    """
    end = F.xxhash64(text).cast("string")
    is_list = schema.startswith("array")
    closing = F.concat(F.lit('["' if is_list else '{"'), end, F.lit('"]' if is_list else '":""}'))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), closing, F.lit("]")), f"array<{schema}>", STRICT)
    mark = lambda last: F.get(last if is_list else F.map_keys(last), F.lit(0))
    return let(both, lambda b: F.when((F.size(b) == 2) & (mark(F.get(b, F.lit(1))) == end), F.get(b, F.lit(0))))


def page_length(http_status="http_status", error="error", body="body") -> Column:
    """Number of elements of a page's JSON array; NULL when the page failed.

    A page fails when the transport failed (NULL status), the status is not
    2xx, an error text is set, or the body is NULL or not a JSON array (an
    object, HTML, truncated or empty text).
    """
    status, err, text = _col(http_status), _col(error), _col(body)
    healthy = status.between(200, 299) & err.isNull()
    elements = strict_value(text, "array<string>")
    return F.when(healthy & elements.isNotNull(), F.size(elements))


def page_status(length: Column) -> Column:
    """'ok', 'empty' or 'failed' from the result of ``page_length``."""
    return (F.when(length.isNull(), F.lit(PAGE_FAILED))
            .when(length == 0, F.lit(PAGE_EMPTY))
            .otherwise(F.lit(PAGE_OK)))


def page_elements(body="body") -> Column:
    """The elements of a JSON array body, each as JSON text, numbers as they were written.

    Variants keep quotes and nulls.  They don't take an object that repeats a
    key; a body with one is read as text instead.
    """
    def elements(text: Column) -> Column:
        values = F.from_json(text, "array<variant>", STRICT)
        return F.coalesce(F.transform(values, lambda v: F.coalesce(F.to_json(v), F.lit("null"))),
                          F.from_json(text, "array<string>", STRICT))

    # An element that is a number itself is a marked string here.
    return F.transform(let(marked_numbers(_col(body)), elements), plain_numbers)


def record_fields(record="record") -> Column:
    """Top-level fields of a JSON object as a string map; NULL unless an object.

    String values are decoded, numbers, booleans and nested values keep their
    JSON text, and JSON null becomes a NULL map value.
    """
    fields = let(marked_numbers(_col(record)), lambda text: strict_value(text, "map<string,string>"))
    return F.transform_values(fields, lambda _, value: plain_numbers(value))


def conformed(fields: Column, columns: Sequence[str]) -> list[Column]:
    """One STRING column per name: the same-named field, NULL when absent or null."""
    return [fields.getItem(name).alias(name) for name in columns]


def record_values(record="record") -> Column:
    """Top-level fields of a JSON object as a map of variants (for value kinds)."""
    return F.expr(f"try_variant_get(try_parse_json({_sql(record)}), '$', 'map<string,variant>')")


def value_kind(variant_value: Column, text_value: Column) -> Column:
    """JSON kind of a value: array, boolean, integer, number, object, string or NULL.

    ``integer`` is a number written without fraction or exponent; the variant
    type alone cannot tell ``1.0`` from ``1``, so the number's text decides.
    """
    schema = F.schema_of_variant(variant_value)
    numeric = schema.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    return (F.when(F.is_variant_null(variant_value), F.lit(None).cast("string"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "STRING", F.lit("string"))
            .when(numeric & text_value.rlike("^-?[0-9]+$"), F.lit("integer"))
            .when(numeric, F.lit("number"))
            .otherwise(F.lower(schema)))


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("record_values takes a column name")
