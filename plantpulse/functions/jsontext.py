"""JSON payload checks and typed field extraction, evaluated inside the JVM.

Payloads arrive as bytes.  A payload is *well formed* when it is valid UTF-8
holding exactly one JSON value, optionally surrounded by white space.  Bare
``NaN``/``Infinity`` count as numbers and repeated object keys are allowed
(the last occurrence wins), as in the producer's own JSON library.

Spark's JSON reader parses the first value of its input and ignores what
follows, so a payload is wrapped as ``[payload, "#end"]`` and parsed as an array:
the payload is one value exactly when the array has two elements and ends with
the marker, which a payload that closes the array itself never reaches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no comments, no unquoted names; NaN allowed.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "mode": "PERMISSIVE",
}


def payload_text(payload: Column) -> Column:
    """Binary payload as text; NULL when the bytes are not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value (any kind); NULL text is False."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(', "#end"]')), "array<string>", JSON_OPTIONS)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, 1) == "#end"), F.lit(False))


_MARK = "\x01"


def plain_values(text: Column, keys: list[str]) -> Column:
    """The values of ``keys`` as they stand in a plain JSON object, read in one pass.

    Plain objects, which nearly all payloads are, hold no nested values, escapes, exponents
    or repeated keys.  Store the result before reading it with :func:`is_plain`,
    :func:`plain_string` and :func:`plain_number`, which number the keys from one.
    """
    space, chars = r"[ \t\r\n]*+", r'[^"\\\x00-\x1f]*+'
    number = r"(?!-0(?!\.))-?+(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,40}+)?+"
    value = f'"{chars}"|{number}|true|false|null'
    # Each key has an empty group, which is set once the key was met, and one for its value.
    known = "|".join(rf'{key}"(?!\{2 * i + 1})(){space}:{space}({value})' for i, key in enumerate(keys))
    other = f'(?!(?:{"|".join(keys)})"){chars}"{space}:{space}(?:{value})'
    members = rf'(?:{space}"(?:{known}|{other}){space}(?:,(?!{space}\}})|(?=\}})))++'
    found = "".join(f"{_MARK}${2 * i + 2}" for i in range(len(keys)))
    return F.split(F.regexp_replace(text, rf"^\{{{members}\}}{space}\z", found), _MARK)


def is_plain(text: Column, values: Column) -> Column:
    """True when ``values``, the :func:`plain_values` of ``text``, come from a plain object; other texts need a full parse."""
    return F.coalesce((F.get(values, 0) == "") & text.startswith("{"), F.lit(False))


def plain_string(values: Column, number: int) -> Column:
    """The value of a key of a plain object if that is a string, else NULL."""
    value = F.get(values, number)
    return F.when(value.startswith('"'), F.btrim(value, F.lit('"')))


def plain_number(values: Column, number: int) -> Column:
    """The value of a key of a plain object if that is a number, else NULL."""
    value = F.get(values, number)
    return F.when(value.rlike("^[-0-9]"), value.try_cast("double"))


#: A whole string, or one sign of structure, or anything else up to the next of these.
TOKEN = r'(?s)"(?:[^"\\]|\\.)*+"|[{}\[\],:]|[^\s"{}\[\],:]++'


def _token_starts(text: Column) -> Column:
    """The fields of a JSON object itself as ``"key":<first character of value>``, whatever its values hold.

    One pass over the tokens tracks the depth; a colon at depth one ends a key, and the
    token after it begins that key's value.  Escaped keys are decoded.
    """
    plain = lambda token: F.when(token.contains("\\"), F.concat(F.lit('"'), F.get_json_object(F.concat(F.lit("["), token, F.lit("]")), "$[0]"), F.lit('"'))).otherwise(token)
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("last"), F.lit("").alias("key"), F.array().cast("array<string>").alias("found"))

    def step(state: Column, token: Column) -> Column:
        value = (state["depth"] == 1) & (state["last"] == ":")
        depth = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct(
            (state["depth"] + depth).alias("depth"),
            token.alias("last"),
            F.when((state["depth"] == 1) & (token == ":"), plain(state["last"])).otherwise(state["key"]).alias("key"),
            F.when(value, F.concat(state["found"], F.array(F.concat(state["key"], F.lit(":"), F.substring(token, 1, 1))))).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(F.regexp_extract_all(text, F.lit(TOKEN), 0), start, step, lambda state: state["found"])


def key_value_starts(text: Column, keys: list[str]) -> Column:
    """Every ``"key": <first character of value>`` occurrence of the given keys of a JSON object, in text order.

    Fields of nested objects do not count.  Payloads without nested values and escapes,
    which are nearly all, take one pass of a regular expression.  Pair with
    :func:`last_value_kind` to classify each key's last occurrence.
    """
    flat = F.regexp_extract_all(text, F.lit(r'(?s)"(' + "|".join(keys) + r')"\s*:\s*(.)'), 0)
    return F.when(text.rlike(r"\\|[:,\[]\s*[\{\[]"), _token_starts(text)).otherwise(flat)


def last_value_kind(starts: Column, key: str) -> Column:
    """Kind of the last occurrence of ``key`` in :func:`key_value_starts` output.

    ``'string'``, ``'number'``, ``'null'`` or ``'other'``; NULL when the key is
    absent.  Spark's struct decoding converts numbers to text for string
    fields and keeps an earlier value when a later duplicate fails to convert;
    this kind lets the decoder honour "mistyped is NULL, last one wins".
    """
    mine = F.filter(starts, lambda m: m.startswith(f'"{key}"'))
    first = F.substring(F.element_at(mine, -1), -1, 1)
    return (
        F.when(F.size(mine) == 0, F.lit(None).cast("string"))
        .when(first == '"', "string")
        .when(first.rlike(r"^[-0-9NI]$"), "number")
        .when(first == "n", "null")
        .otherwise("other")
    )


def json_string(text: Column) -> Column:
    """A string as a quoted JSON string literal, escaped by Spark's JSON writer."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)
