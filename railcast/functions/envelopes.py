"""Find the JSON envelopes inside a landed object's body.

A body is one envelope when the whole text parses as exactly one JSON object (pretty-printed
bodies included). Otherwise every line that parses as one JSON object on its own is an envelope,
numbered by its line (from 1); a truncated body usually has none. Parsing is strict: trailing
text, single quotes, trailing commas and raw control characters make a text invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The four white-space characters JSON allows around values.
JSON_WHITESPACE = " \t\n\r"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing JSON white space (space, tab, line feed, carriage return)."""
    return F.trim(c, F.lit(JSON_WHITESPACE))


# Texts up to this size are parsed into a variant, which takes many times their size in memory and holds 128 MiB at most.
LARGEST = 16 << 20


def _wrapped(text: Column) -> Column:
    """``[text]`` as a variant, null if it is not JSON. Valid JSON over LARGEST bytes is an error, not null.

    Larger texts are only read through once, which takes no memory: a large file of many lines is no error.
    """
    array = F.concat(F.lit("["), text, F.lit("]"))
    message = F.concat(F.lit("JSON text too large to read: "), F.octet_length(text).cast("string"), F.lit(" bytes"))
    refused = F.when(F.json_array_length(array) == 1, F.raise_error(message).cast("variant"))
    return F.when(F.octet_length(text) > LARGEST, refused).otherwise(F.try_parse_json(array))


def _single_object(text: Column, wrapped: Column) -> Column:
    starts = F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")
    single = wrapped.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.coalesce(starts & single, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, surrounded by white space at most.

    Spark's JSON readers stop after the first value, so the text is wrapped in brackets and must
    then parse (strictly, trailing text rejected) as an array with no second element, whose
    first element starts with a brace.
    """
    return _single_object(text, _wrapped(text))


def envelope_array(body: Column, with_variant: bool = False) -> Column:
    """``array<struct<envelope_no int, envelope string>>`` of the envelopes in ``body``.

    With ``with_variant`` each element also carries ``v``, the envelope parsed as a variant by
    the same strict parse that recognised it, so callers need not parse it again.
    """

    def item(no, text, wrapped):
        fields = [no.alias("envelope_no"), text.alias("envelope")]
        if with_variant:
            fields.append(F.try_variant_get(wrapped, "$[0]", "variant").alias("v"))
        return F.struct(*fields)

    whole_parsed = _wrapped(body)
    whole = F.array(item(F.lit(1), body, whole_parsed))
    numbered = F.transform(
        F.split(body, "\n"),
        lambda line, i: F.struct((i + 1).cast("int").alias("no"), line.alias("text"), _wrapped(line).alias("w")),
    )
    by_line = F.transform(
        F.filter(numbered, lambda x: _single_object(x["text"], x["w"])),
        lambda x: item(x["no"], x["text"], x["w"]),
    )
    return F.when(_single_object(body, whole_parsed), whole).otherwise(by_line)
