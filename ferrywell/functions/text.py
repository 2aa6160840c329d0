"""White space, base64url and UTF-8 helpers with the semantics of Python's
``str.strip`` and strict decoding."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters that Python's str.isspace() accepts: ASCII controls 9-13 and 28-31,
# space, NEL, NBSP and the Unicode space separators.
WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def py_strip(col: Column) -> Column:
    """Remove white space at both ends, as ``str.strip()`` does."""
    return F.regexp_replace(col, rf"^{WHITESPACE}+|{WHITESPACE}+\z", "")


def is_blank(col: Column) -> Column:
    """True for an empty string or one made only of white space."""
    return col.rlike(rf"^{WHITESPACE}*\z")


def base64url_decode(col: Column) -> Column:
    """Decode base64url text to bytes; null when it is not valid.

    Padding is optional (at most two '='). Any character outside
    ``A-Z a-z 0-9 - _`` makes the value invalid, as does a length that no
    byte string can have. One regular-expression pass validates; the
    decoding itself is Spark's strict base64.
    """
    core = F.rtrim(col, F.lit("="))
    valid = ((F.length(col) - F.length(core) <= 2) & core.rlike(r"^[A-Za-z0-9_-]*\z")
             & ((F.length(core) % 4) != 1))
    standard = F.translate(core, "-_", "+/")
    padded = F.concat(standard, F.repeat(F.lit("="), ((F.lit(4) - F.length(core) % 4) % 4).cast("int")))
    return F.when(valid, F.try_to_binary(padded, F.lit("base64")))


def utf8_text(col: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    return F.try_validate_utf8(col.cast("string"))


# White space that JSON itself allows around a document.
JSON_WS = " \t\n\r"


_END = "~end~"
# JSON as its standard has it, with texts of any length. Spark's own defaults accept more and stop at shorter texts.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
VARIANT_MAX_BYTES = 128 << 20  # what one VARIANT value can hold


def allow_repeated_keys(spark: SparkSession) -> None:
    """Accept objects that repeat a key, which JSON permits; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def closed_json(value: Column) -> Column:
    """``value`` parsed as the first element of an array that a mark follows.

    Spark's parser stops after the first complete value. Inside an array it has to
    read on, so text after a document either breaks the array or comes before the mark.
    """
    return F.from_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')), "variant", _JSON_OPTIONS)


def json_document(closed: Column) -> Column:
    """The one document in a result of :func:`closed_json`, as VARIANT; null when the
    text was not exactly one."""
    one = (F.try_variant_get(closed, "$[1]", "string") == _END) & F.try_variant_get(closed, "$[2]", "variant").isNull()
    return F.when(one, F.try_variant_get(closed, "$[0]", "variant"))


def json_shape(value: Column, parsed: Column) -> Column:
    """'malformed' for text that is not one JSON document, 'too_large' for one that no
    VARIANT holds, 'not_object' for JSON that is not an object (null included), else null.
    ``parsed`` is the document."""
    first = F.left(F.ltrim(value, F.lit(JSON_WS)), F.lit(1))
    unread = F.when(F.octet_length(value) >= VARIANT_MAX_BYTES, F.lit("too_large")).otherwise(F.lit("malformed"))
    return F.when(parsed.isNull(), unread).when(first != "{", F.lit("not_object"))
