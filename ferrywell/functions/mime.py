"""Mail message resources held as VARIANT: headers, the MIME part tree, bodies
and attachments.

Spark types cannot recurse, so the part tree stays VARIANT. It is flattened in
depth-first pre-order without a shuffle: each pass replaces every node that
still has children by itself followed by its children, until none has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrywell.functions.text import base64url_decode, py_strip, utf8_text

NODE_FIELDS = "mime string, filename string, data string, attachment_id string, size_bytes bigint"


def present(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even holding JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def get_string(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def is_json_null(v: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(F.try_variant_get(v, path, "variant")), F.lit(False))


def _children(v: Column) -> Column:
    kids = F.try_variant_get(v, "$.parts", "array<variant>")
    return F.coalesce(kids, F.array().cast("array<variant>"))


def _node(v: Column) -> Column:
    # done: nothing left to expand below this node
    return F.struct(v.alias("v"), (~present(v, "$.parts")).alias("done"))


def walk_parts(payload: Column, source: Column) -> Column:
    """Parts below ``payload`` at any depth in depth-first pre-order, as an array of
    ``struct<v variant, done boolean>``.

    A tree is at most as deep as its ``source`` text has opening brackets, which
    bounds the passes. Passes after the last level return what they are given.
    """
    passes = F.length(source) - F.length(F.replace(source, F.lit("["), F.lit("")))

    def expand(n: Column) -> Column:
        itself = F.array(F.struct(n["v"].alias("v"), F.lit(True).alias("done")))
        return F.when(n["done"], F.array(n)).otherwise(F.concat(itself, F.transform(_children(n["v"]), _node)))

    return F.aggregate(
        F.sequence(F.lit(0), F.coalesce(passes, F.lit(0))),
        F.transform(_children(payload), _node),
        lambda nodes, _: F.when(F.forall(nodes, lambda n: n["done"]), nodes).otherwise(F.flatten(F.transform(nodes, expand))),
    )


def node_fields(v: Column) -> Column:
    return F.struct(
        get_string(v, "$.mimeType").alias("mime"),
        get_string(v, "$.filename").alias("filename"),
        get_string(v, "$.body.data").alias("data"),
        get_string(v, "$.body.attachmentId").alias("attachment_id"),
        F.try_variant_get(v, "$.body.size", "bigint").alias("size_bytes"),
    )


def decode_body(data: Column) -> Column:
    """base64url then strict UTF-8; null when either step fails."""
    return utf8_text(base64url_decode(data))


def header_entries(payload: Column) -> Column:
    """Top-level headers as ``array<struct<name, value>>`` with lower-cased
    names; for a repeated name only the last entry is kept. A missing name or
    value is ''; a JSON null value stays null."""
    raw = F.coalesce(
        F.try_variant_get(payload, "$.headers", "array<variant>"), F.array().cast("array<variant>")
    )
    entries = F.transform(
        raw,
        lambda h: F.struct(
            F.lower(F.coalesce(get_string(h, "$.name"), F.lit(""))).alias("name"),
            F.when(~present(h, "$.value"), F.lit("")).otherwise(get_string(h, "$.value")).alias("value"),
        ),
    )
    # Walk the entries from the end, keeping each name's first (that is,
    # last) entry; the fold refers only to its own variables, so Spark
    # evaluates the entry list once per row.
    kept = F.aggregate(
        F.reverse(entries),
        F.struct(F.array().cast("array<string>").alias("seen"),
                 F.array().cast("array<struct<name:string,value:string>>").alias("kept")),
        lambda acc, e: F.when(F.array_contains(acc["seen"], e["name"]), acc).otherwise(
            F.struct(F.array_append(acc["seen"], e["name"]).alias("seen"),
                     F.array_append(acc["kept"], e).alias("kept"))),
    )
    return F.reverse(kept["kept"])


def header_present(headers: Column, name: str) -> Column:
    return F.exists(headers, lambda h: h["name"] == name)


def header_value(headers: Column, name: str) -> Column:
    return F.try_element_at(F.filter(headers, lambda h: h["name"] == name), F.lit(1))["value"]


def first_decoded(nodes: Column, mime: str) -> Column:
    """Decoded text of the first node of type ``mime`` with non-empty data
    that decodes to non-empty text."""
    decoded = F.transform(
        nodes,
        lambda n: F.when((n["mime"] == mime) & (n["data"] != ""), decode_body(n["data"])),
    )
    return F.try_element_at(F.filter(decoded, lambda t: t.isNotNull() & (t != "")), F.lit(1))


def bodies(payload: Column, has_payload: Column, nodes: Column) -> Column:
    """``struct<body_text, body_html>`` with the fixed fallback texts.

    ``nodes`` are the walked parts (``node_fields`` of :func:`walk_parts`).
    """
    has_parts = present(payload, "$.parts")
    single_mime_raw = get_string(payload, "$.mimeType")
    single_mime = F.when(~present(payload, "$.mimeType"), F.lit("")).otherwise(
        F.coalesce(single_mime_raw, F.lit("None"))
    )
    single_data = get_string(payload, "$.body.data")
    has_data = F.coalesce(single_data != "", F.lit(False))
    decoded = decode_body(single_data)
    fallback = F.concat(F.lit("No text content found (mimeType: "), single_mime, F.lit(")"))

    single_text = (
        F.when((single_mime == "text/plain") & has_data,
               F.coalesce(decoded, F.lit("Failed to decode text content")))
        .when((single_mime == "text/html") & has_data,
              F.when(decoded.isNull(), F.lit("Failed to decode HTML content"))
              .otherwise(F.lit("HTML content only")))
        .otherwise(fallback)
    )
    single_html = F.when((single_mime == "text/html") & has_data, decoded)

    text = (
        F.when(~has_payload, F.lit("No payload found in message"))
        .when(has_parts, F.coalesce(first_decoded(nodes, "text/plain"), F.lit("No text content found")))
        .otherwise(single_text)
    )
    html = (
        F.when(~has_payload, F.lit(None).cast("string"))
        .when(has_parts, first_decoded(nodes, "text/html"))
        .otherwise(single_html)
    )
    return F.struct(text.alias("body_text"), html.alias("body_html"))


def attachment_parts(payload: Column, has_payload: Column, nodes: Column) -> Column:
    """Attachment parts in pre-order: a non-empty filename and a non-empty
    attachment id. The root payload counts only when it has no parts key."""
    root = F.array(node_fields(payload))
    candidates = (
        F.when(~has_payload, F.array().cast(f"array<struct<{NODE_FIELDS}>>"))
        .when(present(payload, "$.parts"), nodes)
        .otherwise(root)
    )
    picked = F.filter(
        candidates,
        lambda n: F.coalesce((n["filename"] != "") & (n["attachment_id"] != ""), F.lit(False)),
    )
    return F.transform(
        picked,
        lambda n, i: F.struct(
            (i + 1).alias("position"),
            n["attachment_id"].alias("attachment_id"),
            n["filename"].alias("filename"),
            n["mime"].alias("mime_type"),
            n["size_bytes"].alias("size_bytes"),
        ),
    )


def bare_address(sender: Column) -> Column:
    """The address inside the last '<...>' of a sender, else the whole
    sender; stripped of white space and lower-cased."""
    inside = F.regexp_extract(sender, r"(?s)^.*<([^<>]*)>", 1)
    has_angle = sender.rlike(r"(?s)<[^<>]*>")
    return F.lower(py_strip(F.when(has_angle, inside).otherwise(sender)))
