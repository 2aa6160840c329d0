"""Document bytes to text.

Plain text is decoded natively (UTF-8 when valid, else Latin-1). Word and PDF
files need a container parser, so only their rows go to Python, in Arrow
batches, through a pluggable decoder that returns the paragraphs or pages; the
joining and clean-up stay native.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Callable
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from ferrywell.functions.names import file_name, suffix
from ferrywell.functions.text import py_strip
from ferrywell.session import spread

BOM = bytes([0xEF, 0xBB, 0xBF])
WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def txt_text(content: Column) -> Column:
    """TXT bytes to text: drop a leading byte-order mark, decode as UTF-8 when
    valid else Latin-1, and turn CRLF, then lone CR, into LF."""
    body = F.when(F.substring(content, 1, 3) == F.lit(BOM), F.expr("substring(content, 4)")).otherwise(content)
    decoded = F.when(F.is_valid_utf8(body.cast("string")), F.decode(body, "UTF-8")).otherwise(
        F.decode(body, "ISO-8859-1"))
    return F.regexp_replace(F.regexp_replace(decoded, "\r\n", "\n"), "\r", "\n")


def docx_paragraphs(data: bytes) -> list[str] | None:
    """Body paragraphs of a Word file, each its text runs concatenated; None
    when the bytes are not a zip holding ``word/document.xml``."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            root = ElementTree.fromstring(z.read("word/document.xml"))
    except (zipfile.BadZipFile, zlib.error, KeyError, ElementTree.ParseError, ValueError, OSError, EOFError, RuntimeError):
        return None
    body = root.find(f"{WORD_NS}body")
    if body is None:
        return []
    out = []
    for p in body.findall(f"{WORD_NS}p"):
        parts = []
        for el in p.iter():
            if el.tag == f"{WORD_NS}t":
                parts.append(el.text or "")
            elif el.tag == f"{WORD_NS}tab":
                parts.append("\t")
            elif el.tag in (f"{WORD_NS}br", f"{WORD_NS}cr"):
                parts.append("\n")
        out.append("".join(parts))
    return out


_PDF_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\n?endstream", re.S)
_PDF_STRING = re.compile(rb"\((?:\\.|[^\\)])*\)\s*Tj|\[(?:[^\]]*)\]\s*TJ", re.S)
_PDF_LITERAL = re.compile(rb"\(((?:\\.|[^\\)])*)\)", re.S)
_PDF_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f",
                b"(": b"(", b")": b")", b"\\": b"\\"}


def _pdf_unescape(raw: bytes) -> str:
    out = re.sub(rb"\\([nrtbf()\\]|[0-7]{1,3})",
                 lambda m: _PDF_ESCAPES.get(m.group(1)) or bytes([int(m.group(1), 8) & 0xFF]), raw)
    return out.decode("latin-1")


def pdf_pages(data: bytes) -> list[str]:
    """Text of each page of a simple PDF: the string operands of its text
    operators, also in deflated streams. A page that cannot be read is skipped; a file that is not a PDF
    gives no pages."""
    if not data.startswith(b"%PDF"):
        return []
    pages = []
    for stream in _PDF_STREAM.findall(data):
        try:
            if stream[:1] == b"\x78":  # how a deflated stream starts
                stream = zlib.decompressobj().decompress(stream)
            shows = _PDF_STRING.findall(stream)
            pages.append("".join(_pdf_unescape(s) for show in shows for s in _PDF_LITERAL.findall(show)))
        except (ValueError, UnicodeDecodeError, zlib.error):
            continue
    return pages


def _decoder_udf(docx_decoder: Callable[[bytes], list[str] | None],
                 pdf_decoder: Callable[[bytes], list[str]]):
    @pandas_udf("array<string>")
    def decode(file_type: pd.Series, content: pd.Series) -> pd.Series:
        def one(kind, data):
            if data is None:
                return None
            if kind == ".docx":
                return docx_decoder(bytes(data))
            return pdf_decoder(bytes(data))
        return pd.Series([one(k, d) for k, d in zip(file_type, content)], dtype=object)

    return decode


def _joined(parts: Column) -> Column:
    kept = F.filter(F.transform(parts, py_strip), lambda x: x != "")
    return F.array_join(kept, "\n")


def extract_text(files: DataFrame, types: tuple[str, ...] = (".txt", ".docx", ".pdf"),
                 docx_decoder: Callable[[bytes], list[str] | None] = docx_paragraphs,
                 pdf_decoder: Callable[[bytes], list[str]] = pdf_pages) -> DataFrame:
    """Document rows (path, content) of the given suffixes to (path,
    file_type, text, error), in one pass.

    TXT is decoded natively. Only Word and PDF bytes cross to Python, in
    Arrow batches, where the decoders split them into paragraphs or pages;
    stripping, dropping blanks and joining stay native. A Word file that
    cannot be read gives error 'unreadable'; a PDF that cannot be read gives
    empty text.
    """
    sfx = suffix(file_name(F.col("path")))
    typed = spread(files.select("path", "content", sfx.alias("file_type")).where(F.col("file_type").isin(list(types))))
    binary = F.col("file_type").isin(".docx", ".pdf")
    parts = _decoder_udf(docx_decoder, pdf_decoder)(F.col("file_type"), F.when(binary, F.col("content")))
    decoded = typed.withColumn("parts", parts)
    ft = F.col("file_type")
    text = (F.when(ft == ".txt", txt_text(F.col("content")))
            .when(ft == ".docx", F.when(F.col("parts").isNotNull(), _joined(F.col("parts"))))
            .otherwise(F.coalesce(_joined(F.col("parts")), F.lit(""))))
    error = F.when((ft == ".docx") & F.col("parts").isNull(), F.lit("unreadable"))
    return decoded.select("path", "file_type", text.alias("text"), error.alias("error"))


def extract_documents(files: DataFrame,
                      docx_decoder: Callable[[bytes], list[str] | None] = docx_paragraphs) -> DataFrame:
    """TXT and DOCX rows (path, content) to (path, file_type, text, error)."""
    return extract_text(files, (".txt", ".docx"), docx_decoder=docx_decoder)


def extract_pdf_text(files: DataFrame, pdf_decoder: Callable[[bytes], list[str]] = pdf_pages) -> DataFrame:
    """PDF rows to text: stripped non-blank pages joined by LF; '' when nothing
    can be read."""
    return extract_text(files, (".pdf",), pdf_decoder=pdf_decoder)
