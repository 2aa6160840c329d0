"""Document extraction against plain Python over the landed files of the
sf0.01 and odd table folders."""

import io
import os
import re
import zipfile

import duckdb
import pytest

from ferrywell.plans import journal as journal_plan

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def txt(data: bytes) -> str:
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    return text.replace("\r\n", "\n").replace("\r", "\n")


def docx(data: bytes):
    from xml.etree import ElementTree
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            root = ElementTree.fromstring(z.read("word/document.xml"))
    except Exception:
        return None
    paras = ["".join(t.text or "" for t in p.iter(f"{W}t")).strip() for p in root.find(f"{W}body").findall(f"{W}p")]
    return "\n".join(p for p in paras if p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_documents_matches_model(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    want = {}
    for path, content in duckdb.sql(f"select path, content from '{sf}/landed_files.parquet'").fetchall():
        name = path.rsplit("/", 1)[-1]
        m = re.match(r"(?s)^.+(\.[^.]*)$", name)
        sfx = m.group(1).lower() if m else None
        if path.count("/") != 2 or not path.startswith("landing/") or sfx not in (".txt", ".docx"):
            continue
        data = bytes(content)
        if sfx == ".txt":
            want[path] = (sfx, txt(data), None)
        else:
            text = docx(data)
            want[path] = (sfx, text, None if text is not None else "unreadable")
    got = {r.path: (r.file_type, r.text, r.error) for r in journal_plan.extract_documents(spark, sf).collect()}
    assert got == want
