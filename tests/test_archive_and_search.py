"""The laws of the archive and of the word index, over the stored test mail."""

import datetime as dt
import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ferrywell.operators import wordindex as W
from ferrywell.operators.archive import MailArchive
from ferrywell.operators.store import BatchStore
from ferrywell.plans import mail
from ferrywell.session import scratch_folder

MOVED = ["messages", "message_labels", "attachments"]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return mail._ingest(spark, os.path.join(data_dir, "odd")).tables


def rows(df):
    return Counter(r.id for r in df.select("id").collect())


def state(archive):
    live = archive.live()
    return [(rows(getattr(live, n)), rows(archive.archived(n))) for n in MOVED]


def test_archive_keeps_every_row_once(spark, tables):
    cutoff, early = (F.to_timestamp(F.lit(x)) for x in ("2025-03-01T00:00:00Z", "2025-02-01T00:00:00Z"))
    archive = MailArchive(spark, scratch_folder(spark, "test"))
    archive.take_over(tables)
    before = state(archive)
    assert all(not moved for _, moved in before)
    archive.move(cutoff)
    after = state(archive)
    assert [a + b for a, b in after] == [a for a, _ in before] and all(moved and not a & moved for a, moved in after)
    assert not archive.live().messages.where(F.col("internal_date") < cutoff).count()
    archive.move(cutoff)
    assert state(archive) == after
    stepwise = MailArchive(spark, scratch_folder(spark, "test"))
    stepwise.take_over(tables)
    stepwise.move(early)
    stepwise.move(cutoff)
    assert rows(stepwise.summary().withColumnRenamed("message_id", "id")) == rows(archive.summary().withColumnRenamed("message_id", "id"))


@pytest.mark.parametrize("last", ["archive_message_labels", "live_threads", "live_attachments"])
def test_archive_after_a_stop_between_two_writes(spark, tables, last, monkeypatch):
    cutoff = F.to_timestamp(F.lit("2025-03-01T00:00:00Z"))
    archive = MailArchive(spark, scratch_folder(spark, "test"))
    archive.take_over(tables)
    before, write = state(archive), archive.store.write

    def stops(name, *args, **kwargs):
        write(name, *args, **kwargs)
        if name == last:
            raise RuntimeError("stopped")

    monkeypatch.setattr(archive.store, "write", stops)
    with pytest.raises(RuntimeError):
        archive.move(cutoff)
    assert state(archive) == before
    monkeypatch.setattr(archive.store, "write", write)
    archive.move(cutoff)
    assert [a + b for a, b in state(archive)] == [a for a, _ in before]


def words(text):
    out = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text or "")
    return [w.lower() for w in out.split(" ") if w]


def test_index_and_search(spark, tables):
    made_up = [("m1", "Café ÉTÉ x2", "café,été x2 café"), ("m2", None, None), ("m3", "!!", "nightly Report report")]
    messages = tables.messages.select("message_id", "subject", "body_text").union(spark.createDataFrame(made_up, "message_id string, subject string, body_text string"))
    given = messages.collect()
    want = Counter()
    for r in given:
        s, b = Counter(words(r.subject)), Counter(words(r.body_text))
        want.update({(w, r.message_id, s[w], b[w]): 1 for w in s | b})
    one, two = (BatchStore(spark, scratch_folder(spark, "test")) for _ in range(2))
    W.index_batch(one, messages, 0)
    half = F.xxhash64("message_id") % 2 == 0
    W.index_batch(two, messages.where(half), 0)
    W.index_batch(two, messages, 1)
    for store in (one, two):
        assert Counter(map(tuple, W.indexed_words(store).collect())) == want
    searches = ["nightly report", "REPORT nightly report", "no-such-word", ""]
    length, hits = {r.message_id: len(words(r.subject)) + len(words(r.body_text)) for r in given}, defaultdict(dict)
    for w, m, s, b in want:
        hits[w][m] = s + b
    mean, scores = sum(length.values()) / len(length), defaultdict(list)
    for search in searches:
        for w in set(words(search)):
            for m, f in hits[w].items():
                rare = math.log(1 + (len(length) - len(hits[w]) + 0.5) / (len(hits[w]) + 0.5))
                scores[search, m].append(rare * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length[m] / mean)))
    got = W.search_index(two, searches).collect()
    assert {(r.search, r.message_id): (r.found, round(r.score, 9)) for r in got} == {k: (len(v), round(sum(v), 9)) for k, v in scores.items()}
    assert got == sorted(got, key=lambda r: (r.search, -r.score, r.message_id))


def test_a_search_reads_few_files(spark, tables):
    store = BatchStore(spark, scratch_folder(spark, "test"))
    W.index_batch(store, tables.messages, 0)
    word = W.indexed_words(store).first()["word"]
    files = store.rows("postings", W.POSTINGS).where(F.col("bucket") == W.word_bucket(F.lit(word))).select(F.input_file_name()).distinct().count()
    assert files * 8 <= store.rows("postings", W.POSTINGS).select(F.input_file_name()).distinct().count()
