"""The filter audit, token alignment and MinHash near-duplicates against plain-Python
versions of their rules, over the test table and over odd rows that are made up here."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from functools import reduce
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ferrywell.llm import alignment, audit, minhash
from ferrywell.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n long, item string, mask string"
LONG = " ".join(f"word{i}" for i in range(60))
NEAR = LONG.replace("word30", "other")
# Null and blank texts, repeated rows, a missing id and source, made-up columns that clash with inner names.
ODD = [(i, t, "en", s, 7, "x", "y") for i, t, s in [
    (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, LONG, "a"), (4, LONG, "a"), (5, LONG.upper(), ""), (6, "x " * 5000, "b"),
    (None, LONG, "a"), (7, LONG + " é ü", "b"), (8, NEAR, "b"), (9, "few words", "a"), (10, "Few  words", "a"), (None, None, None),
    (11, "▁ x #" * 40, "b"), (12, "it's  we'll\n\n " * 60, "b"), (13, "y" * 3000, "b"), (14, "long text here " * 10_000, "a")]]


@pytest.fixture(scope="module", params=["table", "odd rows", "empty"])
def docs(request, spark, data_dir):
    if request.param == "table":
        return read_table(spark, os.path.join(data_dir, "odd"), "documents")
    return spark.createDataFrame(ODD if request.param == "odd rows" else [], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates(docs):
    given = []
    for r in docs.collect():
        w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        given.append((r.doc_id, frozenset(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else None))
    sets = {s for _, s in given if s}
    group = {s: i for i, s in enumerate(sets)}
    for a in sets:
        for b in sets:
            if 100 * len(a & b) >= 85 * len(a | b) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {s: new if g == old else g for s, g in group.items()}
    least = {g: min((d for d, s in given if d is not None and s and group[s] == g), default=None) for g in group.values()}
    want = Counter()
    for d, s in given:
        root = least[group[s]] if s else d
        want[(d, len(s or ()), root, d == root)] += 1
    assert Counter(map(tuple, minhash.near_duplicates(docs).collect())) == want


def test_a_bucket_of_many_blocks_loses_no_link(spark):
    """Chains of texts that change a little each time, all with one common passage."""
    common = [f"shared{i}" for i in range(200)]
    rows, n = [], 0
    for chain in range(30):
        tail = [f"{chain}t{i}" for i in range(40)]
        for step in range(20):
            tail[step * 2] = f"{chain}new{step}"
            rows.append((n, " ".join(common + tail)))
            n += 1
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    shingles = {i: {tuple(t.split()[k:k + 5]) for k in range(236)} for i, t in rows}
    least = dict.fromkeys(shingles)
    for i in shingles:  # ids grow along every chain, so the first link found leads to the smallest id
        least[i] = next((least[j] for j in range(i) if 100 * len(shingles[i] & shingles[j]) >= 85 * len(shingles[i] | shingles[j])), i)
    assert got == least


def test_pairs_above_the_limit_pass_the_batches():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 256, (20_000, minhash.SIGNATURE), np.uint8)
    b = np.where(rng.random(a.shape) < 0.85, a, rng.integers(0, 256, a.shape, np.uint8))
    far = np.where(rng.random(a.shape) < 0.4, a, rng.integers(0, 256, a.shape, np.uint8))
    every = np.arange(len(a))
    assert len(minhash.plausible(a, b, every, every, 85)) == len(a)
    assert len(minhash.plausible(a, far, every, every, 85)) == 0


def test_filter_audit(docs, spark, data_dir):
    labels = read_table(spark, os.path.join(data_dir, "odd"), "labels").select("doc_id", "quality", "toxic").union(
        spark.createDataFrame([(4, 1, 0), (4, 0, 1), (6, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int"))
    good, toxic = ({r.doc_id for r in labels.collect() if r.doc_id is not None and r[c] == 1} for c in ("quality", "toxic"))
    given = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    first = {}
    for d, t, _ in given:
        first[t] = min(float("inf") if d is None else d, first.get(t, float("inf")))
    failing = []
    for d, t, part in given:
        w = words(t)
        tests = (len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), bool(re.search("[#$%&*|]", t)),
                 first[t] < (float("inf") if d is None else d))
        failing.append((d, part, {f for f, x in zip("ABCDE", tests) if x}))
    want, shapley = {}, Counter()
    for part in {p for _, p, _ in failing}:
        own = [(d, f) for d, p, f in failing if p == part]
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                here = [d for d, f in own if letter in f and not f & set(order[:step - 1])]
                want[part, order, step] = (sum(not f & set(order[:step]) for _, f in own), len(here), sum(letter in f for _, f in own) - len(here),
                                           sum(f == {letter} for _, f in own), sum(d in good for d in here), sum(d in toxic for d in here))
                shapley[part, letter] += len(here)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit.audit_filters(docs, labels).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.read_vocabularies()


@pytest.mark.parametrize("size", [alignment.RANGE, 3000])
def test_alignment(docs, vocabularies, size):
    """Whole texts by the vocabularies' own libraries, whatever the size of the ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligner, given, links = alignment.Aligner(vocabularies), [], Counter()
    for r in docs.collect():
        data, groups, own = (" " + (r.text or "")).encode(), [], []
        a, b = a_model.encode(data.decode(), add_special_tokens=False).ids, b_model.encode(r.text or "")
        if not r.text or b"".join(aligner.bytes_b[i] for i in b) != data:
            a, b = [], []
        n_a, n_b, left_a, left_b = len(a), len(b), 0, 0
        a, b, group = a[::-1], b[::-1], ([], [])
        while a:
            left_a, left_b = left_a or len(aligner.bytes_a[a[-1]]), left_b or len(aligner.bytes_b[b[-1]])
            own.append((a[-1], b[-1]))
            step = min(left_a, left_b)
            left_a, left_b = left_a - step, left_b - step
            group[0].extend([] if left_a else [a.pop()])
            group[1].extend([] if left_b else [b.pop()])
            if not left_a and not left_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
        links.update(own)
        given.append((r.doc_id, n_a, n_b, len(groups), own, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    want = Counter((d, a, b, g, len(own), sum(links[x] == most[x[1]] for x in own), sum(links[x] for x in own), sha) for d, a, b, g, own, sha in given)
    assert Counter(map(tuple, alignment.align_tokens(docs, vocabularies, size).collect())) == want


def test_fragments_join_in_any_order(vocabularies):
    """Made-up text in ranges so short that they end inside tokens and groups."""
    aligner, text = alignment.Aligner(vocabularies), "unbrokenness, cafés, 1234567 and   internationalization " * 3 + "あいう"
    size = len(text.encode()) + 1
    parts = [alignment.make_fragment(aligner, text, a, min(a + 2, size)) for a in range(0, size, 2)]
    assert not all(p.bounded for p in parts)
    join = lambda x, y: alignment.join_fragments(aligner, x, y)._replace(links=[])
    left, right = reduce(join, parts), reduce(lambda x, y: join(y, x), reversed(parts))
    whole = alignment.make_fragment(aligner, text, 0, size)
    assert left._replace(links=[]) == right._replace(links=[]) == whole._replace(links=[])
