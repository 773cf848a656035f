"""Exact copies, near copies and shared lines against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import exact_dedup, line_dedup, simhash
from tessera.llm.components import connected_components
from tessera.llm.cuckoo import CuckooFilter

SPACE = r"[\x20\x09-\x0D]"


def _rows(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


@pytest.mark.parametrize("key_bits", [64, 2])
def test_copies_match_grouping_by_text(any_documents, key_bits):
    groups = defaultdict(list)
    for doc_id, text in _rows(any_documents):
        groups[re.sub(SPACE, "", text)].append((-len(text), doc_id))
    expected = sorted(
        (doc_id, min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
        for t, g in groups.items()
        for _, doc_id in g
    )
    found = exact_dedup.find_copies(any_documents, capacity=10, key_bits=key_bits)
    assert sorted(tuple(r) for r in found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()) == expected


def test_directory_splits_only_full_buckets():
    cells = {0b0000: 6, 0b0001: 6, 0b0100: 3, 0b1000: 2, 0b1111: 2}
    assert exact_dedup.double_directory(cells, 100, 4) == dict.fromkeys(cells, 0)
    assert exact_dedup.double_directory(cells, 6, 4) == {0b0000: 4, 0b0001: 4, 0b0100: 2, 0b1000: 1, 0b1111: 1}


def test_index_holds_each_text_once_in_the_bucket_of_its_hash(documents):
    rows = exact_dedup.build_index(documents, capacity=50).collect()
    assert sum(r.group_size for r in rows) == documents.count()
    assert len({r.text_sha256 for r in rows}) == len(rows)
    assert all(f"{r.key % 2**64:064b}".startswith(r.bucket) for r in rows)
    assert max(Counter(r.bucket for r in rows).values()) <= 50


def _fingerprint(text: str) -> int:
    words = [w for w in re.split(f"{SPACE}+", re.sub("[A-Z]+", lambda m: m[0].lower(), text)) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    counts = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in counts.items() if 2 * n > len(shingles))


def _components(prints: dict[int, int], most: int) -> dict[int, int]:
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ v) <= most):
            a, b = sorted((find(ids[i]), find(ids[int(j)])))
            root[b] = a
    return {i: find(i) for i in ids}


def test_near_copies_match_comparing_all(any_documents):
    prints = {doc_id: _fingerprint(text) for doc_id, text in _rows(any_documents)}
    expected = {i: (f"{prints[i]:016x}", c) for i, c in _components(prints, 2).items()}
    found = simhash.near_duplicates(any_documents, words=3, max_bits=2).collect()
    assert len(found) == any_documents.count()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected


@pytest.mark.parametrize("most", [1, 2])
def test_crowded_fingerprints_are_linked_without_pairs(spark, most):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 4, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in range(800)]
    values = list({int(centres[i % 4]) ^ f for i, f in enumerate(flips)}) + rng.integers(0, 2**63, 300).tolist()
    prints = dict(enumerate(values))
    table = spark.createDataFrame([(i, v - 2**64 if v >= 2**63 else v) for i, v in prints.items()], "node long, fp long")
    roots = {r.node: r.root for r in connected_components(simhash.link_fingerprints(table, most)).collect()}
    assert {i: roots.get(i, i) for i in prints} == _components(prints, most)


def test_allowances_follow_the_costs():
    assert simhash.allot([[0, 1, 9, 99]] * 3, 2) == (3, [0, 0, 0])
    assert simhash.allot([[0, 1000, 9000, 9e9], [0, 1, 5, 99], [0, 1, 9, 99]], 2) == (6, [-1, 1, 0])


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (7, 3), (3, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 100 for i in range(101, 161)} | {7: 3}


def _drop_lines(rows: list[tuple[int, str]]) -> list[tuple]:
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), re.sub(f"^{SPACE}+|{SPACE}+\\Z", "", line))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    drop = {k: max(h) for k, h in holders.items() if len(k) >= 40 and len(h) >= 5}
    out = []
    for doc_id, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if drop.get(key(x), doc_id) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_lines_match_counting_all(any_documents):
    found = line_dedup.drop_common_lines(any_documents).select("doc_id", "kept", "n_lines", "n_dropped")
    assert sorted(tuple(r) for r in found.collect()) == _drop_lines(_rows(any_documents))


def test_filters_sent_in_parts_pass_every_common_line(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 4)
    state = line_dedup.read_lines(documents)
    common = state.postings.join(state.counts.where("documents >= 5"), "line").count()
    assert state.shards > 3
    for size in (150, 400):
        monkeypatch.setattr(line_dedup, "FILTER_BYTES", size)
        passed = line_dedup._maybe_common(state)
        assert common <= passed.count() < common + state.postings.count() / 100
    found = line_dedup.drop_common_lines(documents, state=state).select("doc_id", "kept", "n_lines", "n_dropped")
    assert sorted(tuple(r) for r in found.collect()) == _drop_lines(_rows(documents))


def test_taking_documents_out_restores_the_line_state(documents):
    first, more = documents.where("doc_id % 3 != 0"), documents.where("doc_id % 3 = 0")
    before = line_dedup.read_lines(first)
    after = line_dedup.change_lines(before, added=more)
    whole = line_dedup.read_lines(documents)
    back = line_dedup.change_lines(after, removed=more)
    rows = lambda df: sorted((bytes(r.line), r.documents, r.newest) for r in df.collect())
    assert rows(after.counts) == rows(whole.counts)
    assert rows(back.counts) == rows(before.counts)
    marks = lambda s: sum(int((CuckooFilter.from_bytes(bytes(r.slots)).slots > 0).sum()) for r in s.filters.collect())
    assert marks(after) == marks(whole) == whole.counts.where("documents >= 5").count()
    assert marks(back) == marks(before)


def test_an_empty_corpus_grows_to_many_shards_and_back(spark, no_documents, monkeypatch):
    """Made-up documents with far more shared lines than the first filter has room for."""
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    line = lambda n: f"this is the shared line with the number {n:04}"
    rows = [(i, "\n".join([line(n) for n in range(i % 60, 400, 60)] + [f"own {i}"])) for i in range(360)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    before = line_dedup.read_lines(no_documents)
    after = line_dedup.change_lines(before, added=documents)
    assert before.shards == 1 < after.shards
    found = line_dedup.drop_common_lines(documents, state=after).select("doc_id", "kept", "n_lines", "n_dropped")
    assert sorted(tuple(r) for r in found.collect()) == _drop_lines(rows)
    back = line_dedup.change_lines(after, removed=documents)
    assert back.counts.isEmpty() and line_dedup.drop_common_lines(documents, state=back).where("n_dropped > 0").isEmpty()


@settings(max_examples=30, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1), max_size=300), st.integers(0, 300))
def test_filter_finds_what_it_holds(values, removed):
    values = np.array(sorted(values), np.uint64)
    held = CuckooFilter.from_bytes(CuckooFilter.holding(values).to_bytes())
    assert held.contains(values).all()
    assert all(held.remove(v) for v in values[:removed])
    assert held.contains(values[removed:]).all()
    assert int((held.slots > 0).sum()) == len(values[removed:])
