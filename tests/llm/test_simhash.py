"""Test SimHash fingerprints, edges and connected components against an all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_numbered_text,
    prose,
    words,
)
from tillsight.llm import jobs
from tillsight.llm.components import EDGE_SCHEMA, find_connected_components
from tillsight.llm.simhash import (
    SimHash,
    _build_bounded_buckets,
    link_fingerprints,
    group_near_duplicates,
    remove_near_duplicates,
)


def compute_reference_fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[pos : pos + 3] for pos in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints, max_distance=2):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return compute_reference_components(fingerprints, edges)


def make_clustered_fingerprints():
    """Generate many fingerprints within a few bits of one center, plus chains extending from it."""
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(700):
        parent = fingerprints[0] if rng.random() < 0.5 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    rng.shuffle(fingerprints)
    return {node: value - 2**63 for node, value in enumerate(fingerprints, start=-50)}


@pytest.mark.parametrize(
    "method",
    [
        SimHash(),
        SimHash(max_bucket=16),
        SimHash(max_distance=3, spare_segments=5, max_bucket=150),
        SimHash(max_distance=0),
    ],
    ids=["plain", "split_buckets", "finer_ring", "equal_only"],
)
def test_linked_fingerprints_match_brute_force(spark, method):
    fingerprints = make_clustered_fingerprints()
    linked_df = link_fingerprints(
        make_df(spark, fingerprints.items(), "node long, fingerprint long"), method
    )
    actual = dict(linked_df.collect())
    expected = brute_force_components(fingerprints, method.max_distance)
    assert {node: actual[value] for node, value in fingerprints.items()} == expected


def test_bucket_sizes_are_bounded(spark):
    node_by_fingerprint = {
        value: node for node, value in make_clustered_fingerprints().items()
    }
    fingerprints_df = make_df(
        spark, node_by_fingerprint.items(), "fingerprint long, node long"
    )
    members_df, _ = _build_bounded_buckets(fingerprints_df, SimHash(max_bucket=16))
    assert max(size for _, size in members_df.groupBy("bucket").count().collect()) <= 16


def test_finds_components_spanning_multiple_tasks(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 500)
    path = nodes[:300]
    hub = nodes[300]
    spokes = nodes[301:]
    pairs = [*zip(path, path[1:]), *((hub, spoke) for spoke in spokes)]
    edges_df = make_df(spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA)
    expected = {
        node: root
        for node, root in compute_reference_components(nodes, pairs).items()
        if node != root
    }
    assert sorted(
        find_connected_components(edges_df, links_at_a_time=40).collect()
    ) == sorted(expected.items())


EDGE_CASE_ROWS = [
    (9, None),
    (8, ""),
    (7, " \x0c"),
    (6, "Two words"),
    (5, "two\nWORDS"),
    (4, "École one two"),
    (3, "école one two"),
    (10, make_numbered_text("long", 70_000)),
    (11, make_numbered_text("long", 70_001)),
    (12, prose(1)),
    (12, prose(1)),
    (None, prose(1)),
    (None, prose(2)),
]


def test_edge_case_rows_match_reference(spark):
    actual = group_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    groups = brute_force_components(
        {doc_id: value for doc_id, value in fingerprints if doc_id}
    )
    expected = [(doc_id, value, groups.get(doc_id)) for doc_id, value in fingerprints]
    assert groups[9] == 7 and groups[6] == 5 and groups[4] == 4 and groups[11] == 10
    actual_unsigned = [
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ]
    assert sorted(actual_unsigned, key=repr) == sorted(expected, key=repr)


def test_keeps_one_row_per_duplicate_group(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        3,
        4,
        5,
        7,
        10,
        12,
    ]


def test_empty_input(spark):
    assert remove_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_report_on_sample_corpus(spark, small_dir):
    rows = jobs.read(spark, small_dir, "documents").collect()
    fingerprints = {row.doc_id: compute_reference_fingerprint(row.text) for row in rows}
    groups = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(jobs.near_copies(spark, small_dir).collect()) == sorted(expected)
