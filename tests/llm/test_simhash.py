"""Test SimHash groups against all-pairs comparison and threshold allocation against exhaustive search."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from spokewise.llm import pigeonhole
from spokewise.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    unpack_fingerprint_bits,
    group_correlated_bits,
    find_hamming_edges,
)
from spokewise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    brute_force_components,
    generate_text,
    make_documents_with_ids,
)
from tests.tables import assert_same_rows, create_df


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for row in range(50):
        expected = min(
            valid_allocations,
            key=lambda allocation: sum(
                costs[part, t, row] for part, t in enumerate(allocation) if t >= 0
            ),
        )
        assert tuple(thresholds[:, row]) == expected


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(0).integers(0, 2, (500, 4)), 16)
    groups = group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(sorted(group) for group in groups) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_skewed_bit_partition_is_not_probed(spark):
    fingerprints = np.random.default_rng(0).integers(0, 1 << 47, 5_000) << 16
    plan = ProbePlan.fit(
        create_df(spark, "fingerprint long", zip(fingerprints.tolist())), max_distance=4
    )
    thresholds = plan.thresholds(
        unpack_fingerprint_bits(pa.record_batch({"fingerprint": fingerprints}))
    )
    constant_partition = max(
        range(4), key=lambda i: (plan.partitions[i].bits < 16).sum()
    )
    assert (thresholds[constant_partition] == -1).all() and (
        thresholds.sum(axis=0) == 1
    ).all()


@pytest.mark.parametrize(
    ("max_distance", "tile"), [(1, 1024), (2, 1024), (3, 1024), (4, 3), (7, 1024)]
)
def test_hamming_edge_components_match_brute_force(
    spark, monkeypatch, configure, max_distance, tile
):
    monkeypatch.setattr(pigeonhole, "TILE_FINGERPRINTS", tile)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "101")
    rng = random.Random(max_distance)
    fingerprints = [0, -1, *(to_signed_int64(rng.getrandbits(64)) for _ in range(5))]
    for _ in range(400):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.randint(max_distance - 1, max_distance + 1)
            )
        )
        fingerprints.append(to_signed_int64(rng.choice(fingerprints) ^ flip_mask))
    fingerprints = sorted(set(fingerprints))
    edges = set(
        map(
            frozenset,
            find_hamming_edges(
                create_df(spark, "fingerprint long", zip(fingerprints)), max_distance
            ).collect(),
        )
    )
    expected = brute_force_components(
        fingerprints, lambda a, b: distance(a, b) <= max_distance
    )
    assert (
        brute_force_components(fingerprints, lambda a, b: {a, b} in edges) == expected
    )


def test_document_fingerprints_and_groups_match_reference(spark, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C",
        "a\tB c",
        "one two three four five",
        "É",
        "é",
        generate_text(9, 20_000),
    ]
    texts += [
        f"{generate_text(n % 4, 400)} {generate_text(100 + n, n)}" for n in range(40)
    ]
    fingerprints = list(map(simhash, texts))
    expected = zip(
        fingerprints,
        brute_force_components(fingerprints, lambda a, b: distance(a, b) <= 4),
    )
    result_df = near_duplicate_groups(make_documents(spark, texts))
    assert collect_by_doc_id(result_df, "fingerprint", "component_id") == list(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 2_000)
    rows = [
        (None, text),
        (4, text + " more"),
        (3, text),
        (3, text),
        (3, "other"),
        (None, "alone"),
        (6, ""),
        (5, None),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_with_ids(spark, rows)),
        [(3, text), (3, "other"), (None, "alone"), (5, None)],
    )
