import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from keytide.llm.bit_slices import find_pairs_within_radius
from keytide.llm.jobs import near_copies
from keytide.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    cluster_fingerprints,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import documents, normalize_rows, make_edge_case_rows, random_text


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_connected_components(fingerprints, radius):
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for src, dst in combinations(fingerprints, 2):
        if (
            fingerprints[src] ^ fingerprints[dst]
        ).bit_count() <= radius and dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def make_clustered_fingerprints(rng, count):
    """Generate exact duplicates, a dense cluster, near-duplicate chains and unrelated values."""
    values = [rng.getrandbits(64)]
    while len(values) < count:
        value = rng.choice([values[0], values[-1], values[-1], rng.getrandbits(64)])
        values.append(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    return values


def test_sample_corpus_clusters_match_brute_force(spark, small_dir, sample_texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in sample_texts}
    cluster_ids = reference_connected_components(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", cluster_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(near_copies(spark, small_dir), expected)


def test_edge_case_fingerprints_match_reference(spark):
    expected = [
        (doc_id, to_signed_int64(reference_simhash(text)))
        for doc_id, text in normalize_rows(make_edge_case_rows())
    ]
    assert_rows(compute_fingerprints(documents(spark, make_edge_case_rows())), expected)


@pytest.mark.parametrize("radius, bucket_size", [(2, 1024), (2, 12), (3, 40), (0, 1)])
def test_splitting_oversized_buckets_preserves_clusters(
    spark, scratch, radius, bucket_size
):
    rng = random.Random(radius)
    values = [*make_clustered_fingerprints(rng, 400), 0, 1, 1 << 63, 2**64 - 1]
    fingerprints = dict(zip(rng.sample(range(-1000, 1000), len(values)), values))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    rows.append(rows[0])
    fingerprints_df = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    cluster_ids = reference_connected_components(fingerprints, radius)
    clusters_df = cluster_fingerprints(
        fingerprints_df, scratch, radius=radius, bucket_size=bucket_size
    )
    assert_rows(
        clusters_df, [(doc_id, value, cluster_ids[doc_id]) for doc_id, value in rows]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30])
def test_bit_sliced_hamming_distances_match_popcount(radius):
    values = make_clustered_fingerprints(random.Random(radius), 330)
    bucket_ends = np.repeat([1, 64, 66, 330], [1, 63, 2, 264])
    pair_batches = find_pairs_within_radius(
        np.array(values, np.uint64), bucket_ends, radius
    )
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right)
    ) == [
        (left, right)
        for left, right in combinations(range(len(values)), 2)
        if right < bucket_ends[left]
        and (values[left] ^ values[right]).bit_count() <= radius
    ]


def test_deduplication_keeps_first_full_row_per_cluster(spark):
    text = random_text(random.Random(2), 5000)
    expected = [(1, text), (3, "something else entirely"), (4, None)]
    docs_df = documents(
        spark, [*expected, (2, f"{text.upper()} more"), (5, " "), (None, "no id")]
    )
    assert_rows(drop_near_duplicates(docs_df), collect_rows(documents(spark, expected)))


def test_empty_input_returns_no_rows(spark, scratch):
    assert_rows(
        cluster_fingerprints(compute_fingerprints(documents(spark, [])), scratch), []
    )
