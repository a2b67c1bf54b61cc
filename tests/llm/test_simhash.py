import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from ledgerflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import get_final_plan

UINT64_MASK = 2**64 - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            (2 * bits.count("1") > len(hashes)) << 63 - i
            for i, bits in enumerate(zip(*hashes))
        )
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return rows with their expected fingerprints, component IDs and connected components."""
    rng = random.Random(19)
    originals = [random_text(rng, 300) for _ in range(10)]
    texts = [
        f"{rng.choice(originals)} {random_text(rng, rng.randrange(4))}"
        for _ in range(90)
    ]
    rows = (
        list(
            enumerate(
                [*texts, *[originals[0].title()] * 50, "One two", "one\tTWO", "a b c d"]
            )
        )
        + edge_case_rows()
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(
        fingerprints, brute_force_edges(set(fingerprints), 3)
    )
    member_ids = [
        [
            doc_id
            for (doc_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in components[fp]
        ]
        for fp in fingerprints
    ]
    return (
        rows,
        fingerprints,
        [min(set(ids) - {None}, default=None) for ids in member_ids],
        components,
    )


@pytest.mark.parametrize("distance, bucket_size", [(3, 256), (3, 2), (1, 2), (4, 256)])
def test_linked_components_match_all_pairs_comparison(spark, distance, bucket_size):
    rng, fingerprints = random.Random(20), {0, -1}
    for center in (rng.getrandbits(64) for _ in range(30)):
        bits = rng.choice([range(64), range(20), range(44, 64), range(24, 40)])
        fingerprints |= {
            to_signed_int64(
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
            )
            for _ in range(14)
        }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, distance, bucket_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )


def test_fingerprints_and_components_match_brute_force(spark, corpus):
    rows, fingerprints, component_ids, components = corpus
    assert max(map(len, components.values())) > 2
    expected = Counter(zip((doc_id for doc_id, _ in rows), fingerprints, component_ids))
    assert collect_multiset(find_near_duplicates(documents(spark, rows))) == expected


def test_keeps_one_complete_row_per_component(spark, corpus):
    rows, fingerprints, component_ids, components = corpus
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    min_ids = {
        components[fp]: min_id for fp, min_id in zip(fingerprints, component_ids)
    }
    assert collect_multiset(deduped_df, "doc_id", "fingerprint") == Counter(
        (min_id, "fingerprint") for min_id in min_ids.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_fingerprint_table_is_not_broadcast(spark):
    assert "BroadcastExchange" not in get_final_plan(
        find_near_duplicates(documents(spark, [(1, "a b c"), (2, "d e f")]))
    )
