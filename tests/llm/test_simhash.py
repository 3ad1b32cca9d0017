import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from shelfledger.llm import queries
from shelfledger.llm.ball_hashing import link_similar_fingerprints
from shelfledger.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    documents,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import rows

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)) or "0",
        2,
    )


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "A b C d", "a b c d e", "go " * 9], ids=range(13)
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_fingerprint(
        (text or "").encode()
    ) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "variants_per_cell"),
    [(4, 1 << 17), (4, 500), (3, 2000), (1, 50), (0, 50)],
)
def test_ball_hashing_components_match_brute_force(
    spark, max_distance, variants_per_cell
):
    rng = random.Random(max_distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [
        0,
        UINT64_MASK,
        *(flip_random_bits(0xABCDEF, rng.randint(0, 4)) for _ in range(200)),
    ]
    for _ in range(150):
        fingerprints.append(rng.getrandbits(64))
        fingerprints += [
            flip_random_bits(fingerprints[-1], rng.randint(0, 6)) for _ in range(2)
        ]
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]

    df = table(spark, "fingerprint long", [(value,) for value in [*fingerprints, None]])
    edges = rows(link_similar_fingerprints(df, max_distance, variants_per_cell))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), max_distance)
    )


def test_many_exact_and_near_duplicates_form_one_group(large_spark):
    original = generate_text(1, 3000)
    texts = (
        [generate_text(seed, 80) for seed in range(2, 30)]
        + [original.upper()] * 30
        + [replace_random_words(original, 1)]
    )
    groups_df = find_near_duplicate_groups(documents(large_spark, enumerate(texts)))
    assert rows(groups_df, "doc_id", "component_id", "kept") == [
        (n, min(n, 28), n <= 28) for n in range(len(texts))
    ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        deduplicated_df.collect()
    ) <= set(docs_df.collect())
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        20,
        21,
        22,
        22,
    ]
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc.doc_id: reference_fingerprint(doc.text)
        for doc in queries.read_table(spark, sample_dir, "documents").collect()
    }
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert rows(
        queries.simhash_duplicates(spark, sample_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == sorted(expected)


def test_deduplication_is_independent_of_input_order(spark):
    duplicates = [
        (1, "one text under several sources", "en", source, 30) for source in "abcdef"
    ]
    orderings = duplicates, duplicates[::-1]
    forward_df, reversed_df = (
        drop_near_duplicates(table(spark, DOCUMENT_SCHEMA, ordering, partitions=1))
        for ordering in orderings
    )
    assert forward_df.collect() == reversed_df.collect() and forward_df.count() == 1
