import random
import string
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, raise_error, struct

from shelfledger.llm import (
    line_dedup,
    line_grams,
    line_pieces,
    line_tallies,
    line_text,
    pigeonhole,
)
from shelfledger.llm.line_dedup import LineSimilarity, dedup_lines, drop_repeated_lines
from shelfledger.sources.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    documents,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import get_physical_plan, rows, settings


def normalize_line(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def reference_simhash(normalized: str) -> int:
    numbers = [word for word in normalized.split() if word[0] in string.digits]
    ignored = numbers if sum(map(len, numbers)) <= 0.15 * len(normalized) else ()
    hashes = {
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in normalized.split()
        if word not in ignored
    }
    return sum(
        1 << bit
        for bit in range(63)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def edit_similarity(left: str, right: str) -> float:
    right_chars = np.array(list(right))
    offsets = np.arange(len(right) + 1)
    costs = offsets
    for row, char in enumerate(left, 1):
        costs = np.append(
            row, np.minimum(costs[1:] + 1, costs[:-1] + (right_chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return 1 - costs[-1] / max(len(left), len(right))


def brute_force_deduplicate(texts: list[str], similarity: LineSimilarity) -> list[str]:
    normalized = {
        (doc_id, pos): normalize_line(line)
        for doc_id, text in enumerate(texts)
        for pos, line in enumerate(text.split("\n"))
    }
    first_seen = {
        line: location
        for location, line in sorted(normalized.items(), reverse=True)
        if line
    }
    threshold = similarity.min_similarity - 1e-9
    char_counts = {line: Counter(line) for line in first_seen}
    # The number of shared characters gives an upper bound on edit similarity.
    candidate_pairs = (
        (left, right)
        for left, right in combinations(first_seen, 2)
        if (char_counts[left] & char_counts[right]).total()
        >= threshold * max(len(left), len(right))
    )
    edges = [
        (first_seen[left], first_seen[right])
        for left, right in candidate_pairs
        if edit_similarity(left, right) >= threshold
    ]
    representatives = set(
        find_connected_components(first_seen.values(), edges).values()
    )
    return [
        "\n".join(
            line
            for pos, line in enumerate(text.split("\n"))
            if (doc_id, pos) in representatives or not normalized[doc_id, pos]
        )
        for doc_id, text in enumerate(texts)
    ]


def test_simhash_matches_reference_across_line_lengths(spark):
    lines = [
        " ".join(f"w{i}" for i in range(count))
        for count in (1, 2, 3, 64, 510, 511, 512, 513, 3000)
    ]
    words = line_text.normalize_words("line", fold_digits=False)
    hashed_df = table(spark, "line string", [(line,) for line in lines]).withColumn(
        "hashes", line_text.word_hashes(words)
    )
    expected = {line: reference_simhash(line) for line in lines}
    assert (
        dict(hashed_df.select("line", line_text.simhash("hashes")).collect())
        == expected
    )
    assert dict(line_text.with_simhash(hashed_df, "hashes").collect()) == expected


def test_long_non_ascii_line_is_split_into_words(spark):
    lines_df = table(spark, "line string", [("да 𝐀b  " * 200_000,)])
    assert (
        lines_df.select(line_text.normalize_words("line", fold_digits=False)).first()[0]
        == ["да", "𝐀b"] * 200_000
    )


def test_normalization_ignores_case_and_punctuation_and_splits_cjk_text(spark):
    lines_df = table(
        spark,
        "line string",
        [("  Page 12, of 30!\r",), ("ÉTÉ—straße",), ("日本語です",)],
    )
    plain_col, folded_col = (
        line_text.normalize_words("line", fold_digits) for fold_digits in (False, True)
    )
    assert sorted(
        (" ".join(plain), " ".join(folded))
        for plain, folded in lines_df.select(plain_col, folded_col).collect()
    ) == [
        ("page 12 of 30", "page 0 of 0"),
        ("été straße", "été straße"),
        ("日 本 語 で す", "日 本 語 で す"),
    ]


def test_cjk_text_is_split_regardless_of_surrounding_ascii(spark):
    lines_df = table(
        spark,
        "line string",
        [("版权所有",), ("-" * 12 + "版权所有",), ("版权所有" + " " * 40,)],
    )
    words_df = lines_df.select(line_text.normalize_words("line", fold_digits=False))
    assert [words for (words,) in words_df.collect()] == [list("版权所有")] * 3


def test_optimized_edit_similarity_matches_reference(spark):
    rng = random.Random(1)
    lines = [
        " ".join(rng.choices(["a", "b", "ab", "bab", "é"], k=rng.randint(1, 6)))
        for _ in range(70)
    ]
    lines += [
        replace_random_words(generate_text(0, 70), seed, num_words)
        for seed, num_words in enumerate((1, 4, 10, 16, 30, 45))
    ]
    pairs_df = table(spark, "one string, other string", combinations(lines, 2))
    for threshold in (0.5, 0.8):
        expected = Counter(
            pair
            for pair in combinations(lines, 2)
            if edit_similarity(*pair) >= threshold - 1e-9
        )
        assert (
            Counter(
                rows(
                    line_text.filter_similar_pairs(pairs_df, "one", "other", threshold)
                )
            )
            == expected
        )


@pytest.mark.parametrize("fingerprints", [0, 10**5, 10**7, 10**11])
def test_block_masks_tolerate_four_bit_differences_at_any_scale(fingerprints):
    masks = pigeonhole.block_masks(fingerprints, 4)
    rng = random.Random(2)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(63), 4))
        assert any(not mask & flipped_bits for mask in masks)
    assert fingerprints / 2 ** min(mask.bit_count() for mask in masks) < 100


@pytest.mark.parametrize(
    ("session", "lines_per_slice"), [("spark", 256), ("large_spark", 4)]
)
def test_dedup_matches_brute_force(request, session, lines_per_slice):
    rng = random.Random(3)
    lines = [generate_text(seed, rng.randint(1, 40)) for seed in range(150)] + [
        "",
        "---",
        "  ",
    ] * 5
    for seed, num_copies in ((200, 60), (201, 8), (202, 3)):
        original = generate_text(seed, 70)
        lines += [
            replace_random_words(original, copy_seed, words=rng.randint(1, 3))
            for copy_seed in range(num_copies)
        ]
        # Reordered words produce the same fingerprint but fail the edit similarity check.
        lines += [
            original,
            original.upper() + "!",
            " ".join(sorted(original.split())),
            " ".join(original.split()[::-1]),
        ]
    lines += ["Accept all cookies"] * 100
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]

    docs = documents(request.getfixturevalue(session), enumerate(texts))
    result_df = dedup_lines(docs, lines_per_slice=lines_per_slice)
    actual = rows(result_df, "doc_id", "text", "n_lines", "n_removed_lines")
    assert [text for _, text, _, _ in actual] == brute_force_deduplicate(
        texts, LineSimilarity()
    )
    assert sum(n_lines for _, _, n_lines, _ in actual) == len(lines)
    assert sum(n_removed for *_, n_removed in actual) > 99 + 3 + 20
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def inject_typos(line: str, positions) -> str:
    return "".join("ж" if pos in positions else char for pos, char in enumerate(line))


@pytest.mark.parametrize(
    "similarity", [LineSimilarity(), LineSimilarity(min_similarity=0.75, miss_chance=0)]
)
def test_line_matching_depends_only_on_edit_similarity(spark, similarity):
    # The copyright notices and corrupted lines are synthetic test data.
    rng, lines = random.Random(5), [
        "Copyright 2023 Acme Inc",
        "Copyright 2024 Acme Inc",
    ]
    for seed, num_words in enumerate([2, 4, 8, 12, 20, 50] * 4):
        reword_base, random_typo_base, truncate_base, periodic_typo_base = (
            generate_text(4 * seed + variant, num_words) for variant in range(4)
        )
        edit_ratio = 1 - similarity.min_similarity
        lines += [
            reword_base,
            replace_random_words(reword_base, seed, max(1, num_words // 10)),
            truncate_base,
            truncate_base[int(len(truncate_base) * edit_ratio) :],
        ]
        lines += [
            random_typo_base,
            inject_typos(
                random_typo_base,
                rng.sample(
                    range(len(random_typo_base)),
                    int(len(random_typo_base) * edit_ratio),
                ),
            ),
        ]
        lines += [
            periodic_typo_base,
            inject_typos(periodic_typo_base, range(3, len(periodic_typo_base), 4)),
        ]
    actual = [
        text
        for _, text in rows(
            dedup_lines(documents(spark, enumerate(lines)), similarity),
            "doc_id",
            "text",
        )
    ]
    assert actual == brute_force_deduplicate(lines, similarity)
    assert actual[1] == "" and actual.count("") > 50


def test_skewed_buckets_pass_prefilter_without_comparison(spark):
    rng = random.Random(4)
    skewed = [rng.getrandbits(30) << 33 for _ in range(2000)]
    uniform = [rng.getrandbits(63) for _ in range(500)]
    fingerprints_df = table(
        spark,
        "fingerprint long",
        [(value,) for value in [*skewed, *uniform, uniform[0] ^ 0b1111]],
    )
    candidates_df = pigeonhole.find_candidate_fingerprints(
        fingerprints_df, pigeonhole.block_masks(2500, 4), 4
    )
    assert {value for (value,) in candidates_df.collect()} == {
        *skewed,
        uniform[0],
        uniform[0] ^ 0b1111,
    }


def test_edge_case_documents_without_duplicate_lines_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    assert Counter(drop_repeated_lines(docs).collect()) == Counter(docs.collect())
    assert dedup_lines(docs.limit(0)).count() == 0


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    texts = [
        (2, "Buy now!\n\nbuy NOW"),
        (1, "intro\nBuy now\n***\nintro"),
        (None, "menu"),
        *[(3, "Menu\nnews")] * 2,
    ]
    deduplicated_df = drop_repeated_lines(documents(spark, texts))
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "menu"),
        (1, "intro\nBuy now\n***"),
        (3, "news"),
        (3, "news"),
    ]


def test_short_lines_differing_by_one_number_are_near_duplicates_but_table_rows_are_not(
    spark,
):
    notices = [
        f"Copyright {year} Example Media, all rights reserved"
        for year in range(1990, 2030)
    ]
    table_rows = [
        f"Total {year} {year * 7919 % 1000} {year * 104729 % 10000}"
        for year in range(1990, 2030)
    ]
    texts = [f"{notice}\n{table_row}" for notice, table_row in zip(notices, table_rows)]
    actual = [
        text
        for _, text in rows(
            dedup_lines(documents(spark, enumerate(texts))), "doc_id", "text"
        )
    ]
    assert (
        actual
        == [texts[0], *table_rows[1:]]
        == brute_force_deduplicate(texts, LineSimilarity())
    )


def test_dedup_scales_to_many_lines_and_very_long_lines(spark):
    short_lines = [generate_text(seed, 8) for seed in range(30_000)]
    long_line = generate_text(1, 40_000)
    texts = [
        "\n".join(short_lines * 2),
        long_line,
        f"{long_line[:100_000]} {long_line.split()[0]} {long_line[100_000:]}",
    ]
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    assert get_physical_plan(result_df).count("split(") == 1
    assert rows(result_df, "doc_id", "text") == [
        (0, "\n".join(short_lines)),
        (1, long_line),
        (2, ""),
    ]


def test_multi_pass_search_finds_same_duplicates_and_cleans_up_shuffle_files(
    spark, monkeypatch
):
    # The corrupted lines are synthetic test data.
    rng = random.Random(6)
    originals = [generate_text(seed, 40)[:200].strip() for seed in range(12)]
    lines = originals + [
        inject_typos(line, rng.sample(range(len(line)), 28)) for line in originals
    ]
    session = spark.newSession()
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    cleanup_per_pass = []
    original_materialize = line_dedup.only_the_result

    def materialize_spy(*args):
        cleanup_per_pass.append(session.conf.get(cleanup_key))
        return original_materialize(*args)

    monkeypatch.setattr(line_dedup, "only_the_result", materialize_spy)
    with settings(
        session,
        {line_dedup.PASS_BYTES_CONF_KEY: "100000", "spark.sql.shuffle.partitions": "2"},
    ):
        actual = [
            text
            for _, text in rows(
                dedup_lines(documents(session, enumerate(lines))), "doc_id", "text"
            )
        ]
    assert actual == originals + [""] * 12
    assert (
        len(cleanup_per_pass) > 1
        and set(cleanup_per_pass) == {"true"}
        and session.conf.get(cleanup_key) == "false"
    )


def test_lines_with_long_common_substring_are_paired_once(spark):
    suffix = "".join(random.Random(7).choices(string.ascii_lowercase, k=199))
    records = [
        (line_id, line_id, prefix + suffix, 200, False)
        for line_id, prefix in enumerate("aš")
    ]
    lines_df = table(
        spark,
        "id long, group long, form string, length int, repetitive boolean",
        records,
    )
    buckets_df = line_grams.anchor_buckets(
        line_grams.with_ngram_sizes(lines_df, 0.85, 0.001)
    )
    pairs_df = line_dedup._unconnected_pairs(
        buckets_df, line_dedup._find_skewed_buckets(buckets_df, 256), LineSimilarity()
    )
    assert rows(pairs_df, "one.id", "other.id") == [(0, 1)]


def test_length_and_shift_filter_is_exact_and_does_not_overflow(spark):
    cases = [
        *product((6, 7, 17, 20, 34, 40), range(1, 48), range(-7, 8)),
        (2**31 - 1, 2**30, -(2**30)),
    ]
    struct_cols = (
        struct(col(name).alias("length")).alias(side)
        for name, side in (("a", "one"), ("b", "other"))
    )
    pairs_df = table(spark, "a int, b int, shift int", cases).select("*", *struct_cols)
    candidates_df = pairs_df.filter(
        line_dedup._may_be_similar(LineSimilarity(), col("shift"))
    )
    expected = [
        (a, b, shift)
        for a, b, shift in cases
        if abs(shift) + abs(a - b - shift) <= max(a, b) * 15 // 100
    ]
    assert rows(candidates_df, "a", "b", "shift") == expected


def test_pair_ordering_is_not_pushed_into_join(spark):
    records = [
        (line_id, line_id, f"copyright {2023 + line_id} acme inc", 23, False)
        for line_id in (0, 1)
    ]
    lines_df = materialize(
        table(
            spark,
            "id long, group long, form string, length int, repetitive boolean",
            records,
        )
    )
    buckets_df = line_grams.anchor_buckets(
        line_grams.with_ngram_sizes(lines_df, 0.85, 0.001)
    )
    pairs_df = line_dedup._unconnected_pairs(
        buckets_df, line_dedup._find_skewed_buckets(buckets_df, 256), LineSimilarity()
    )
    edges_df = line_dedup._verify_pairs(pairs_df, lines_df, LineSimilarity())
    assert not [
        node
        for node in get_physical_plan(edges_df, "simple").splitlines()
        if "Join" in node and "least(" in node
    ]
    assert rows(edges_df, "one.id", "other.id") == [(0, 1)]


def apply_random_edits(line: str, rng: random.Random, num_edits: int) -> str:
    """Apply random character substitutions, insertions and deletions to create synthetic test data."""
    chars = list(line)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(chars)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        chars[pos : pos + num_deleted] = rng.choices("enж𝐀 ", k=num_inserted)
    return "".join(chars)


def test_missing_chunk_filter_rejects_partial_overlaps_and_keeps_similar_pairs(spark):
    rng = random.Random(8)
    lines = [generate_text(seed, 300)[: 420 + 37 * seed] for seed in range(20)]
    similar = [
        (line, apply_random_edits(line, rng, len(line) * 15 // 100)) for line in lines
    ]
    for line in lines:
        num_edits = len(line) * 15 // 100
        shifted = "ж" * (num_edits // 2) + line[: -(num_edits // 2)]
        corrupted = inject_typos(line, range(0, 5 * num_edits, 5))
        similar += [
            (line, line[num_edits:]),
            (line, line[:-num_edits]),
            (line, shifted),
            (line, corrupted),
        ]
    unrelated = [
        (line, line[:100] + generate_text(100 + seed, 300)[100 : len(line)])
        for seed, line in enumerate(lines)
    ]
    pairs_df = table(
        spark,
        "one string, other string",
        [*similar, *(pair[::-1] for pair in similar), *unrelated],
    )
    max_edits = line_text.max_edit_distance(
        greatest(length("one"), length("other")), 0.85
    )
    assert rows(
        pairs_df.filter(line_text.lacks_pieces("one", "other", max_edits, 0.85))
    ) == sorted(unrelated)
    assert line_text.filter_similar_pairs(
        pairs_df, "one", "other", 0.85
    ).count() == 2 * len(similar)


@pytest.mark.parametrize("window", [2, 5, 8])
def test_anchors_find_same_pairs_as_all_ngrams_with_fewer_rows_and_one_shuffle(
    spark, window
):
    rng, lines = random.Random(9), []
    for i in range(300):
        shared_substring = "".join(rng.choices("abcdefghé𝐀", k=(13, 14, 60)[i % 3]))
        base_offset = (0, 3, 100, 237, 240)[i % 5]
        for alphabet, offset in (
            ("ijklmnopq", base_offset),
            ("rstuvwxyz", max(0, base_offset - i % 7)),
        ):
            filler = "".join(rng.choices(alphabet, k=240))
            lines.append(filler[:offset] + shared_substring + filler[offset:])
    records = [
        (line_id, line_id, line, len(line), line_id % 11 == 0, 14)
        for line_id, line in enumerate(lines)
    ]
    lines_df = table(
        spark,
        "id long, group long, form string, length int, repetitive boolean, size int",
        records,
    )
    buckets_df = line_grams.anchor_buckets(lines_df, window=window)
    pairs_df = line_dedup._unconnected_pairs(
        buckets_df,
        line_dedup._find_skewed_buckets(buckets_df, 256),
        LineSimilarity(),
        window,
    )
    pair_counts = Counter((pair.one.id, pair.other.id) for pair in pairs_df.collect())
    expected = {(2 * i, 2 * i + 1) for i in range(300) if i % 3}
    assert expected <= set(pair_counts) and pair_counts.total() < 1.5 * len(expected)
    assert (
        buckets_df.count()
        < 2.1 / (window + 1) * line_grams.anchor_buckets(lines_df).count()
    )
    assert "ReusedExchange" in get_physical_plan(pairs_df)


def test_character_count_filter_rejects_most_unrelated_short_lines_and_keeps_similar_pairs(
    spark,
):
    rng = random.Random(10)
    originals = [generate_text(seed, 12) + "ж" * (seed % 20) for seed in range(100)]
    originals += [generate_text(seed, 60)[:255] for seed in range(100, 105)]
    records = list(enumerate(originals))
    records += [
        (origin, apply_random_edits(line, rng, len(line) * 15 // 100))
        for origin, line in records
    ]
    lines_df = table(spark, "origin int, form string", records).withColumn(
        "length", length("form")
    )
    frequent_chars = line_tallies.common_letters(
        lines_df.select(col("form").alias("text")), len(records)
    )
    lines_df = materialize(line_tallies.with_tallies(lines_df, frequent_chars))
    max_edits = line_text.edit_budget(greatest("one.length", "other.length"), 0.85)
    pairs_df = lines_df.alias("one").join(
        lines_df.alias("other"), line_dedup._may_be_similar(LineSimilarity(), lit(0))
    )
    candidates_df = pairs_df.filter(line_tallies.within_edit_budget(max_edits))
    assert candidates_df.filter("one.origin = other.origin").count() == 4 * len(
        originals
    )
    assert (
        candidates_df.filter("one.origin != other.origin").count()
        < pairs_df.count() / 20
    )


@pytest.mark.parametrize(
    ("session", "lines_per_slice"), [("spark", 256), ("large_spark", 4)]
)
def test_anchor_only_search_matches_brute_force(
    request, monkeypatch, session, lines_per_slice
):
    rng, originals = random.Random(11), [
        generate_text(seed, (8, 20, 35, 80)[seed % 4]) for seed in range(24)
    ]
    originals += [
        f"{generate_text(500, 5)} {generate_text(seed, 15)}" for seed in range(100, 200)
    ]
    lines = originals + [
        apply_random_edits(line, rng, len(line) // 9) for line in originals
    ]
    original_neighbours = line_dedup._neighbours
    monkeypatch.setattr(
        line_dedup, "_neighbours", lambda *args: original_neighbours(*args).limit(0)
    )
    monkeypatch.setattr(
        line_grams, "window_for", lambda size, num_ngrams: 4 if size >= 8 else 1
    )
    docs = documents(request.getfixturevalue(session), enumerate(lines))
    actual = [
        text
        for _, text in rows(
            dedup_lines(docs, lines_per_slice=lines_per_slice), "doc_id", "text"
        )
    ]
    assert (
        actual
        == brute_force_deduplicate(lines, LineSimilarity())
        == originals + [""] * len(originals)
    )


def test_anchor_length_grows_with_corpus_up_to_full_ngram():
    assert [line_grams.window_for(16, 10**power) for power in (3, 7, 8, 9, 12)] == [
        1,
        8,
        6,
        5,
        1,
    ]


def test_byte_codes_have_one_byte_per_character(spark):
    lines = ["plain 12", "été ÿß", "жук да", "日 本 語", "𝐀b𝐀𝐁 é日ж"]
    encoded_df = table(spark, "form string", [(line,) for line in lines]).select(
        "form", line_pieces.byte_code("form")
    )
    assert dict(encoded_df.collect()) == {
        line: bytes(char.encode()[-1] for char in line) for line in lines
    }


@pytest.mark.parametrize("percent", [0, 15, 50, 100])
def test_overlap_filter_keeps_similar_pairs_and_rejects_false_positives(spark, percent):
    # The corrupted lines are synthetic test data.
    rng = random.Random(12)
    threshold = 1 - percent / 100
    lines = [
        generate_text(size, 900).replace("o", "ö")[:size]
        for size in (*range(1, 60), *range(60, 700, 23), 3500)
    ]
    similar, chunk_length = [], line_text.get_chunk_length(threshold)
    for line in lines:
        num_edits = len(line) * percent // 100
        shifted = "ж" * (num_edits // 2) + line[: len(line) - num_edits // 2]
        corrupted, noisy = inject_typos(
            line, range(0, chunk_length * num_edits, chunk_length)
        ), apply_random_edits(line, rng, num_edits)
        similar += [
            (line, variant)
            for variant in (
                line[num_edits:],
                line[: len(line) - num_edits],
                shifted,
                corrupted,
                noisy,
            )
        ]
    unrelated = [
        (line, line[:14] + generate_text(1000, 900)[14 : len(line)])
        for line in lines
        if 200 < len(line) < 700
    ]
    cases = [
        *similar,
        *(pair[::-1] for pair in similar),
        *(unrelated if percent <= 15 else ()),
    ]
    pairs_df = table(
        spark,
        "number int, one string, other string",
        [(pair_id, *pair) for pair_id, pair in enumerate(cases)],
    )
    encoded_df = pairs_df.withColumns(
        {side: line_pieces.byte_code(side) for side in ("one", "other")}
    )
    candidates_df = line_pieces.filter_by_overlap(encoded_df, "one", "other", threshold)
    assert sorted(pair_id for (pair_id,) in candidates_df.collect()) == list(
        range(2 * len(similar))
    )


@pytest.mark.parametrize("room_for_all", [True, False])
def test_pair_comparisons_are_batched_across_passes_within_size_limit(
    spark, monkeypatch, room_for_all
):
    rng = random.Random(13)
    originals = [generate_text(seed, 60)[:195] + "x" for seed in range(12)]
    # The first near-duplicate is the shortest possible match for its original's length band.
    lines = [
        *originals,
        originals[0][29:],
        *(apply_random_edits(line, rng, 24) for line in originals[1:]),
    ]
    session = spark.newSession()
    original_neighbours = line_dedup._neighbours
    original_filter = line_dedup._sifted
    filter_calls = []
    monkeypatch.setattr(
        line_dedup, "_neighbours", lambda *args: original_neighbours(*args).limit(0)
    )
    monkeypatch.setattr(
        line_dedup,
        "_sifted",
        lambda *args: filter_calls.append(1) or original_filter(*args),
    )
    if not room_for_all:
        monkeypatch.setattr(line_dedup, "_BYTES_PER_WAITING", 10**9)
    with settings(
        session,
        {line_dedup.PASS_BYTES_CONF_KEY: "120000", "spark.sql.shuffle.partitions": "2"},
    ):
        actual = [
            text
            for _, text in rows(
                dedup_lines(documents(session, enumerate(lines))), "doc_id", "text"
            )
        ]
    assert (
        actual
        == brute_force_deduplicate(lines, LineSimilarity())
        == originals + [""] * 12
    )
    assert len(filter_calls) == (1 if room_for_all else 2)


def test_near_duplicate_fast_path_skips_quadratic_comparisons(spark, monkeypatch):
    monkeypatch.setattr(line_text, "_is_similar", line_text._is_similar.__wrapped__)
    monkeypatch.setattr(
        line_text,
        "lacks_pieces",
        lambda *_: raise_error("pieces were sought").cast("boolean"),
    )
    monkeypatch.setattr(
        F,
        "call_function",
        lambda name, *_: raise_error(f"{name} was called").cast("int"),
    )
    lines = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate((20, 40, 100, 400, 1000))
    ]
    near_duplicates = [(line, f"1 {line} 2") for line in lines]
    near_duplicates += [
        (line, line[: len(line) // 2] + line[len(line) * 6 // 10 :]) for line in lines
    ]
    pairs_df = table(spark, "one string, other string", near_duplicates)
    assert rows(
        line_text.filter_similar_pairs(pairs_df, "one", "other", 0.85)
    ) == sorted(near_duplicates)


def test_overlapping_common_prefix_and_suffix_are_trimmed_once(spark):
    lines = [
        "".join(chars) for size in range(1, 6) for chars in product("a𝐀", repeat=size)
    ]
    pairs_df = table(spark, "one string, other string", product(lines, repeat=2))
    expected = [
        pair
        for pair in product(lines, repeat=2)
        if edit_similarity(*pair) >= 0.6 - 1e-9
    ]
    assert rows(
        line_text.filter_similar_pairs(pairs_df, "one", "other", 0.6)
    ) == sorted(expected)
