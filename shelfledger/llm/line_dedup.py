"""Exact and near-duplicate line removal across a corpus, using only Spark SQL functions.

Two lines are linked if their normalized forms are equal or have a high edit similarity. The first occurrence in
each connected component (``group``) is kept, ordered by document id and line number.

Exact duplicates are collapsed by aggregating hashes and positions before any comparison. The remaining lines are
compared in two stages, to avoid generating every pair in a large cluster of near duplicates. The first compares
each line with a SimHash or MinHash neighbour. The second compares all pairs that share a character n-gram and are
not yet connected. The first stage is only an optimization. :mod:`line_grams` derives n from the minimum similarity.

The n-grams are many times larger than the corpus, so they are searched in passes. Each pass covers a partition
about the size of the distinct lines, and its files are released before the next pass begins.
Long n-grams are shuffled as anchors, and short lines carry :mod:`line_tallies` to prune false positives.
Candidate pairs from several passes are verified together, one length band at a time, so each text is fetched only
a few times. Edit distance is computed for the pairs that pass the :mod:`line_pieces` filter.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfledger.llm import line_grams, line_pieces, line_tallies, line_text, pigeonhole
from shelfledger.llm.documents import (
    document_key,
    max_rows_per_id,
    unwrap_documents,
    with_decisions,
)
from shelfledger.operators.columns import filter_without_pushdown, union_by_name
from shelfledger.operators.components import connected_components
from shelfledger.operators.joins import Lookup, lookup_join, prepare_lookup
from shelfledger.operators.ranking import with_row_number
from shelfledger.sources.scratch import (
    MaterializedStep,
    materialize,
    only_the_result,
    short_lived_shuffles,
)

# Buckets with more lines than this are salted into slices and spread across tasks.
LINES_PER_SLICE = 256

# Number of MinHash buckets in which a line is paired with a neighbour in the first stage.
_NEIGHBOUR_BUCKETS = 6

# Skew is detected on a 1-in-_SAMPLING_FACTOR sample of lines. A bucket is skewed if both its sampled line count
# and its estimated slice count reach these thresholds.
_SAMPLING_FACTOR = 32
_SKEW_SAMPLE_THRESHOLD = 3
_SKEW_SLICE_THRESHOLD = 3

# Approximate shuffle budget per pass. Unless configured, it scales with the character count of the distinct lines.
PASS_BYTES_CONF_KEY = "spark.shelfledger.linePassBytes"
_PASS_BYTES_PER_CHARACTER = 0.9
_MIN_PASS_BYTES = 256 * 1024 * 1024

# Shuffle size of an anchor, an anchor with tallies, and a pair excluding the one line of text it carries.
_ANCHOR_BYTES = 36
_TALLIED_BYTES = 44
_PAIR_BYTES = 64

# Bytes of pass budget per stored pair awaiting verification. A pair takes less than half of this.
_BYTES_PER_WAITING = 48


@dataclass(frozen=True)
class LineSimilarity:
    """Criteria for treating two lines as duplicates.

    Attributes:
        max_distance: maximum Hamming distance between 63-bit fingerprints for the first comparison stage.
            Lines that are further apart can still be linked.
        min_similarity: minimum value of 1 - edit distance / longer length, computed on the normalized forms.
        fold_digits: whether to treat all numbers as equal. Suits bare dates and page numbers, but not tables.
        miss_chance: probability that two lines at exactly ``min_similarity``, with edits at random positions,
            share no n-gram. At 0 no pair is ever missed, but a large share of all pairs has to be compared.
    """

    max_distance: int = 4
    min_similarity: float = 0.85
    fold_digits: bool = False
    miss_chance: float = 0.001


@dataclass(frozen=True)
class _CandidateBatch:
    """Candidate pairs from one search pass, with their counts per length band."""

    stored: MaterializedStep
    counts: Counter[int]


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    lines_per_slice: int = LINES_PER_SLICE,
) -> DataFrame:
    """Remove duplicate lines from documents, adding ``n_lines`` (the original count) and ``n_removed_lines``.

    Lines are split on line feeds. Lines without letters or digits are always kept, and kept lines are not
    modified. Every row is returned: a null text stays null and has 0 lines, and a document that loses all its
    lines becomes empty. Rows with the same id and text count as one document and get the same result.
    Null ids sort first.
    """
    deduped = _strip_duplicate_lines(docs, similarity, lines_per_slice)
    return unwrap_documents(
        deduped, **{name: col(name) for name in ("text", "n_lines", "n_removed_lines")}
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Like :func:`dedup_lines`, but keep the input schema and drop documents that lose all letters and digits."""
    has_content = (col("n_removed_lines") == 0) | line_text.has_words("text")
    return unwrap_documents(
        filter_without_pushdown(
            _strip_duplicate_lines(docs, similarity, LINES_PER_SLICE), has_content
        ),
        text=col("text"),
    )


def _strip_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity, lines_per_slice: int
) -> DataFrame:
    """Return each original document as ``row``, with its deduplicated ``text`` and line counts."""
    with short_lived_shuffles(docs.sparkSession):
        removals = _find_lines_to_remove(
            docs.select(document_key(), "text"), similarity, lines_per_slice
        )
    is_changed = col("numbers").isNotNull()
    with_removals = with_decisions(docs, removals).withColumn(
        "lines", split("row.text", "\n")
    )
    n_lines = coalesce(array_size("lines"), lit(0))
    retained_lines = transform(
        array_except(sequence(lit(0), n_lines - 1), "numbers"),
        lambda i: col("lines")[i],
    )
    return with_removals.select(
        "row",
        when(is_changed, array_join(retained_lines, "\n"))
        .otherwise(col("row.text"))
        .alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        coalesce(array_size("numbers"), lit(0)).cast("bigint").alias("n_removed_lines"),
    )


def _find_lines_to_remove(
    texts: DataFrame, similarity: LineSimilarity, lines_per_slice: int
) -> Lookup:
    """Return the line ``numbers`` to remove for each affected document ``key``."""
    # Deduplicate rows so that a document's lines are not emitted twice.
    if max_rows_per_id(texts.select("key.doc_id")) > 1:
        texts = texts.distinct()
    occurrences = MaterializedStep(
        _extract_line_occurrences(texts, similarity.fold_digits)
    )
    lines = MaterializedStep(_distinct_lines(occurrences.frame), rows=F.count("*"))

    first_occurrences = lines.frame.filter("repeated").select(
        "digest", "fingerprint", col("line").alias("first")
    )
    exact_duplicates = lookup_join(
        occurrences.frame, first_occurrences, ["digest", "fingerprint"], "inner"
    )
    masks = pigeonhole.block_masks(lines.figures["rows"], similarity.max_distance)
    candidate_lines = _find_candidate_lines(lines.frame, masks, similarity)
    numbered = with_row_number(
        lines.frame.select("line"),
        ["line.doc_id", "line.text_hash", "line.number"],
        "id",
    )
    line_numbers = _group_by_document(
        numbered, occurrences.frame, F.min("id").alias("first_id")
    )
    letters = line_tallies.common_letters(texts, lines.figures["rows"])
    forms = MaterializedStep(
        line_tallies.with_tallies(
            _with_normalized_forms(texts, line_numbers, similarity.fold_digits), letters
        )
    )
    near_duplicates = _find_near_duplicates(
        forms.frame, candidate_lines, masks, similarity, lines_per_slice
    )
    removals = _group_by_document(
        exact_duplicates.filter("line != first").select("line").union(near_duplicates),
        occurrences.frame,
    )
    for step in (occurrences, lines, forms):
        step.discard()
    return removals


def _line_position() -> Column:
    """Build the ``line`` struct, which identifies an occurrence and sorts in corpus order."""
    return struct("key.doc_id", "key.text_hash", "number").alias("line")


def _group_by_document(
    positions: DataFrame, occurrences: DataFrame, *extra_aggs: Column
) -> Lookup:
    """Collect line ``numbers`` by ``key``. Hot keys are detected from ``occurrences`` to avoid reading the texts."""
    key = struct("line.doc_id", "line.text_hash").alias("key")
    sorted_numbers = sort_array(collect_set("line.number")).alias("numbers")
    line_numbers = prepare_lookup(
        positions.groupBy(key).agg(sorted_numbers, *extra_aggs)
    )
    return line_numbers.for_rows_like(occurrences.select(key), ["key"])


def _extract_line_occurrences(texts: DataFrame, fold_digits: bool) -> DataFrame:
    """Return one row per line with words. Digest and fingerprint, 127 bits in total, identify its normalized form."""
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("number", "content")
    )
    lines_with_words = lines.filter(line_text.has_words("content"))
    tokenized = lines_with_words.select(
        _line_position(),
        line_text.normalize_words("content", fold_digits).alias("words"),
    )
    hashed = tokenized.select(
        "line.*",
        xxhash64("words").alias("digest"),
        line_text.word_hashes("words").alias("hashes"),
    )
    line = struct("doc_id", "text_hash", "number").alias("line")
    return line_text.with_simhash(hashed, "hashes").select(
        line, "digest", "fingerprint"
    )


def _distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return one row per normalized form, identified by its first occurrence."""
    by_form = occurrences.groupBy("digest", "fingerprint")
    return by_form.agg(
        F.min("line").alias("line"), (F.count("*") > 1).alias("repeated")
    )


def _find_near_duplicates(
    forms: DataFrame,
    candidate_lines: DataFrame,
    masks: Sequence[int],
    similarity: LineSimilarity,
    lines_per_slice: int,
) -> DataFrame:
    """Return the distinct lines that share a connected component with an earlier line."""
    lines = forms.drop("line")
    thresholds = (similarity.min_similarity, similarity.miss_chance)
    masked = pigeonhole.explode_masks(
        candidate_lines.join(forms.drop("form").hint("merge"), "line"), masks
    )
    by_simhash = masked.select(
        pigeonhole.bucket_key().alias("bucket"), "fingerprint", "length", "id"
    )
    minhashes = line_grams.minhash_buckets(
        line_grams.with_ngram_sizes(lines, *thresholds), _NEIGHBOUR_BUCKETS
    )
    by_minhash = minhashes.select("bucket", lit(0), "length", "id")

    edges = _verify_pairs(
        _neighbours(
            materialize(by_simhash.union(by_minhash)), similarity, lines_per_slice
        ),
        forms,
        similarity,
    )
    groups = prepare_lookup(
        connected_components(edges.select("one.id", "other.id"), "id", "group")
    )

    merged_groups = connected_components(
        _find_group_links(lines, groups, similarity, lines_per_slice), "id", "group"
    )
    duplicate_ids = groups.frame.select("id").union(merged_groups.select("id"))
    return lookup_join(
        forms.select("id", "line"), duplicate_ids, ["id"], "inner"
    ).select("line")


def _find_group_links(
    lines: DataFrame, groups: Lookup, similarity: LineSimilarity, lines_per_slice: int
) -> DataFrame:
    """Return the pairs of groups linked by two similar lines that share an n-gram."""
    spark = lines.sparkSession
    chars_by_band = dict(lines.groupBy(_length_band()).sum("length").collect())
    default_pass_bytes = max(
        _MIN_PASS_BYTES, sum(chars_by_band.values()) * _PASS_BYTES_PER_CHARACTER
    )
    pass_bytes = int(spark.conf.get(PASS_BYTES_CONF_KEY, None) or default_pass_bytes)

    def verify_partition(
        batches: list[_CandidateBatch],
        bands: list[int],
        partition: int,
        n_partitions: int,
    ) -> DataFrame:
        min_length = bands[0] ** 2
        max_length = (bands[-1] + 1) ** 2 - 1
        pairs = union_by_name(
            batch.stored.frame for batch in batches if batch.counts.keys() & bands
        )
        in_partition = (
            pmod(xxhash64(least("one.id", "other.id")), lit(n_partitions)) == partition
        )
        pairs = pairs.filter(
            col("length").between(min_length, max_length) & in_partition
        )
        forms = lines.filter(
            col("length").between(
                int(min_length * similarity.min_similarity), max_length
            )
        )
        edges = _verify_pairs(_sifted(pairs, forms, similarity), forms, similarity)
        return edges.select(
            col("one.group").alias("one"), col("other.group").alias("other")
        )

    group_edges = []
    for batches in _batches(
        _iter_candidate_batches(lines, groups, similarity, lines_per_slice, pass_bytes),
        pass_bytes // _BYTES_PER_WAITING,
    ):
        pair_counts = sum((batch.counts for batch in batches), Counter())
        bytes_by_band = {
            band: count * (band**2 + _PAIR_BYTES) + 2 * chars_by_band[band]
            for band, count in pair_counts.items()
        }
        group_edges += [
            only_the_result(spark, verify_partition, batches, *pass_args).frame
            for pass_args in _passes(bytes_by_band, pass_bytes)
        ]
    return (
        union_by_name(group_edges) if group_edges else lines.select("id", "id").limit(0)
    )


def _length_band() -> Column:
    """Map ``length`` to its band. Band b covers lengths from b**2 to (b + 1)**2 - 1."""
    return floor(sqrt("length"))


def _iter_candidate_batches(
    lines: DataFrame,
    groups: Lookup,
    similarity: LineSimilarity,
    lines_per_slice: int,
    pass_bytes: int,
) -> Iterator[_CandidateBatch]:
    """Yield unconnected pairs that share an n-gram, one batch per pass over about ``pass_bytes`` of anchors."""
    spark = lines.sparkSession
    thresholds = (similarity.min_similarity, similarity.miss_chance)
    groups = groups.for_rows_like(lines, ["id"])
    sizes_with_tallies = {
        size
        for size, min_length in line_grams.gram_sizes(*thresholds)
        if min_length < line_tallies.LONG_LINE
    }

    def with_groups_and_sizes(df: DataFrame) -> DataFrame:
        with_groups = lookup_join(df, groups, ["id"]).withColumn(
            "group", coalesce("group", "id")
        )
        return line_grams.with_ngram_sizes(with_groups, *thresholds)

    def build_anchors(
        df: DataFrame,
        window: int,
        sizes: list[int],
        partition: int = 0,
        n_partitions: int = 1,
    ) -> DataFrame:
        if min(sizes) not in sizes_with_tallies:
            df = df.drop(*line_tallies.COLUMNS)
        return line_grams.anchor_buckets(
            df.filter(col("size").isin(sizes)), partition, n_partitions, window
        )

    def find_candidates(
        skewed_buckets: Lookup,
        window: int,
        sizes: list[int],
        partition: int,
        n_partitions: int,
    ) -> DataFrame:
        forms = lines.filter(line_grams.uses_ngram_sizes(sizes, *thresholds))
        return _unconnected_pairs(
            build_anchors(
                with_groups_and_sizes(forms), window, sizes, partition, n_partitions
            ),
            skewed_buckets,
            similarity,
            window,
        )

    bytes_by_window = defaultdict(dict)
    for size, n_chars in sorted(
        line_grams.with_ngram_sizes(lines, *thresholds)
        .groupBy("size")
        .sum("length")
        .collect()
    ):
        window = line_grams.window_for(size, n_chars)
        bytes_by_window[window][size] = (
            2
            * n_chars
            * (_TALLIED_BYTES if size in sizes_with_tallies else _ANCHOR_BYTES)
            // (window + 1)
        )

    sample = materialize(
        with_groups_and_sizes(
            lines.filter(pmod(xxhash64("id"), lit(_SAMPLING_FACTOR)) == 0)
        )
    )
    for window, bytes_by_size in bytes_by_window.items():
        skewed_buckets = _find_skewed_buckets(
            build_anchors(sample, window, list(bytes_by_size)), lines_per_slice
        )
        for pass_args in _passes(bytes_by_size, pass_bytes):
            pairs = only_the_result(
                spark, find_candidates, skewed_buckets, window, *pass_args
            )
            yield _CandidateBatch(
                pairs,
                Counter(dict(pairs.frame.groupBy(_length_band()).count().collect())),
            )


def _batches(
    candidates: Iterator[_CandidateBatch], target_pairs: int
) -> Iterator[list[_CandidateBatch]]:
    """Buffer batches until they hold ``target_pairs`` pairs. Their files are released before the search resumes."""
    for first_batch in candidates:
        buffer = [first_batch]
        while sum(batch.counts.total() for batch in buffer) < target_pairs and (
            next_batch := next(candidates, None)
        ):
            buffer.append(next_batch)
        yield buffer
        for batch in buffer:
            batch.stored.discard()


def _passes(
    bytes_by_size: dict[int, int], pass_bytes: int
) -> Iterator[tuple[list[int], int, int]]:
    """Yield each pass as (ascending n-gram sizes or length bands, partition index, partition count)."""
    pending = sorted(bytes_by_size)
    while pending:
        sizes, total_bytes = [], 0
        while pending and (
            not sizes or total_bytes + bytes_by_size[pending[0]] <= pass_bytes
        ):
            total_bytes += bytes_by_size[pending[0]]
            sizes.append(pending.pop(0))
        n_partitions = math.ceil(total_bytes / pass_bytes)
        yield from (
            (sizes, partition, n_partitions) for partition in range(n_partitions)
        )


def _find_candidate_lines(
    lines: DataFrame, masks: Sequence[int], similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct lines whose fingerprint may be within ``max_distance`` of another line's."""
    fingerprints = MaterializedStep(
        lines.groupBy("fingerprint").agg((F.count("*") > 1).alias("shared"))
    )
    near_matches = pigeonhole.find_candidate_fingerprints(
        fingerprints.frame, masks, similarity.max_distance
    )
    candidate_fingerprints = prepare_lookup(
        near_matches.union(
            fingerprints.frame.filter("shared").select("fingerprint")
        ).distinct()
    )
    fingerprints.discard()
    return lookup_join(lines, candidate_fingerprints, ["fingerprint"], "inner")


def _with_normalized_forms(
    texts: DataFrame, line_numbers: Lookup, fold_digits: bool
) -> DataFrame:
    """Extract the given lines, each with its normalized ``form``, the form's ``length`` and an increasing ``id``."""
    matched_docs = lookup_join(texts, line_numbers, ["key"], "inner").withColumn(
        "lines", split("text", "\n")
    )
    entries = transform(
        "numbers", lambda i: struct(i.alias("number"), col("lines")[i].alias("content"))
    )
    exploded = matched_docs.select(
        "key", "first_id", posexplode(entries).alias("place", "entry")
    )
    lines = exploded.select(
        "key", (col("first_id") + col("place")).alias("id"), "entry.*"
    )
    tokenized = lines.select(
        _line_position(),
        "id",
        line_text.normalize_words("content", fold_digits).alias("words"),
    )
    forms = tokenized.withColumn("form", array_join("words", " ")).withColumn(
        "length", F.length("form")
    )
    flagged = forms.withColumn(
        "repetitive", line_grams.may_be_repetitive("words", col("length"))
    ).drop("words")
    # Sort by length so that each pass can skip stored data outside its length range.
    return flagged.sortWithinPartitions("length")


def _may_be_similar(similarity: LineSimilarity, offset: Column) -> Column:
    """Check that the edit budget covers shifting part of ``one`` by ``offset`` and matching the length of ``other``.

    This runs for every pair in a bucket. Doubles represent these values exactly and avoid overflow checks.
    """
    left_length = col("one.length").cast("double")
    right_length = col("other.length").cast("double")
    max_edits = line_text.edit_budget(
        greatest(left_length, right_length), similarity.min_similarity
    )
    return F.abs(offset) + F.abs(left_length - right_length - offset) <= max_edits


def _slice() -> Column:
    return pmod(xxhash64("bucket", "id"), coalesce("slices", lit(1))).alias("slice")


def _neighbours(
    members: DataFrame, similarity: LineSimilarity, lines_per_slice: int
) -> DataFrame:
    """Pair each line with the previous line in its bucket slice, ordered by fingerprint."""
    slice_counts = members.groupBy("bucket").agg(
        ceil(F.count("*") / lines_per_slice).alias("slices")
    )
    with_slice_counts = lookup_join(
        members, slice_counts.filter("slices > 1"), ["bucket"]
    )
    salted = with_slice_counts.select(
        "bucket", _slice(), struct("fingerprint", "length", "id").alias("one")
    )
    pairs = salted.withColumn(
        "other", lag("one").over(Window.partitionBy("bucket", "slice").orderBy("one"))
    )
    within_distance = (
        pigeonhole.distance("one.fingerprint", "other.fingerprint")
        <= similarity.max_distance
    )
    return pairs.filter(within_distance & _may_be_similar(similarity, lit(0))).select(
        _line_id_struct("one"), _line_id_struct("other")
    )


def _line_id_struct(side: str, *extra_fields: str) -> Column:
    return struct(*(f"{side}.{name}" for name in ("id", *extra_fields))).alias(side)


def _find_skewed_buckets(sample: DataFrame, lines_per_slice: int) -> Lookup:
    """Detect skewed buckets from a sample of their members, returning their ``slices`` and ``largest`` group."""
    group_sizes = sample.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        ceil(F.sum("count") * _SAMPLING_FACTOR / lines_per_slice).alias("slices"),
        F.max(struct("count", "group"))["group"].alias("largest"),
        F.sum("count").alias("sampled"),
    )
    is_skewed = (col("sampled") >= _SKEW_SAMPLE_THRESHOLD) & (
        col("slices") >= _SKEW_SLICE_THRESHOLD
    )
    skewed_buckets = prepare_lookup(bucket_stats.filter(is_skewed).drop("sampled"))
    return skewed_buckets.for_rows_like(sample, ["bucket"])


def _unconnected_pairs(
    members: DataFrame,
    skewed_buckets: Lookup,
    similarity: LineSimilarity,
    window: int = 1,
) -> DataFrame:
    """Self-join each bucket to pair lines from different groups with compatible lengths, positions and tallies.

    Skewed buckets are salted. Every pair has a line outside the bucket's largest group, so only those lines are
    replicated to every slice. The skew sample only affects partitioning, never which pairs are found.
    Lines that share a longer substring are paired only on its first n-gram. ``length`` is that of the longer line.
    """
    with_skew_stats = lookup_join(members, skewed_buckets, ["bucket"])
    in_largest_group = col("group").eqNullSafe(col("largest"))
    replicated = with_skew_stats.withColumn(
        "visited",
        explode_outer(when(~in_largest_group, sequence(lit(0), col("slices") - 1))),
    )
    salt = when(col("slices").isNull(), 0).otherwise(_slice())
    # True for rows on the left side of the join only, false for the right side only, and null for both.
    is_probe = (
        when(in_largest_group, False).when(col("visited") != salt, True).alias("seeks")
    )
    salted_key = col("bucket").bitwiseXOR(coalesce("visited", salt)).alias("cell")
    # Both sides of the join reuse this shuffle.
    salted = replicated.select(
        salted_key, is_probe, *members.drop("bucket").columns
    ).repartition("cell")
    left = filter_without_pushdown(salted, "seeks IS NOT FALSE")
    right = filter_without_pushdown(salted, "seeks IS NOT TRUE")

    length = greatest("one.length", "other.length")
    within_budget = _may_be_similar(
        similarity, coalesce(col("one.at").cast("double") - col("other.at"), lit(0))
    )
    if set(line_tallies.COLUMNS) <= set(members.columns):
        within_budget &= line_tallies.within_edit_budget(
            line_text.edit_budget(length, similarity.min_similarity)
        )
    is_match_start = coalesce(col("one.before") != col("other.before"), lit(True))
    bucket_condition = expr(
        "one.cell = other.cell AND (one.group < other.group OR other.seeks IS FALSE)"
    )
    join_condition = (
        bucket_condition
        & line_grams.share_gram(window)
        & within_budget
        & is_match_start
    )
    pairs = left.alias("one").join(right.alias("other").hint("merge"), join_condition)
    return pairs.select(
        _line_id_struct("one", "group"),
        _line_id_struct("other", "group"),
        length.alias("length"),
    )


def _canonicalize_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )


def _sifted(
    candidates: DataFrame, forms: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct (``one``, ``other``) pairs that share enough chunks to possibly be similar."""
    encoded_lines = forms.select(
        "id", line_pieces.byte_code("form").alias("code")
    ).hint("merge")
    # Each of the two shuffles on ``id`` is shared by a join and an aggregation.
    pairs = (
        _canonicalize_pairs(candidates)
        .withColumn("id", col("one.id"))
        .repartition("id")
        .distinct()
    )
    with_left_code = pairs.join(encoded_lines, "id").select(
        "one", "other", "other.id", col("code").alias("one_code")
    )
    with_both_codes = with_left_code.join(encoded_lines, "id")
    return line_pieces.filter_by_overlap(
        with_both_codes, "one_code", "code", similarity.min_similarity
    ).drop("id")


def _verify_pairs(
    candidates: DataFrame, forms: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct (``one``, ``other``) pairs that meet the edit similarity threshold."""
    pairs = _canonicalize_pairs(candidates).distinct()
    for side in ("one", "other"):
        # A null check on the key would be pushed down into the candidate join and canonicalize every pair in a bucket.
        non_null_key = coalesce(f"{side}.id", lit(-1))
        with_form = pairs.join(
            forms.select("id", "form").hint("merge"), non_null_key == col("id")
        )
        pairs = with_form.withColumnRenamed("form", f"{side}_form").drop("id")
    return line_text.filter_similar_pairs(
        pairs, "one_form", "other_form", similarity.min_similarity
    )
