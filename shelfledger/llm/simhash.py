"""Near-duplicate document detection using 64-bit SimHash fingerprints of word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, to_json, when, xxhash64

from shelfledger.llm.ball_hashing import link_similar_fingerprints
from shelfledger.llm.documents import document_key, unwrap_documents, with_decisions
from shelfledger.llm.words import to_utf8_bytes
from shelfledger.llm.workers import Columns, map_texts
from shelfledger.operators.components import connected_components
from shelfledger.operators.joins import lookup_join, prepare_lookup
from shelfledger.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Count set bits in batches of shingles to bound memory and keep per-batch counts within uint16.
_SHINGLE_BATCH_SIZE = 50_000


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> Columns:
    return {
        "fingerprint": [
            compute_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)
        ]
    }


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a bigint), ``component_id`` (the smallest id in
    the group), ``kept`` (whether this is the document with that id) and the document's ``key``. The search has
    no false negatives. Null texts and texts with no words have fingerprint 0 and so form one group. Null ids
    sort last, and duplicate rows get the same result.
    """
    texts = docs.select(document_key(), "text")
    hashed_df = materialize(
        map_texts(
            texts,
            partial(_fingerprint_batch, shingle_words=shingle_words),
            "fingerprint long",
        )
    )
    edges = link_similar_fingerprints(hashed_df.select("fingerprint"), max_distance)
    roots = prepare_lookup(connected_components(edges, "fingerprint", "root"))
    groups_df = lookup_join(hashed_df, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )

    min_key = coalesce(
        F.min(when(col("key.doc_id").isNotNull(), col("key"))), F.min("key")
    )
    canonical_df = (
        groups_df.groupBy("root")
        .agg(min_key.alias("leader"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    canonical_key = coalesce("leader", "key")
    return lookup_join(groups_df, canonical_df.drop("rows"), ["root"]).select(
        "key.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, even if the canonical row is duplicated.

    Ties between rows with the same id and text are broken by the smallest full-row hash, regardless of input order.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates_df = (
        groups_df.groupBy("key", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    duplicates_lookup = prepare_lookup(duplicates_df).for_rows_like(groups_df, ["key"])
    flagged_df = with_decisions(docs, duplicates_lookup)
    deduped_df = flagged_df.filter("kept IS NULL")
    if not duplicates_lookup.frame.filter("kept").isEmpty():
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduped_df = deduped_df.select("key", "row").union(
            flagged_df.filter("kept").groupBy("key").agg(canonical_row)
        )
    return unwrap_documents(deduped_df)
