"""URL filtering with allow/block rules, falling back to gradient-boosted trees when no rule matches.

Features come only from the URL string, so the model can classify unlisted hosts before anything is fetched.
Feature extraction, training and scoring all run in the JVM.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfledger.operators.joins import Lookup, lookup_join, prepare_lookup
from shelfledger.sources.scratch import MaterializedStep

ALLOW, BLOCK = "allow", "block"

MAX_TRAINING_ROWS = 50_000

# Pseudocount for smoothing each suffix's block rate towards 0.5.
_PRIOR_URLS = 4

# URL parts to target-encode, as (column, regex): host suffixes, the file extension and the first path segment.
_SUFFIXES = {
    "top_level": ("host", r"(?:^|\.)([^.]*)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*(?:\.[^.]*)?)\z"),
    "extension": ("path", r"\.([A-Za-z0-9]{1,5})\z"),
    "section": ("path", r"^/([^/]*)/"),
}


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, where the path begins as given. Written as ``example.com/en/``."""

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def fits(self) -> Column:
        host, slash, path = self.pattern.partition("/")
        return concat(lit("."), "host").endswith(f".{host}") & col("path").startswith(
            slash + path
        )


def with_host_and_path(urls_df: DataFrame) -> DataFrame:
    """Add ``host`` (after the first ``://``, with ASCII letters lowercased) and ``path`` (up to any ``?`` or ``#``).

    Both are empty if ``url`` is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return urls_df.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def with_rule(parsed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest matching ``rule`` and its ``rule_verdict``, or nulls if none match. Block rules win ties."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK, rule.pattern),
    )
    matches = (
        when(rule.fits(), lit([rule.pattern, rule.verdict])) for rule in sorted_rules
    )
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return parsed_df.withColumns({"rule": best_match[0], "rule_verdict": best_match[1]})


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / greatest(length(text), lit(1))


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters, in bits."""
    distinct_chars = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probabilities = transform(
        distinct_chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over ``url``, ``host`` and ``path``. The features are never null."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_hyphens": _count_matches(host, "-"),
        "escapes": _count_matches(url, "%"),
        "entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
        "parameters": _count_matches(query, "[^&;]+"),
        "valued_parameters": _count_matches(query, "=[^&;]+"),
    }


def _suffix_hash(kind: str) -> Column:
    column, pattern = _SUFFIXES[kind]
    return xxhash64(lit(kind), lower(regexp_extract(column, pattern, 1)))


def _fold_id() -> Column:
    """Assign each row to one of two folds by URL hash, so identical URLs share a fold."""
    return pmod(F.hash("url"), lit(2))


def _compute_suffix_statistics(labelled_df: DataFrame) -> DataFrame:
    """Count the ``seen`` and ``blocked`` URLs per suffix in each fold."""
    suffix = explode(array(*map(_suffix_hash, _SUFFIXES))).alias("suffix")
    suffixes_df = labelled_df.select(suffix, _fold_id().alias("half"), "label")
    fold_conditions = [col("half") == fold for fold in (0, 1)]
    return suffixes_df.groupBy("suffix").agg(
        array(*(count_if(in_fold) for in_fold in fold_conditions)).alias("seen"),
        array(
            *(count_if(in_fold & (col("label") == 1)) for in_fold in fold_conditions)
        ).alias("blocked"),
    )


def _with_features(
    parsed_df: DataFrame, statistics: Lookup, for_training: bool
) -> DataFrame:
    """Add the ``features`` array. Training rows use out-of-fold statistics to prevent target leakage."""

    def get_count(name: str) -> Column:
        counts = col(name)
        return coalesce(
            counts[1 - _fold_id()] if for_training else (counts[0] + counts[1]) / 2,
            lit(0),
        )

    features_df = parsed_df.withColumn("features", array(*lexical_features().values()))
    block_rate = (get_count("blocked") + _PRIOR_URLS / 2) / (
        get_count("seen") + _PRIOR_URLS
    )
    extended_features = concat("features", array(block_rate, log1p(get_count("seen"))))
    for kind in _SUFFIXES:
        suffixes_df = parsed_df.select(_suffix_hash(kind).alias("suffix"))
        keyed_df = features_df.withColumn("suffix", _suffix_hash(kind))
        joined_df = lookup_join(
            keyed_df, statistics, ["suffix"], skewed_like=suffixes_df
        )
        features_df = joined_df.withColumn("features", extended_features).drop(
            "suffix", "seen", "blocked"
        )
    return features_df


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier combining suffix statistics over all labelled URLs with a GBT fitted on a bounded sample."""

    statistics: Lookup
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        n_trees: int = 12,
        depth: int = 4,
        seed: int = 0,
    ) -> "UrlModel":
        """Fit the model on rows with a ``url`` and a boolean ``blocked`` label. Rows with a null label are ignored.

        Args:
            max_rows: maximum number of distinct labelled URLs used to fit the trees, sampled by smallest hash.
        """
        labels = labelled_df.select(
            "url", col("blocked").cast("int").alias("label")
        ).filter("label IS NOT NULL")
        statistics = prepare_lookup(
            _compute_suffix_statistics(with_host_and_path(labels))
        )
        order = xxhash64(lit(seed), "url"), "url", "label"
        sample_df = with_host_and_path(
            labels.distinct().orderBy(*order).limit(max_rows)
        )
        # Use a single sorted file so the fitted model does not depend on the input partitioning.
        train_df = (
            _with_features(sample_df, statistics, for_training=True)
            .repartition(1)
            .sortWithinPartitions(*order)
        )
        train_data = MaterializedStep(
            train_df.select("label", "features"), rows=count("*")
        )
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=0.3,
            seed=seed,
            checkpointInterval=-1,
        )
        vectors_df = train_data.frame.coalesce(1).withColumn(
            "features", array_to_vector("features")
        )
        gbt_model = classifier.fit(vectors_df) if train_data.figures["rows"] else None
        train_data.discard()
        return cls(statistics, gbt_model)

    def with_block_score(self, parsed_df: DataFrame) -> DataFrame:
        """Add ``block_score`` in [0, 1] to the output of :func:`with_host_and_path`, or 0 if no trees were fitted."""
        if self.trees is None:
            return parsed_df.withColumn("block_score", lit(0.0))
        features_df = _with_features(parsed_df, self.statistics, for_training=False)
        scored_df = self.trees.transform(
            features_df.withColumn("features", array_to_vector("features"))
        )
        return scored_df.select(
            *parsed_df.columns, vector_to_array("probability")[1].alias("block_score")
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` per input row.

    A matching rule determines the verdict. Otherwise, a URL is blocked if its score exceeds the threshold.
    Null or malformed URLs match no rule and are scored like any other. Duplicate rows get the same verdict.

    Args:
        model: defaults to a model trained on the URLs in ``pages`` that the rules label.
    """
    labelled_df = with_rule(with_host_and_path(pages.select("page_id", "url")), rules)
    model = model or UrlModel.fit(
        labelled_df.select("url", (col("rule_verdict") == BLOCK).alias("blocked"))
    )
    verdict = coalesce(
        "rule_verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    scored_df = model.with_block_score(labelled_df)
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score"
    )
