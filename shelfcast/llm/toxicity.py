"""Toxicity scoring with a classifier chain: each model uses earlier models' outputs as features.

Each category has a sparse logistic regression over words and word stems. Features encode presence
rather than frequency so that a slur is not diluted in a long text. During training, later models
receive the *out-of-fold* probabilities of earlier ones, which are as uncertain as predictions on
unseen text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.blocks import (
    split_into_blocks,
    buffers,
    map_batches,
    map_texts,
    matrix_to_list_array,
    to_struct_array,
    whole_text,
)
from shelfcast.llm.hashing import span_hashes
from shelfcast.llm.logistic import LinearModel, SparseMatrix, fit_logistic
from shelfcast.llm.sampling import bounded_sample
from shelfcast.llm.words import tokenize_words
from shelfcast.scaling.joins import join_lookup, semi_join_keys
from shelfcast.scaling.scratch import materialize, materialize_as_table

# Common English words for each abuse category, used to categorize texts already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
    "profanity": ("asshole", "bastard", "bitch", "bullshit", "fuck", "fucking", "shit"),
    "threat": ("die", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_STEM_LETTERS = 5
_MIN_EVIDENCE = 10.8  # G-test critical value at p = 0.001.
_MIN_ODDS_RATIO = 8
_L1_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one model and threshold per category, in prediction order."""

    categories: tuple[str, ...]
    features: pd.Index
    links: tuple[LinearModel, ...]
    thresholds: tuple[float, ...]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the per-category probabilities for each text."""
        matrix = _build_presence_matrix(texts, self.features)[0]
        probs = {}
        for category, model in zip(self.categories, self.links):
            probs[category] = model.probabilities(matrix)
            matrix = matrix.with_column(probs[category])
        return to_struct_array(**probs)


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 30_000
) -> DataFrame:
    """Sample up to ``max_examples`` label rows by hash and join each to its document's ``text``.

    The join key is ``doc_id``. Only the sampled texts are transferred.
    """
    labels_df = labels_df.drop("text")
    ids_df = (
        labels_df.select("doc_id")
        .distinct()
        .join(docs_df.select("doc_id").distinct(), "doc_id")
    )
    sampled_ids_df = bounded_sample(materialize(ids_df), max_examples)
    sample_df = semi_join_keys(labels_df, sampled_ids_df).dropDuplicates(["doc_id"])
    lookup_df = sample_df.select("doc_id", F.struct("*").alias("label"))
    joined_df = join_lookup(docs_df.select("doc_id", "text"), lookup_df, ["doc_id"])
    return joined_df.filter(F.col("label").isNotNull()).select("label.*", "text")


def with_seeded_categories(
    labelled_df: DataFrame, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Derive per-category labels for data that only has a binary ``toxic`` label.

    A toxic text is positive for each category for which it contains a seed word. A non-toxic text
    is negative for all categories. Seed words never determine whether a text is toxic.
    """

    def build_label(words: Sequence[str]) -> Column:
        pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        return (
            F.col("toxic").cast("boolean") & whole_text("text").rlike(pattern)
        ).cast("int")

    return labelled_df.withColumns(
        {name: build_label(words) for name, words in seed_words.items()}
    )


def train_chain(
    labelled_df: DataFrame,
    categories: Sequence[str],
    max_examples: int = 30_000,
    max_features: int = 2_048,
    n_folds: int = 5,
) -> ToxicityChain:
    """Train a classifier chain on ``text`` and one 0/1 label column per category.

    List the overall toxicity label last in ``categories``. Training uses up to ``max_examples``
    distinct texts, sampled by hash, and the ``max_features`` words and stems most strongly
    associated with a category. Duplicate texts are merged and labelled positive if any copy is.
    A null label excludes the text from that category. A category with no positives is never
    flagged. Each threshold maximizes F1 on the out-of-fold probabilities.
    """
    examples_df = _distinct_examples(labelled_df, categories, max_examples)
    features = _select_informative_features(examples_df, len(categories), max_features)
    training_set = _collect_training_matrix(
        examples_df, features, len(categories), n_folds
    )
    return ToxicityChain(tuple(categories), features, *fit_chain_models(*training_set))


def fit_chain_models(
    matrix: SparseMatrix, labels: np.ndarray, folds: np.ndarray
) -> tuple[tuple[LinearModel, ...], tuple[float, ...]]:
    """Fit a model and threshold per column of ``labels``, cross-validating over ``folds``."""
    n_features = matrix.shape[1]
    models = []
    thresholds = []
    for targets in labels.T:
        fit = partial(_fit_link, matrix, n_features)
        oof_probs = np.zeros(len(targets))
        for fold in np.unique(folds):
            held_out = folds == fold
            oof_probs[held_out] = fit(
                np.where(held_out, np.nan, targets)
            ).probabilities(matrix)[held_out]
        models.append(fit(targets))
        thresholds.append(best_threshold(oof_probs, targets))
        matrix = matrix.with_column(oof_probs)
    return tuple(models), tuple(thresholds)


def toxicity(text: Column | str, chain: ToxicityChain) -> Column:
    """Return a struct of per-category probabilities for the full text, treating null as empty."""
    fields = ",".join(f"`{category}`:double" for category in chain.categories)
    return map_texts(text, chain.predict, f"struct<{fields}>")


def is_flagged(
    probs: Column, chain: ToxicityChain, category: str | None = None
) -> Column:
    """Check whether a ``toxicity`` result meets the ``category`` threshold (default: the last)."""
    category_idx = chain.categories.index(category) if category else -1
    return probs[chain.categories[category_idx]] >= chain.thresholds[category_idx]


def drop_toxic(docs_df: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Filter out rows whose ``text`` is flagged by the chain, preserving all columns."""
    scored_df = docs_df.select(
        F.struct("*").alias("row"), toxicity("text", chain).alias("chances")
    )
    return scored_df.filter(~is_flagged(F.col("chances"), chain)).select("row.*")


def best_threshold(probs: np.ndarray, targets: np.ndarray) -> float:
    """Return the threshold that maximizes F1 with precision above 50%, or 0.5 if none qualifies.

    The threshold is the geometric mean of the two probabilities it separates. NaN targets are
    ignored.
    """
    is_labelled = ~np.isnan(targets)
    negated_probs, ranks = np.unique(-probs[is_labelled], return_inverse=True)
    n_flagged = np.cumsum(np.bincount(ranks))[:-1]
    n_true_pos = np.cumsum(np.bincount(ranks, targets[is_labelled]))[:-1]
    f1 = np.where(
        2 * n_true_pos > n_flagged, 2 * n_true_pos / (n_flagged + np.nansum(targets)), 0
    )
    if not f1.any():
        return 0.5
    return float(
        np.sqrt(
            negated_probs[f1.argmax()] * min(negated_probs[f1.argmax() + 1], -1e-12)
        )
    )


def _build_presence_matrix(
    texts: pa.Array, features: pd.Index | None = None
) -> tuple[SparseMatrix, pd.Index]:
    """Build a binary document-term matrix of hashed words and stems (default: all in ``texts``)."""
    words = tokenize_words(texts)
    chars, offsets = buffers(words.distinct, np.uint32)
    starts, ends = offsets[:-1], offsets[1:]
    stem_hashes = ~span_hashes(chars, starts, np.minimum(ends, starts + _STEM_LETTERS))
    hashes = np.stack([span_hashes(chars, starts, ends), stem_hashes]).view(np.int64)
    if features is None:
        features = pd.Index(pd.unique(hashes.ravel()))

    flat_idx, n_columns = [], max(len(features), 1)
    for term_hashes in hashes:
        column = features.get_indexer(term_hashes).take(words.index)
        match_idx = np.flatnonzero(column >= 0)
        n_matches = np.diff(np.searchsorted(match_idx, words.offsets))
        flat_idx.append(
            np.repeat(np.arange(len(texts)), n_matches) * n_columns + column[match_idx]
        )
    flat_idx = np.sort(np.concatenate(flat_idx))
    row, column = np.divmod(flat_idx[np.diff(flat_idx, prepend=-1) > 0], n_columns)
    return (
        SparseMatrix((len(texts), len(features)), row, column, np.ones(len(row))),
        features,
    )


def _distinct_examples(
    labelled_df: DataFrame, categories: Sequence[str], limit: int
) -> DataFrame:
    """Return a deduplicated sample of ``key``, ``text`` and ``labels``, with null labels as NaN."""
    keyed_df = labelled_df.select(
        F.xxhash64(whole_text("text")).alias("key"),
        whole_text("text").alias("text"),
        F.array(*[F.col(f"`{name}`").cast("double") for name in categories]).alias(
            "labels"
        ),
    )
    keyed_df = materialize_as_table(keyed_df)
    max_labels = [F.max(F.col("labels")[k]) for k in range(len(categories))]
    labels = F.array(*[F.coalesce(label, F.lit(np.nan)) for label in max_labels]).alias(
        "labels"
    )
    sample_df = bounded_sample(keyed_df.groupBy("key").agg(labels), limit)
    examples_df = join_lookup(keyed_df.drop("labels"), sample_df, ["key"]).filter(
        "labels IS NOT NULL"
    )
    return materialize_as_table(examples_df.dropDuplicates(["key"]))


def _select_informative_features(
    examples_df: DataFrame, n_categories: int, limit: int
) -> pd.Index:
    """Select up to ``limit`` features with the highest enrichment z-score in any category."""
    counts_df = map_batches(
        examples_df,
        partial(_count_presence, n_categories),
        "feature long, n long, n_positive array<double>",
    )
    category_ids = range(n_categories)
    base_rates = examples_df.agg(
        *[F.avg(F.nanvl(F.col("labels")[k], F.lit(0.0))) for k in category_ids]
    ).first()
    z_scores = [
        _enrichment_z_score(F.sum(F.col("n_positive")[k]), F.sum("n"), rate)
        for k, rate in zip(category_ids, base_rates)
        if rate
    ]
    top_features_df = (
        counts_df.groupBy("feature")
        .agg(F.array_max(F.array(F.lit(0.0), *z_scores)).alias("excess"))
        .filter("excess > 0")
        .orderBy(F.desc("excess"), "feature")
        .limit(limit)
    )
    return pd.Index(
        np.array([row.feature for row in top_features_df.collect()], np.int64)
    )


def _enrichment_z_score(n_positive: Column, n: Column, rate: float) -> Column:
    """Return the z-score of a feature's positive count against the category's base ``rate``.

    The result is null if the odds ratio is below ``_MIN_ODDS_RATIO``. A common word that merely
    correlates with a category's language can be statistically significant, but would make the
    matrix denser without adding predictive value.
    """
    meets_odds_ratio = (
        n_positive * (1 - rate) >= _MIN_ODDS_RATIO * (n - n_positive) * rate
    )
    return F.when(meets_odds_ratio, (n_positive - n * rate) / F.sqrt(n * rate + 1))


def _count_presence(
    n_categories: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    labels = np.nan_to_num(
        batch["labels"].flatten().to_numpy().reshape(-1, n_categories)
    )
    weights = np.column_stack([np.ones(len(labels)), labels])
    hashes, counts = [], []
    for block in split_into_blocks(batch["text"]):
        matrix, features = _build_presence_matrix(batch["text"][block])
        hashes.append(features.to_numpy())
        counts.append(
            [np.bincount(matrix.column, w[matrix.row]) for w in weights[block].T]
        )
    codes, unique_hashes = pd.factorize(np.concatenate(hashes))
    n, *n_positive = (
        np.bincount(codes, np.concatenate(partials)) for partials in zip(*counts)
    )
    positive_counts = matrix_to_list_array(
        np.column_stack(n_positive).astype(np.float64)
    )
    yield pa.record_batch(
        {
            "feature": unique_hashes,
            "n": n.astype(np.int64),
            "n_positive": positive_counts,
        }
    )


def _collect_training_matrix(
    examples_df: DataFrame, features: pd.Index, n_categories: int, n_folds: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the feature matrix, labels and folds to the driver. Text stays on the executors."""

    def extract_feature_indices(texts: pa.Array) -> pa.Array:
        matrix = _build_presence_matrix(texts, features)[0]
        offsets = np.searchsorted(matrix.row, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), matrix.column.astype(np.int32)
        )

    feature_indices = map_texts("text", extract_feature_indices, "array<int>").alias(
        "columns"
    )
    table = (
        examples_df.select("key", "labels", feature_indices).toArrow().sort_by("key")
    )
    index_lists = table["columns"].combine_chunks()
    row = pc.list_parent_indices(index_lists).to_numpy()
    column = index_lists.flatten().to_numpy()
    matrix = SparseMatrix((len(table), len(features)), row, column, np.ones(len(row)))
    labels = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, n_categories)
    return matrix, labels, table["key"].to_numpy() % n_folds


def _fit_link(
    matrix: SparseMatrix, n_features: int, targets: np.ndarray
) -> LinearModel:
    """Fit one chain model on earlier models' probabilities and the features that pass a G-test.

    Feature selection uses only the rows with a non-NaN target.
    """
    n_positive, n_negative = (
        np.bincount(matrix.column, targets[matrix.row] == label, matrix.shape[1])
        for label in (1, 0)
    )
    base_rate = (np.sum(targets == 1) + 0.5) / (np.sum(~np.isnan(targets)) + 1)
    expected = np.maximum(n_positive + n_negative, 1) * np.array(
        [[base_rate], [1 - base_rate]]
    )
    observed = np.stack([n_positive, n_negative])
    g_statistic = 2 * np.sum(
        observed * np.log(np.maximum(observed, 1) / expected), axis=0
    )
    is_selected = (g_statistic >= _MIN_EVIDENCE) & (n_positive > expected[0])
    is_selected[n_features:] = True
    return fit_logistic(matrix.only(is_selected[matrix.column]), targets, _L1_PENALTY)
