"""Language identification using word frequencies with character n-gram backoff.

A word seen in any training language is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, using the longest size with a
match. A text is assigned the language with the highest mean score over all its words (Jauhiainen,
Lindén and Jauhiainen, 2016).

The full model is stored in a Spark table. Only its head (the most frequent features) is broadcast
to tasks. Other words are joined to the table, so the head's size affects cost but not results.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.blocks import (
    to_binary_array,
    split_into_blocks,
    buffers,
    to_code_points,
    map_batches,
    map_texts,
    lengths_to_offsets,
    matrix_to_list_array,
    expand_segment_indices,
    to_struct_array,
    whole_text,
)
from shelfcast.llm.hashing import span_hashes, window_hashes
from shelfcast.llm.words import tokenize_words
from shelfcast.scaling.joins import shuffle_join_lookup, join_lookup
from shelfcast.scaling.scratch import materialize_as_table

UNDETERMINED = "und"

_WHOLE_WORD = 0
_UNSEEN_LOG_FREQUENCY = -7.0
_STEPS_PER_DOUBLING = 8
_GAIN_UNIT = 2.0**-32
_WORD_STATS_TYPE = (
    "struct<n_words:long,gains:array<double>,rare:array<struct<word:string,n:long>>>"
)


@dataclass(frozen=True)
class FeatureGains:
    """Per-language log-likelihood gains of hashed words and n-grams over an unseen feature.

    Gains are stored in CSR layout: feature ``i`` maps to entries ``offsets[i]:offsets[i + 1]`` of
    ``language`` and ``log_gain``. ``languages`` is sorted by descending training word count.
    """

    languages: tuple[str, ...]
    max_ngram: int
    features: pd.Index
    offsets: np.ndarray
    language: np.ndarray
    log_gain: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted ``lang`` and its ``score`` for each text."""
        words = tokenize_words(texts)
        n_words = np.diff(words.offsets)
        best_lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        nonempty_rows = np.flatnonzero(n_words)
        if len(nonempty_rows) and self.languages:
            totals = [
                np.add.reduceat(gains.take(words.index), words.offsets[nonempty_rows])
                for gains in self._word_gains(words.distinct)
            ]
            likelihood = 10 ** (np.array(totals) / n_words[nonempty_rows])
            best_lang_idx[nonempty_rows] = likelihood.argmax(axis=0)
            score[nonempty_rows] = likelihood.max(axis=0) / likelihood.sum(axis=0)
        return to_struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(best_lang_idx),
            score=score,
        )

    def tally(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words``, total head-word ``gains`` and ``rare`` word counts."""
        words = tokenize_words(texts)
        n_words = np.diff(words.offsets)
        in_head = (
            self.features.get_indexer(_extract_features(words.distinct, _WHOLE_WORD)[1])
            >= 0
        )
        gains = np.zeros((len(self.languages), len(in_head)))
        gains[:, in_head] = self._word_gains(words.distinct.filter(in_head))
        row_idx = np.repeat(np.arange(len(texts)), n_words)
        totals = [
            np.bincount(row_idx, lang_gains.take(words.index), len(texts))
            for lang_gains in gains
        ]

        row_word_keys = (row_idx * len(in_head) + words.index)[~in_head[words.index]]
        row_word_keys, counts = np.unique(row_word_keys, return_counts=True)
        row_idx, word_idx = np.divmod(row_word_keys, max(len(in_head), 1))
        decoded_words = [
            word.decode("utf-32-le")
            for word in words.distinct.take(word_idx).to_pylist()
        ]
        rare_words = pa.ListArray.from_arrays(
            row_idx.searchsorted(np.arange(len(texts) + 1)).astype(np.int32),
            to_struct_array(word=pa.array(decoded_words, pa.string()), n=counts),
        )
        return to_struct_array(
            n_words=n_words,
            gains=matrix_to_list_array(np.array(totals, float).T),
            rare=rare_words,
        )

    def tally_ngrams(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield n-gram statistics per ``word`` and ``size``.

        ``gains`` sums the ``n`` n-grams found in the head, and ``rare`` lists the other hashes.
        Backoff stops at the first size with a match in the head, as shorter sizes cannot be used.
        """
        words = batch["word"]
        for size in range(self.max_ngram, 0, -1):
            word_idx, hashes = _extract_features(
                to_binary_array(*to_code_points(words)), size
            )
            feature_idx = self.features.get_indexer(hashes)
            gains, n_in_head = self._sums(word_idx, feature_idx, len(words))
            rare_offsets = word_idx[feature_idx < 0].searchsorted(
                np.arange(len(words) + 1)
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "size": np.full(len(words), size, np.int32),
                    "n": n_in_head,
                    "gains": matrix_to_list_array(gains.T),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets.astype(np.int32), hashes[feature_idx < 0]
                    ),
                }
            )
            words = words.filter(n_in_head == 0)

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(self.languages), len(words)))
        unknown = np.arange(len(words))
        for size in (_WHOLE_WORD, *range(self.max_ngram, 0, -1)):
            word_idx, hashes = _extract_features(words.take(unknown), size)
            sums, n_known = self._sums(
                word_idx, self.features.get_indexer(hashes), len(unknown)
            )
            gains[:, unknown] = sums / np.maximum(n_known, 1)
            unknown = unknown[n_known == 0]
        return gains

    def _sums(
        self, word_idx: np.ndarray, feature_idx: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return summed gains per language and word, and each word's count of known features."""
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        match_idx, positions = expand_segment_indices(
            self.offsets[feature_idx + 1] - self.offsets[feature_idx]
        )
        entry_idx = self.offsets[feature_idx[match_idx]] + positions
        sums = np.zeros((len(self.languages), n_words))
        flat_idx = self.language[entry_idx] * n_words + word_idx[match_idx]
        np.add.at(sums.reshape(-1), flat_idx, self.log_gain[entry_idx])
        return sums, np.bincount(word_idx, minlength=n_words)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the full feature ``table`` and its in-memory ``head``.

    ``table`` maps each ``feature`` to its ``gains`` by language index. The head stores the gains of
    its features for all languages. ``is_small`` is true if the head contains the entire table.
    """

    table: DataFrame
    head: FeatureGains
    is_small: bool

    @property
    def languages(self) -> tuple[str, ...]:
        """The model's languages, sorted by descending training word count."""
        return self.head.languages

    @property
    def log_gain(self) -> np.ndarray:
        """The gains that every task holds in memory."""
        return self.head.log_gain


def train_language_model(
    labelled_docs: DataFrame, max_ngram: int = 5, max_features: int = 30_000
) -> LanguageModel:
    """Train a model from the word and n-gram counts of ``labelled_docs`` (``text``, ``lang``).

    Rows with a null ``lang`` are ignored, duplicate rows are counted each time, and no counts are
    pruned. The head holds up to ``max_features`` of each language's most frequent words, and as
    many n-grams of each size, so it does not grow with the corpus. If there are no labelled words,
    the model has no languages.
    """
    texts = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), whole_text("text").alias("text")
    )
    partial_counts = map_batches(
        texts,
        partial(_count_features, max_ngram),
        "lang string, size int, feature long, n long",
    )
    counts = partial_counts.groupBy("lang", "size", "feature").agg(
        F.sum("n").alias("n")
    )
    counts = materialize_as_table(counts)
    cutoffs = materialize_as_table(_compute_head_cutoffs(counts, max_features))
    word_totals = cutoffs.filter(F.col("size") == _WHOLE_WORD).collect()
    languages = tuple(
        row.lang for row in sorted(word_totals, key=lambda row: (-row.total, row.lang))
    )

    lang_idx = (F.array_position(_language_array(languages), F.col("lang")) - 1).cast(
        "int"
    )
    log_gain = F.greatest(
        F.log10(F.col("n") / F.col("total")) - _UNSEEN_LOG_FREQUENCY, F.lit(0.0)
    )
    in_head = F.coalesce(_log_count_bucket() >= F.col("lowest_step"), F.lit(False))
    table = materialize_as_table(
        counts.join(F.broadcast(cutoffs), ["lang", "size"])
        .repartition("feature")
        .groupBy("size", "feature")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(lang_idx, log_gain))).alias(
                "gains"
            ),
            F.bool_or(in_head).alias("in_head"),
        )
    )

    head_entries = (
        table.filter("in_head").select("feature", F.explode("gains")).toArrow()
    )
    head_entries = head_entries.sort_by(
        [("feature", "ascending"), ("key", "ascending")]
    )
    features, n_entries = np.unique(
        head_entries["feature"].to_numpy(), return_counts=True
    )
    head = FeatureGains(
        languages=languages,
        max_ngram=max_ngram,
        features=pd.Index(features),
        offsets=lengths_to_offsets(n_entries),
        language=head_entries["key"].to_numpy().astype(np.int64),
        log_gain=head_entries["value"].to_numpy(),
    )
    return LanguageModel(
        table.drop("in_head"), head, table.filter("NOT in_head").isEmpty()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, key: Column | str
) -> DataFrame:
    """Return each row's ``key``, the ``lang`` of its full ``text``, and a ``score`` from 0 to 1.

    The score is the per-word likelihood normalized across languages: near 1 for an unambiguous text
    and near 0.5 for an even mix of two languages. Ties go to the language with more training words.
    The result is ``und`` with score 0 if the text is null or has no letters, or the model is empty.
    Keys may be null or duplicated. Texts are never shuffled, only their distinct non-head words.
    """
    key = (F.col(key) if isinstance(key, str) else key).alias("key")
    if model.is_small:
        prediction = identify_language("text", model).alias("found")
        return docs.select(key, prediction).select("key", "found.*")

    broadcast_head = docs.sparkSession.sparkContext.broadcast(model.head)
    stats_col = map_texts(
        "text", lambda texts: broadcast_head.value.tally(texts), _WORD_STATS_TYPE
    )
    doc_stats = docs.select(key, stats_col.alias("tally")).select("key", "tally.*")
    doc_stats = materialize_as_table(
        doc_stats.withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = doc_stats.select("row", F.inline("rare"))
    word_counts = materialize_as_table(rare_words.groupBy("word").count())
    scored_words = shuffle_join_lookup(
        rare_words,
        _rare_word_gains(word_counts, model, broadcast_head),
        ["word"],
        word_counts,
    )
    gain_sums = [
        _summed_gain(lang_idx, F.col("n")) for lang_idx in range(len(model.languages))
    ]
    rare_gains = scored_words.groupBy("row").agg(F.array(*gain_sums).alias("further"))

    def compute_likelihood(gain: Column, lang_idx: Column) -> Column:
        total = gain + F.coalesce(F.get("further", lang_idx), F.lit(0.0))
        return F.pow(10.0, F.try_divide(total, F.col("n_words")))

    joined = doc_stats.join(rare_gains.hint("merge"), "row", "left")
    scored_docs = joined.withColumn("odds", F.transform("gains", compute_likelihood))
    max_likelihood = F.array_max("odds")
    has_words = F.col("n_words") > 0
    lang = F.element_at(
        _language_array(model.languages),
        F.array_position("odds", max_likelihood).cast("int"),
    )
    score = max_likelihood / F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    return scored_docs.select(
        "key",
        F.when(has_words, lang).otherwise(UNDETERMINED).alias("lang"),
        F.when(has_words, score).otherwise(0.0).alias("score"),
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of ``lang`` and ``score`` as in ``identify_languages``. Small models only."""
    if not model.is_small:
        raise ValueError(
            "A model larger than its head needs a join; use identify_languages"
        )
    broadcast_head = SparkSession.active().sparkContext.broadcast(model.head)
    return map_texts(
        text,
        lambda texts: broadcast_head.value.predict(texts),
        "struct<lang:string,score:double>",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose ``text`` is in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. All columns are preserved, and duplicate
    rows are kept or dropped together.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    is_accepted = F.col("lang").isin(allowed_languages) & (F.col("score") >= min_score)
    digest = F.unhex(F.sha2(whole_text("text"), 256))
    rejected = identify_languages(docs, model, digest).filter(~is_accepted)
    rejected = rejected.select("key", F.lit(True).alias("is_unclear")).distinct()
    keyed_docs = docs.select(F.struct("*").alias("row"), digest.alias("key"))
    return (
        join_lookup(keyed_docs, rejected, ["key"])
        .filter("is_unclear IS NULL")
        .select("row.*")
    )


def _rare_word_gains(
    words: DataFrame, model: LanguageModel, broadcast_head: Broadcast
) -> DataFrame:
    """Look up ``gains`` for each distinct ``word``, backing off to n-grams for unseen words."""
    is_word = F.col("size") == _WHOLE_WORD
    hashed_words = map_batches(
        words.select("word"), _hash_words, "word string, feature long"
    )
    word_gains = hashed_words.join(
        model.table.filter(is_word).hint("merge"), "feature", "left"
    )
    word_gains = materialize_as_table(word_gains.select("word", "gains"))

    ngram_stats = map_batches(
        word_gains.filter("gains IS NULL").select("word"),
        lambda batch: broadcast_head.value.tally_ngrams(batch),
        "word string, size int, n long, gains array<double>, rare array<long>",
    )
    lang_indices = list(range(len(model.languages)))
    to_language_map = partial(F.map_from_arrays, F.lit(lang_indices))
    head_ngrams = ngram_stats.filter("n > 0").select(
        "word", "size", "n", to_language_map("gains").alias("gains")
    )
    rare_ngrams = ngram_stats.select(
        "word", "size", F.lit(1).alias("n"), F.explode("rare").alias("feature")
    )
    rare_ngrams = shuffle_join_lookup(
        rare_ngrams, model.table.filter(~is_word).drop("size"), ["feature"]
    )
    mean_gains = F.array(
        *(_summed_gain(lang_idx) / F.sum("n") for lang_idx in lang_indices)
    )
    backoff_gains = (
        head_ngrams.unionByName(rare_ngrams.filter("gains IS NOT NULL").drop("feature"))
        .groupBy("word", "size")
        .agg(mean_gains.alias("means"))
        .groupBy("word")
        .agg(to_language_map(F.max_by("means", "size")).alias("gains"))
    )
    return word_gains.filter("gains IS NOT NULL").unionByName(backoff_gains)


def _summed_gain(lang_idx: int, weight: Column | int = 1) -> Column:
    """Sum one language's ``gains`` in fixed-point units so row order does not affect the result."""
    gain = F.coalesce(F.try_element_at("gains", F.lit(lang_idx)), F.lit(0.0))
    return F.sum(F.rint(gain / _GAIN_UNIT) * weight) * _GAIN_UNIT


def _language_array(languages: tuple[str, ...]) -> Column:
    return F.lit(list(languages)).cast("array<string>")


def _hash_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    _, hashes = _extract_features(
        to_binary_array(*to_code_points(batch["word"])), _WHOLE_WORD
    )
    yield pa.record_batch({"word": batch["word"], "feature": hashes})


def _extract_features(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each word, letter, or n-gram of a space-padded word."""
    code_points, offsets = buffers(words, np.uint32)
    if size == _WHOLE_WORD:
        return np.arange(len(words)), span_hashes(
            code_points, offsets[:-1], offsets[1:]
        ).view(np.int64)
    if size == 1:
        return expand_segment_indices(np.diff(offsets))[0], window_hashes(
            code_points, size
        ).view(np.int64)
    padded = np.insert(code_points, offsets, ord(" "))
    word_idx, positions = expand_segment_indices(
        np.maximum(np.diff(offsets) + 3 - size, 0)
    )
    return word_idx, window_hashes(padded, size)[
        offsets[word_idx] + word_idx + positions
    ].view(np.int64)


def _count_features(max_ngram: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count a batch's features, extracting n-grams from distinct words instead of the full text."""
    for lang in batch["lang"].unique():
        words, word_counts = _count_words(
            batch["text"].filter(pc.equal(batch["lang"], lang))
        )
        for size in range(max_ngram + 1):
            word_idx, hashes = _extract_features(words, size)
            feature_idx, distinct_hashes = pd.factorize(hashes)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(distinct_hashes)),
                    "size": np.full(len(distinct_hashes), size, np.int32),
                    "feature": distinct_hashes,
                    "n": np.bincount(feature_idx, word_counts[word_idx]).astype(
                        np.int64
                    ),
                }
            )


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    distinct_words, counts = [], []
    for rows in split_into_blocks(texts):
        words = tokenize_words(texts[rows])
        distinct_words.append(words.distinct)
        counts.append(np.bincount(words.index))
    merged = pa.concat_arrays(distinct_words).dictionary_encode()
    return merged.dictionary, np.bincount(
        merged.indices.to_numpy(), np.concatenate(counts)
    )


def _log_count_bucket() -> Column:
    return F.floor(F.log2("n") * _STEPS_PER_DOUBLING)


def _compute_head_cutoffs(counts: DataFrame, max_features: int) -> DataFrame:
    """Return the ``total`` count and head cutoff (``lowest_step``, if any) per language and size.

    The cutoff is computed from a histogram of log counts, so no task has to sort a whole language.
    """
    group_cols = ["lang", "size"]
    return (
        counts.groupBy(*group_cols, _log_count_bucket().alias("step"))
        .agg(F.count("*").alias("n_features"), F.sum("n").alias("n"))
        .withColumn(
            "n_from_top",
            F.sum("n_features").over(
                Window.partitionBy(*group_cols).orderBy(F.desc("step"))
            ),
        )
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(F.col("n_from_top") <= max_features, F.col("step"))).alias(
                "lowest_step"
            ),
            F.sum("n").alias("total"),
        )
    )
