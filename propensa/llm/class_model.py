"""Document scoring with a class-based bigram language model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Each text is split on ASCII
whitespace, lowercased (A-Z only) and terminated by an end token, which is also its initial context.

The count and class of every training word are stored in a distributed table. An out-of-vocabulary
(OOV) word is assigned the class that has the most words with the same suffix hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm import arrays, frames
from propensa.llm.expressions import let, text_or_empty
from propensa.llm.frames import (
    BLOCK_BYTES,
    apply_block_udf,
    unique_column_name,
    merge_join,
    stored,
)
from propensa.llm.word_classes import exchange_clustering
from propensa.operators.ordering import with_rank
from propensa.session import materialize
from propensa.sources.files import scratch_folder

# Limits on the number and size of the words whose ids and counts are broadcast. The remaining
# words are joined, and are too rare to cause skew.
MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 64

# Absolute discount: subtracted from each word's count and reserved for the OOV words of its class.
DISCOUNT = 0.75

# Words are never empty, so the empty string can represent the end token.
END = b""

_ENDING_BYTES = 3
_SPLIT_BLOCKS_SCHEMA = """ids binary, pairs binary,
    rare_words array<binary>, neighbour_ids binary, rare_pairs binary"""
_PARTIAL_SCORES_SCHEMA = """n_tokens long, n_known long, unigram double, score double,
    rare array<struct<word: binary, ending_class: int, before: int, after: int>>"""


@dataclass(frozen=True)
class Lexicon:
    """The end token and the common words, with their counts and classes."""

    words: pa.LargeBinaryArray
    counts: np.ndarray
    classes: np.ndarray

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index, or -1 if absent. ``words`` must be distinct."""
        return _lookup_word_indices(self.words, words)


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``word_counts`` has the columns ``word``, ``n`` and ``word_class``."""

    word_counts: DataFrame
    lexicon: Broadcast[Lexicon]
    ending_classes: np.ndarray
    class_bigrams: np.ndarray
    class_vocabularies: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.class_bigrams.sum())

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each lowercase word, using the suffix class for OOV words."""
        encoded = [word.encode() for word in words]
        rows = self.word_counts.filter(F.col("word").isin(encoded)).collect()
        class_by_word = {bytes(row.word): row.word_class for row in rows}
        suffix_buckets = _hash_suffixes(
            pa.array(encoded, pa.binary()), len(self.ending_classes)
        )
        return list(
            map(
                class_by_word.get, encoded, self.ending_classes[suffix_buckets].tolist()
            )
        )

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), smoothed towards the overall class frequencies."""
        class_counts = self.class_bigrams.sum(axis=1)
        n_classes = len(self.class_bigrams)
        prior = (class_counts + 1) / (class_counts.sum() + n_classes)
        return (self.class_bigrams + n_classes * prior) / (
            class_counts[:, None] + n_classes
        )


def train_class_model(
    documents: DataFrame,
    n_classes: int = 64,
    n_broadcast_words: int = 1 << 23,
    n_suffix_buckets: int = 1024,
    rounds: int | None = None,
    text_col: str = "text",
) -> ClassModel:
    """Count all unigrams and bigrams, then cluster the words until the classes converge.

    During clustering, the classes of the ``n_broadcast_words`` most frequent words are broadcast
    and the rest are joined; this does not affect the result. OOV words are hashed by suffix into
    ``n_suffix_buckets`` buckets. ``rounds``, if given, limits the number of clustering rounds.

    Rows are not deduplicated. A null or empty text counts as one end token. Empty input produces
    a model in which all classes are equally likely and every token is OOV.
    """
    if n_classes < 2 or n_suffix_buckets < 1:
        raise ValueError("A model needs at least two classes and one unit for endings")
    texts = documents.select(text_or_empty(text_col))
    with scratch_folder(documents.sparkSession, "class-model") as scratch_dir:
        words, blocks = _assign_word_ids(texts, scratch_dir)
        n_words, n_tokens = words.agg(
            F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
        ).first()
        classes, class_bigrams = exchange_clustering(
            blocks, n_words, n_tokens, n_classes, n_broadcast_words, scratch_dir, rounds
        )
        word_counts = stored(classes.attach(words).drop("id"), "word-classes")
    lexicon = documents.sparkSession.sparkContext.broadcast(_build_lexicon(word_counts))

    suffix_bucket = apply_block_udf(
        lambda block: [_hash_suffixes(block, n_suffix_buckets)],
        F.col("word"),
        "id long",
    )
    suffixes = word_counts.select(suffix_bucket["id"].alias("ending"), "word_class")
    suffix_counts = suffixes.groupBy("ending", "word_class").count().toArrow()
    count_matrix = np.zeros((n_suffix_buckets, n_classes), np.int64)
    count_matrix[suffix_counts[0].to_numpy(), suffix_counts[1].to_numpy()] = (
        suffix_counts[2].to_numpy()
    )
    vocab_sizes = count_matrix.sum(axis=0)
    # Break ties by class vocabulary size, and exclude the end token's class.
    class_scores = count_matrix + vocab_sizes / (n_words + 1)
    suffix_classes = class_scores[:, 1:].argmax(axis=1) + 1
    return ClassModel(word_counts, lexicon, suffix_classes, class_bigrams, vocab_sizes)


def score_documents(
    documents: DataFrame, model: ClassModel, text_col: str = "text"
) -> DataFrame:
    """Score each document, replacing its text column with the columns below.

    ``n_tokens`` counts the words and the end token, and ``n_known`` those seen in training.
    ``score`` is the log10 probability of the text, from which ``perplexity`` is derived. A word
    seen c times has probability (c - d) / (N + 1) in a class of N tokens and V words, where d is
    ``DISCOUNT``; an OOV word gets the remaining mass, (d * V + 1) / (N + 1). As a baseline,
    ``unigram_score`` is the log10 probability under a unigram model with add-0.5 smoothing.

    A null or empty text counts as one end token. Each row is scored independently and in full,
    regardless of its id. Empty input returns no rows.
    """
    oov_counts = DISCOUNT * model.class_vocabularies + 1
    # The emission denominator depends only on the class, so fold it into the transition score.
    transition_scores = np.log10(
        model.transitions() / (model.class_bigrams.sum(axis=1) + 1)
    )
    score_block = partial(
        _score_common_words,
        model.lexicon,
        model.ending_classes,
        transition_scores,
        oov_counts,
    )
    row_id_col, common_col, rare_col = (
        unique_column_name(documents, name) for name in ("row", "common", "rare")
    )
    partial_scores = apply_block_udf(
        score_block, text_or_empty(text_col), _PARTIAL_SCORES_SCHEMA
    )
    partially_scored = documents.withColumn(common_col, partial_scores).drop(text_col)
    keyed_df = materialize(
        partially_scored.withColumn(row_id_col, F.monotonically_increasing_id())
    )

    exploded = keyed_df.select(
        F.col(row_id_col).alias("row"), F.posexplode(F.col(common_col)["rare"])
    )
    rare_tokens = exploded.select("row", "pos", "col.*")
    tokens_with_counts = frames.merge_join_texts(
        rare_tokens, model.word_counts, "word", "left"
    )
    rare_sums = _score_rare_words(
        tokens_with_counts, transition_scores, oov_counts
    ).toDF(row_id_col, rare_col)

    def sum_common_and_rare(name: str):
        return F.col(common_col)[name] + F.coalesce(F.col(rare_col)[name], F.lit(0))

    n_tokens = F.col(common_col)["n_tokens"]
    unigram_total = model.n_tokens + 0.5 * (int(model.class_vocabularies.sum()) + 1)
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": sum_common_and_rare("n_known"),
        "unigram_score": sum_common_and_rare("unigram")
        - n_tokens * math.log10(unigram_total),
        "score": sum_common_and_rare("score"),
        "perplexity": F.pow(10.0, -sum_common_and_rare("score") / n_tokens),
    }
    pruned_df = keyed_df.withColumn(common_col, F.col(common_col).dropFields("rare"))
    return (
        merge_join(pruned_df, rare_sums, row_id_col, "left")
        .withColumns(output_columns)
        .drop(row_id_col, common_col, rare_col)
    )


def _assign_word_ids(texts: DataFrame, scratch_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (``word``, ``n``, ``id``) and bigram blocks (``ids``, ``pairs``)."""
    block_counts = texts.mapInArrow(
        _count_block_ngrams, "words array<binary>, n array<long>, pairs binary"
    )
    with scratch_folder(texts.sparkSession, "counts") as counts_dir:
        blocks = stored(block_counts, "block-counts", counts_dir)
        partial_counts = blocks.select(F.inline(F.arrays_zip("words", "n"))).toDF(
            "word", "n"
        )
        totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        sort_keys = [F.col("word") != END, F.desc("n"), F.col("word")]
        ranked = with_rank(stored(totals, "word-counts", counts_dir), sort_keys, "id")
        words = stored(
            ranked.withColumn("id", F.col("id") - 1), "word-ids", scratch_dir
        )
        return words, _encode_bigrams(blocks.drop("n"), words.drop("n"), scratch_dir)


def _encode_bigrams(blocks: DataFrame, words: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the bigram blocks with their ``words`` replaced by global ``ids``.

    Most bigrams consist of two common words and are encoded map-side. Only the rest are shuffled,
    to join them with the ids of their rare words.
    """
    is_common = (F.col("id") < MAX_COMMON_WORDS) & (
        F.length("word") <= MAX_COMMON_WORD_BYTES
    )
    common = blocks.sparkSession.sparkContext.broadcast(
        words.filter(is_common).toArrow()
    )
    split_blocks = blocks.mapInArrow(
        partial(_split_rare_bigrams, common), _SPLIT_BLOCKS_SCHEMA
    )
    split_blocks = stored(
        split_blocks.withColumn("block", F.monotonically_increasing_id()),
        "pairs",
        scratch_dir,
    )
    common.destroy()

    rare_words = split_blocks.select(
        "block", F.posexplode("rare_words").alias("place", "word")
    )
    rare_word_ids = frames.merge_join_texts(
        rare_words, words.filter(~is_common), "word"
    )
    unresolved_blocks = split_blocks.select("block", "neighbour_ids", "rare_pairs")
    rare_blocks = merge_join(
        unresolved_blocks,
        stored(_collect_ids_by_block(rare_word_ids), "block-ids", scratch_dir),
        "block",
    ).select(
        F.concat("neighbour_ids", "ids").alias("ids"),
        F.col("rare_pairs").alias("pairs"),
    )
    # Clustering reads the bigrams twice, so store them to avoid recomputing the join.
    return split_blocks.select("ids", "pairs").union(
        stored(rare_blocks, "rare-pairs", scratch_dir)
    )


def _split_rare_bigrams(
    common: Broadcast[pa.Table], batches: frames.Batches
) -> frames.Batches:
    """Split out each block's bigrams that contain a rare word, and look up all common word ids."""
    common_words = arrays.as_bytes(common.value["word"].combine_chunks())
    common_ids = common.value["id"].to_numpy()
    for batch in batches:
        for words, bigrams in zip(batch["words"], batch["pairs"]):
            indices = _lookup_word_indices(common_words, arrays.as_bytes(words.values))
            degrees, second, counts = arrays.unpack_arrays(bigrams.as_py())
            first, is_rare = np.repeat(np.arange(len(degrees)), degrees), indices < 0
            has_rare = is_rare[first] | is_rare[second]
            (used_indices, common_bigrams), (neighbour_indices, rare_bigrams) = (
                _reindex_bigrams(first[mask], second[mask], counts[mask], is_rare)
                for mask in (~has_rare, has_rare)
            )
            rare_words = words.values.filter(is_rare)
            row = {
                "ids": [arrays.pack_arrays(common_ids[indices[used_indices]])],
                "pairs": [common_bigrams],
            }
            row["rare_words"] = arrays.lists_from_offsets(
                rare_words, np.array([0, len(rare_words)])
            )
            row["neighbour_ids"] = [
                arrays.pack_arrays(common_ids[indices[neighbour_indices]])
            ]
            row["rare_pairs"] = [rare_bigrams]
            yield pa.record_batch(row)


def _reindex_bigrams(
    first: np.ndarray, second: np.ndarray, n: np.ndarray, is_rare: np.ndarray
) -> tuple[np.ndarray, bytes]:
    """Return the common word indices used and the packed bigrams, reindexed common words first."""
    is_used = np.zeros(len(is_rare), bool)
    is_used[first] = is_used[second] = True
    common_indices = np.flatnonzero(is_used & ~is_rare)
    used_indices = np.append(common_indices, np.flatnonzero(is_used & is_rare))
    new_indices = np.zeros(len(is_rare), np.int32)
    new_indices[used_indices] = np.arange(len(used_indices))
    order = np.argsort(new_indices[first], kind="stable")
    degrees = np.bincount(new_indices[first], minlength=len(used_indices))
    return common_indices, arrays.pack_arrays(
        degrees, new_indices[second[order]], n[order]
    )


def _collect_ids_by_block(word_ids: DataFrame) -> DataFrame:
    """Group rows by ``block`` and pack their ``id`` values into ``ids``, ordered by ``place``."""
    fields = {"block": np.int64, "place": np.int32, "id": np.int64}

    def serialize_batches(batches: frames.Batches) -> frames.Batches:
        for bucket_batch in frames.to_bucket_batches(batches):
            block_ids = arrays.lists_from_offsets(
                bucket_batch["bucket"], np.arange(len(bucket_batch) + 1)
            )
            yield frames.sealed(bucket_batch.add_column(1, "block", block_ids))

    def pack_word_ids(buckets: Iterator[frames.Batches]) -> frames.Batches:
        for batches in buckets:
            block_ids, positions, ids = frames.deserialize_bucket(batches, fields)
            ordered_ids = np.empty_like(ids)
            ordered_ids[positions] = ids
            yield pa.record_batch(
                {"block": block_ids[:1], "ids": [arrays.pack_arrays(ordered_ids)]}
            )

    bucketed = word_ids.select("place", "id", F.col("block").alias("bucket"))
    serialized = bucketed.mapInArrow(
        serialize_batches, frames.serialized_batch_schema(fields)
    )
    return frames.map_buckets(serialized, pack_word_ids, "block long, ids binary")


def _build_lexicon(word_counts: DataFrame) -> Lexicon:
    """Collect the end token and short words above a count cutoff set by ``MAX_COMMON_WORDS``."""
    short_words = word_counts.filter(F.length("word").between(1, MAX_COMMON_WORD_BYTES))
    # A corpus of N tokens has fewer than sqrt(2 N) distinct word counts.
    histogram = (
        short_words.groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .limit(MAX_COMMON_WORDS)
        .toArrow()
    )
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > MAX_COMMON_WORDS
    ]
    common = short_words.filter(
        F.col("n") > int(excluded_counts.max(initial=0))
    ).toArrow()
    common = common.sort_by([("n", "descending"), ("word", "ascending")])
    n_end_tokens = (
        word_counts.filter(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    )
    words = [
        pa.array([END], pa.large_binary()),
        arrays.as_bytes(common["word"].combine_chunks()),
    ]
    counts = np.append(n_end_tokens, common["n"].to_numpy())
    return Lexicon(
        pa.concat_arrays(words), counts, np.append(0, common["word_class"].to_numpy())
    )


def _lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if absent. ``words`` must be distinct."""
    matches = pc.index_in(vocabulary, words)
    indices = np.full(len(words), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index in it, and the number of tokens per text."""
    words = arrays.lowercase_words(texts, arrays.WHITE_SPACE)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], pa.large_binary())]
    )
    tokens = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
    return vocabulary, tokens, np.diff(words.offsets) + 1


def _count_block_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts with its vocabulary, unigram counts and bigram counts."""
    for batch in batches:
        for block in arrays.iter_block_slices(batch[0], BLOCK_BYTES):
            vocabulary, tokens, _ = _tokenize(batch[0][block])
            # The last token is an end token, so rolling puts one before the first text too.
            prev_tokens = np.roll(tokens, 1).astype(np.int64)
            bigrams, counts = np.unique(prev_tokens << 32 | tokens, return_counts=True)
            offsets = np.array([0, len(vocabulary)])
            row = {
                "words": arrays.lists_from_offsets(vocabulary.cast("binary"), offsets)
            }
            row["n"] = arrays.lists_from_offsets(np.bincount(tokens), offsets)
            row["pairs"] = [
                arrays.pack_arrays(
                    np.bincount(bigrams >> 32), bigrams.astype(np.int32), counts
                )
            ]
            yield pa.record_batch(row)


def _score_common_words(
    lexicon: Broadcast[Lexicon],
    suffix_classes: np.ndarray,
    transition_scores: np.ndarray,
    oov_counts: np.ndarray,
    texts: pa.Array,
) -> list:
    """Compute partial scores from the broadcast lexicon and list each text's rare tokens in order.

    Each rare token includes the previous and next token's class, or -1 if that token is also rare.
    """
    vocabulary, tokens, n_tokens = _tokenize(texts)
    indices = lexicon.value.look_up(vocabulary)
    is_common = indices >= 0
    classes = np.where(is_common, lexicon.value.classes[indices], -1)
    counts = lexicon.value.counts[indices] * is_common
    unigram_scores = np.log10(counts + 0.5) * is_common
    emission_scores = (
        np.log10(np.where(counts > 0, counts - DISCOUNT, oov_counts[classes]))
        * is_common
    )
    token_classes = classes[tokens]
    prev_classes = np.roll(token_classes, 1)
    terms = [(counts > 0).astype(np.int64)[tokens], unigram_scores[tokens]]
    terms.append(
        emission_scores[tokens]
        + transition_scores[prev_classes, token_classes]
        * ((prev_classes >= 0) & (token_classes >= 0))
    )
    sums = [
        np.add.reduceat(term, arrays.lengths_to_offsets(n_tokens)[:-1])
        for term in terms
    ]

    rare_positions = np.flatnonzero(token_classes < 0)
    rare_words = vocabulary.take(tokens[rare_positions])
    rows = arrays.positions_to_rows(arrays.lengths_to_offsets(n_tokens), rare_positions)
    fallback_classes = suffix_classes[_hash_suffixes(rare_words, len(suffix_classes))]
    rare_tokens = arrays.to_struct_array(
        word=rare_words,
        ending_class=fallback_classes,
        before=prev_classes[rare_positions],
        after=token_classes[rare_positions + 1],
    )
    return [n_tokens, *sums, arrays.lists_by_row(rare_tokens, rows, len(texts))]


def _score_rare_words(
    tokens_with_counts: DataFrame, transition_scores: np.ndarray, oov_counts: np.ndarray
) -> DataFrame:
    """Sum each row's partial scores over rare tokens already joined with ``word_counts``."""
    word_count = F.col("n")
    prev_class = F.col("before")
    next_class = F.col("after")
    token_class = F.coalesce("word_class", "ending_class")
    flat_transitions = F.lit(transition_scores.ravel())

    def score_transition(first: Column, second: Column) -> Column:
        both_known = (first >= 0) & (second >= 0)
        return F.when(
            both_known, flat_transitions[first * len(transition_scores) + second]
        ).otherwise(0.0)

    def sum_rare_transitions(packed_tokens: Column) -> Column:
        def score_incoming_transition(token: Column, i: Column) -> Column:
            follows_rare = token % (2 * len(transition_scores)) >= len(
                transition_scores
            )
            incoming_score = score_transition(
                packed_tokens[i - 1] % len(transition_scores),
                token % len(transition_scores),
            )
            return F.when(follows_rare, incoming_score).otherwise(0.0)

        return F.aggregate(
            F.transform(packed_tokens, score_incoming_transition),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    # Pack the token's position, whether it follows a rare token, and its class into one integer.
    packed_token = (2 * F.col("pos").cast("long") + (prev_class < 0).cast("int")) * len(
        transition_scores
    ) + token_class
    emission_score = F.log10(
        F.coalesce(word_count - DISCOUNT, F.lit(oov_counts.tolist())[token_class])
    )
    # Spark uses codegen for these terms in a projection, but not in an aggregate with collect_list.
    terms = tokens_with_counts.select(
        "row",
        "n",
        F.log10(F.coalesce(word_count, F.lit(0)) + 0.5).alias("unigram"),
        (
            emission_score
            + score_transition(prev_class, token_class)
            + score_transition(token_class, next_class)
        ).alias("score"),
        F.when((prev_class < 0) | (next_class < 0), packed_token).alias("token"),
    )
    score = F.sum("score") + let(
        F.sort_array(F.collect_list("token")), sum_rare_transitions
    )
    sums = [
        F.count(word_count).alias("n_known"),
        F.sum("unigram").alias("unigram"),
        score.alias("score"),
    ]
    # The join spreads each row's tokens across partitions, so map-side aggregation saves little.
    return terms.repartition("row").groupBy("row").agg(F.struct(*sums))


def _hash_suffixes(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash the trailing bytes of each word into one of ``n_buckets`` buckets."""
    data, offsets = arrays.flatten_bytes(words)
    padded = np.append(data, np.uint8(0))
    packed_suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in range(1, _ENDING_BYTES + 1):
        positions = offsets[1:] - offset_from_end
        packed_suffixes = (
            packed_suffixes << 8
            | padded[np.where(positions >= offsets[:-1], positions, -1)]
        )
    return (packed_suffixes * 0x9E3779B1 >> 20) % n_buckets
