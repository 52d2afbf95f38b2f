"""Test the class bigram model against reference counts and text from a known grammar."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from propensa.llm import arrays, class_model, frames, queries, word_classes
from propensa.llm.word_classes import log_likelihood, move_gains
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table


def tokenize(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def unigram_score(text, counts):
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return sum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokenize(text)
    )


def test_move_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(0)
    tokens = rng.integers(12, size=400)
    classes = rng.integers(4, size=12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    one_hot = np.eye(4)[classes]
    for word in range(12):
        context = np.stack([bigrams[word] @ one_hot, bigrams[:, word] @ one_hot])
        gains = move_gains(
            one_hot.T @ bigrams @ one_hot, classes[word], context, bigrams[word, word]
        )
        candidates = [
            np.eye(4)[np.where(np.arange(12) == word, c, classes)] for c in range(4)
        ]
        likelihoods = [
            log_likelihood(candidate.T @ bigrams @ candidate)
            for candidate in candidates
        ]
        assert np.diff(gains) == pytest.approx(np.diff(likelihoods))


def test_words_with_same_part_of_speech_share_a_class(spark):
    word_groups = [
        ["the", "a", "each"],
        ["cat", "dog", "owl", "fox"],
        ["runs", "naps", "eats"],
    ]
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.choice(group) for group in word_groups * 5))
        for i in range(200)
    ]
    model = class_model.train_class_model(table(spark, rows), n_classes=4)
    assert sorted(list(set(model.classes_of(group))) for group in word_groups) == [
        [1],
        [2],
        [3],
    ]
    eval_df = table(spark, [(1, "the owl naps"), (2, "naps owl the")])
    grammatical, scrambled = sorted(
        class_model.score_documents(eval_df, model).collect()
    )
    assert grammatical.unigram_score == pytest.approx(scrambled.unigram_score)
    assert grammatical.perplexity * 5 < scrambled.perplexity


def test_edge_case_scores_match_reference_when_most_words_are_joined(
    spark, monkeypatch
):
    monkeypatch.setattr(class_model, "MAX_COMMON_WORDS", 30)
    model = class_model.train_class_model(
        table(spark, EDGE_CASE_ROWS, "word", "n"), 5, 10, 7, rounds=1
    )
    rows = EDGE_CASE_ROWS + [(20, "never seen before " * 3)]
    actual = class_model.score_documents(
        table(spark, rows, "row", "rare", "score"), model
    ).collect()

    words = sorted({token for _, text in rows for token in tokenize(text)})
    class_by_word = dict(zip(words, model.classes_of(words)))
    train_tokens = [token for _, text in EDGE_CASE_ROWS for token in tokenize(text)]
    counts = Counter(train_tokens)
    token_classes = [class_by_word[token] for token in train_tokens]
    class_counts = Counter(token_classes)
    vocab_sizes = Counter(class_by_word[word] for word in counts)
    bigrams = Counter(zip([0, *token_classes], token_classes))

    def bigram_probability(prev_word, word):
        a = class_by_word[prev_word]
        b = class_by_word[word]
        emission_count = (
            counts[word] - 0.75 if counts[word] else 0.75 * vocab_sizes[b] + 1
        )
        transition = (
            bigrams[a, b] + 5 * (class_counts[b] + 1) / (len(token_classes) + 5)
        ) / (class_counts[a] + 5)
        return transition * emission_count / (class_counts[b] + 1)

    def build_expected_row(doc_id, text):
        tokens = tokenize(text)
        score = sum(
            math.log10(bigram_probability(*pair)) for pair in zip(["", *tokens], tokens)
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            round(unigram_score(text, counts), 4),
            round(score, 4),
        )

    assert {(row.row, row.rare) for row in actual} == {("mine", "mine")}
    assert Counter(
        (r.doc_id, r.n_tokens, r.n_known, round(r.unigram_score, 4), round(r.score, 4))
        for r in actual
    ) == Counter(build_expected_row(*row) for row in rows)


def test_query_matches_reference_counts_and_beats_unigram_on_held_out_docs(
    spark, small_dir, corpus
):
    held_out = {i for i in corpus if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(
        token for i in corpus.keys() - held_out for token in tokenize(corpus[i])
    )
    actual = queries.language_model_scores(spark, small_dir).collect()
    assert len(actual) == len(corpus)
    for row in actual:
        tokens = tokenize(corpus[row.doc_id])
        n_known = sum(token in counts for token in tokens)
        assert row[1:5] == (
            row.doc_id in held_out,
            len(tokens),
            n_known,
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            unigram_score(corpus[row.doc_id], counts), rel=1e-11
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_model_trained_on_empty_table_can_score_documents(spark):
    model = class_model.train_class_model(table(spark, []), n_classes=10, rounds=1)
    (row,) = class_model.score_documents(table(spark, [(1, "a b")]), model).collect()
    assert row[1:] == pytest.approx((3, 0, 0.0, -3.0, 10.0))
    assert class_model.score_documents(table(spark, []), model).collect() == []


def test_many_rare_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(3000)] for prefix in "nv")
    texts = [f"the {noun} is" for noun in nouns] + [f"we {verb} it" for verb in verbs]
    model = class_model.train_class_model(
        table(spark, list(enumerate(texts))), n_classes=12
    )
    assert not set(model.classes_of(nouns)) & set(model.classes_of(verbs))


def test_bucketed_join_and_broadcast_produce_same_model(spark, monkeypatch):
    def train_and_collect(**options):
        model = class_model.train_class_model(
            table(spark, EDGE_CASE_ROWS), 5, rounds=2, **options
        )
        return sorted(model.word_counts.collect()), model.class_bigrams.tolist()

    broadcast_result = train_and_collect()
    monkeypatch.setattr(word_classes, "BUCKET_TOKENS", 4000)
    assert train_and_collect(n_broadcast_words=20) == broadcast_result


def test_rejected_rounds_skip_no_words_and_sweeps_run_until_convergence(
    spark, monkeypatch
):
    attempts, original_move = [], word_classes._moved

    def inject_bad_initial_moves(state, start, end):
        attempts.append((start, end, log_likelihood(state.counts)))
        if len(attempts) > 3:
            return original_move(state, start, end)
        collapsed_classes = spark.sparkContext.broadcast(
            np.minimum(state.classes.head.value, 1)
        )
        return word_classes.WordClasses(collapsed_classes, None)

    monkeypatch.setattr(word_classes, "_moved", inject_bad_initial_moves)
    model = class_model.train_class_model(
        table(spark, [(1, generate_text(300))]), n_classes=4
    )
    assert [attempt[:2] for attempt in attempts[:4]] == [
        (0, 1 / 2),
        (0, 1 / 4),
        (0, 1 / 8),
        (0, 1 / 16),
    ]
    assert all(curr[0] in (prev[0], prev[1] % 1) for prev, curr in pairwise(attempts))
    assert attempts[-1][1] == 1
    sweep_likelihoods = sorted(
        {likelihood for start, _, likelihood in attempts if start == 0}
    )
    *earlier_gains, last_gain = (
        np.diff([*sweep_likelihoods, log_likelihood(model.class_bigrams)])
        / model.n_tokens
    )
    assert last_gain <= word_classes.TOLERANCE < min(earlier_gains)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_tables_are_not_broadcast_and_contexts_are_not_shuffled(
    spark, monkeypatch
):
    plans = []
    bucket_plans = []
    original_store = class_model.stored
    original_move = word_classes._moved

    def spy_store(df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return original_store(df, *args, **kwargs)

    def spy_move(state, start, end):
        bucket_plans.append(get_executed_plan(state.buckets))
        return original_move(state, start, end)

    monkeypatch.setattr(class_model, "stored", spy_store)
    monkeypatch.setattr(word_classes, "stored", spy_store)
    monkeypatch.setattr(word_classes, "_moved", spy_move)
    documents = table(spark, [(1, generate_text(300))])
    tables_before = spark.catalog.listTables()
    model = class_model.train_class_model(documents, 4, n_broadcast_words=20, rounds=1)
    plans.append(get_executed_plan(class_model.score_documents(documents, model)))
    assert not any("BroadcastExchange" in plan for plan in plans + bucket_plans)
    assert {plan.count("Exchange") for plan in bucket_plans} == {1}
    assert spark.catalog.listTables() == tables_before


def test_id_assignment_shuffles_only_rare_words_and_their_bigrams(
    spark, monkeypatch, tmp_path
):
    join_inputs = {}
    join_words = frames.merge_join_texts
    join_blocks = class_model.merge_join

    def spy_join_words(word_positions, *args):
        join_inputs["words"] = sorted(
            bytes(row.word) for row in word_positions.collect()
        )
        return join_words(word_positions, *args)

    def spy_join_blocks(blocks, *args):
        join_inputs["blocks"] = blocks.collect()
        return join_blocks(blocks, *args)

    monkeypatch.setattr(class_model, "MAX_COMMON_WORDS", 4)
    monkeypatch.setattr(class_model, "MAX_COMMON_WORD_BYTES", 3)
    monkeypatch.setattr(frames, "merge_join_texts", spy_join_words)
    monkeypatch.setattr(class_model, "merge_join", spy_join_blocks)
    texts = table(spark, [(1, "to be " * 50 + "long long or")]).select("text")
    _, blocks = class_model._assign_word_ids(texts, str(tmp_path))
    assert join_inputs["words"] == [b"long", b"or"]
    ((_, _, counts),) = (
        arrays.unpack_arrays(row.rare_pairs) for row in join_inputs["blocks"]
    )
    assert counts.tolist() == [1, 1, 1, 1]
    assert "Exchange" not in get_executed_plan(blocks)


@pytest.mark.parametrize("n_common", [0, 30, 100_000])
def test_edge_case_bigrams_are_preserved_for_any_common_word_limit(
    spark, monkeypatch, tmp_path, n_common
):
    monkeypatch.setattr(class_model, "MAX_COMMON_WORDS", n_common)
    texts = table(spark, EDGE_CASE_ROWS).select("text").repartition(5)
    words, blocks = class_model._assign_word_ids(texts, str(tmp_path))
    word_by_id = {row.id: row.word.decode() for row in words.collect()}
    actual = Counter()
    for block in blocks.collect():
        ids = np.concatenate(list(arrays.unpack_arrays(block.ids)))
        degrees, positions, counts = arrays.unpack_arrays(block.pairs)
        for first, second, n in zip(
            np.repeat(ids, degrees), ids[positions], counts.tolist()
        ):
            actual[word_by_id[first], word_by_id[second]] += n
    assert actual == Counter(
        pair for _, text in EDGE_CASE_ROWS for pair in pairwise(["", *tokenize(text)])
    )


def test_moves_are_collected_as_one_byte_per_word(spark, monkeypatch):
    bytes_per_word = []
    original_target_slices = word_classes._target_slices
    documents = table(spark, [(1, generate_text(30_000))])
    baseline_model = class_model.train_class_model(documents, 8, rounds=1)

    def spy_target_slices(move_batches, n_head):
        slices = original_target_slices(move_batches, n_head)
        bytes_per_word.append(
            sum(len(row.targets) for row in slices.collect()) / n_head
        )
        return slices

    monkeypatch.setattr(word_classes, "_target_slices", spy_target_slices)
    monkeypatch.setattr(word_classes, "_WORDS_PER_SLICE", 2000)
    sliced_model = class_model.train_class_model(documents, 8, rounds=1)
    assert 1 <= max(bytes_per_word) < 1.1
    assert sorted(sliced_model.word_counts.collect()) == sorted(
        baseline_model.word_counts.collect()
    )


def test_move_gains_need_few_log_evaluations_for_singleton_words(monkeypatch):
    rng = np.random.default_rng(0)
    n_words = 20_000
    input_sizes = []
    original_x_log_x = word_classes._x_log_x
    current_classes = rng.integers(64, size=n_words)
    neighbour_classes = rng.integers(64, size=(n_words, 2))

    def spy_x_log_x(counts):
        input_sizes.append(counts.size)
        return original_x_log_x(counts)

    monkeypatch.setattr(word_classes, "_x_log_x", spy_x_log_x)
    move_gains(
        np.full((64, 64), 50.0),
        current_classes,
        np.eye(64)[neighbour_classes],
        np.zeros(n_words),
    )
    assert sum(input_sizes) < 12 * n_words


def test_small_context_files_are_coalesced_into_fewer_partitions(
    spark, monkeypatch, many_partitions
):
    scan_stats = []
    original_count = word_classes._counted

    def spy_count(buckets, *args):
        scan_stats.append((buckets.rdd.getNumPartitions(), len(buckets.inputFiles())))
        return original_count(buckets, *args)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(word_classes, "BUCKET_TOKENS", 10)
    monkeypatch.setattr(word_classes, "_counted", spy_count)
    for n_words in (320, 640):
        class_model.train_class_model(
            table(spark, [(1, generate_text(n_words))]), 4, rounds=0
        )
    assert [n_partitions for n_partitions, _ in scan_stats] == [2, 4]
    assert all(n_files > 8 for _, n_files in scan_stats)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_merge_join_texts_handles_hash_collisions(spark, monkeypatch, how):
    left = table(spark, enumerate(["ab", "ab", "cd", "ef", "", None]))
    right = table(spark, enumerate(["ab", "cd", "cd", "gh", "", None])).toDF(
        "other_id", "text"
    )
    monkeypatch.setattr(
        frames.F, "xxhash64", lambda text: frames.F.hash(frames.F.length(text))
    )
    actual = frames.merge_join_texts(left, right, "text", how)
    expected = left.join(right, "text", how).select("doc_id", "text", "other_id")
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_ids_from_many_partitions_are_ordered_by_position_without_collect_list(spark):
    columns = [
        "shiftleft(id % 3, 33) block",
        "int(99 - id div 3) place",
        "shiftleft(id, 30) id",
    ]
    blocks = class_model._collect_ids_by_block(
        spark.range(300, numPartitions=7).selectExpr(*columns)
    )
    actual = {
        row.block: next(arrays.unpack_arrays(row.ids)).tolist()
        for row in blocks.collect()
    }
    assert actual == {
        k << 33: [i << 30 for i in range(297 + k, -1, -3)] for k in range(3)
    }
    assert "collect_list" not in get_executed_plan(blocks)


def test_retry_with_fewer_words_reuses_cached_search_and_matches_uncached_result(
    spark, monkeypatch
):
    search_calls = []
    results = []
    original_move = word_classes._moved
    original_search = word_classes._searched

    def spy_search(state, start, end):
        search_calls.append(end)
        return original_search(state, start, end)

    def move_with_retries(state, start, end):
        attempts = [
            (state, end),
            (state, end / 2),
            (replace(state, searches={}), end / 2),
        ]
        assignments = [
            original_move(attempt_state, start, attempt_end)
            for attempt_state, attempt_end in attempts
        ]
        results.append(
            [(c.head.value.tolist(), sorted(c.tail.collect())) for c in assignments]
        )
        return assignments[0]

    monkeypatch.setattr(word_classes, "_searched", spy_search)
    monkeypatch.setattr(word_classes, "_moved", move_with_retries)
    class_model.train_class_model(
        table(spark, [(1, generate_text(300))]), 8, 40, rounds=1
    )
    full_range, cached, uncached = results[0]
    assert (
        cached == uncached
        and full_range[0] != uncached[0]
        and full_range[1] != uncached[1]
    )
    assert len(search_calls) == 1 + len(results)


@pytest.mark.parametrize("limit", [10, 2**53, 2**54, 2**63])
def test_fast_argsort_sorts_keys_of_any_bit_width(limit):
    keys = np.random.default_rng(0).integers(limit, size=1000)
    order = word_classes._fast_argsort(keys)
    assert sorted(order) == list(range(1000)) and keys[order].tolist() == sorted(keys)
