import random
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest

from isohyet.llm import likelihood
from isohyet.llm.likelihood import END, SUFFIX_BUCKETS, MarkovTrainer
from isohyet.llm.markov import Chain
from tests.llm import naive
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_rows

SEQUENCES = [[0, 1, 1, 3, 2], [2], [3, 3, 0], [1, 0, 2]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(seq) for seq in SEQUENCES])


@pytest.fixture
def chain():
    return Chain.from_counts(np.random.default_rng(0).random((1 + 3 + 4, 3)), prior=0)


def test_forward_backward_matches_sum_over_all_paths(chain):
    likelihoods = []
    counts = np.zeros(chain.counts_shape)
    for symbols in map(np.array, SEQUENCES):
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        weights = chain.start[paths[:, 0]] * chain.emission[symbols, paths].prod(axis=1)
        weights *= chain.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        likelihoods.append(weights.sum())
        for path, posterior in zip(paths, weights / weights.sum()):
            np.add.at(
                counts,
                ([0, *(1 + path[:-1]), *(4 + symbols)], [*path, *path]),
                posterior,
            )
    assert chain.log_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(
        np.log10(likelihoods)
    )
    assert chain.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(counts)


def test_each_em_iteration_increases_likelihood(chain):
    log_likelihoods = []
    for _ in range(8):
        log_likelihoods.append(chain.log_likelihoods(SYMBOLS, LENGTHS).sum())
        chain = Chain.from_counts(chain.expected_counts(SYMBOLS, LENGTHS), prior=0)
    assert all(np.diff(log_likelihoods) > 0)


def reference_scores(rows, train_rows, model):
    def tokenize(text):
        return [*naive.words(text), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    vocab = model.lexicon.words[: model.lexicon.own_symbols].to_pylist()
    vocab = {token: END + index for index, token in enumerate([None, *vocab])}

    def to_symbol(token):
        if token in vocab:
            return vocab[token]
        content = token.encode()
        return int.from_bytes(content[-3:].rjust(3, content[:1])) % SUFFIX_BUCKETS

    symbol_totals = Counter()
    for token, count in counts.items():
        symbol_totals[to_symbol(token)] += count + 0.5
    for doc_id, text in rows:
        state_probs, score = model.chain.start, 0
        for token in tokenize(text):
            joint = state_probs * model.chain.emission[to_symbol(token)]
            if token not in vocab:
                joint *= (counts[token] + 0.5) / (symbol_totals[to_symbol(token)] + 0.5)
            state_probs = joint / joint.sum() @ model.chain.transition
            score = score + log10(joint.sum())
        token_counts = [counts[token] for token in tokenize(text)]
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        base_score = sum(
            log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), np.count_nonzero(
            token_counts
        ), counts.total(), base_score, score


@pytest.mark.parametrize("lexicon_words", [2**18, 40])
def test_scores_match_reference_on_edge_cases(spark, lexicon_words):
    rows = make_edge_case_rows()
    train_rows = make_edge_case_rows()[::2]
    model = MarkovTrainer(iterations=2, lexicon_words=lexicon_words).fit(
        documents(spark, train_rows)
    )
    assert len(model.lexicon.words) <= lexicon_words
    assert_rows(
        likelihood.score(documents(spark, rows), model),
        reference_scores(rows, train_rows, model),
    )


def test_training_is_independent_of_partitioning(spark):
    rows = make_edge_case_rows()
    trainer = MarkovTrainer(iterations=2)
    single_partition, multi_partition = (
        trainer.fit(documents(spark, rows, partitions)).chain for partitions in (1, 5)
    )
    assert all(
        np.allclose(left, right)
        for left, right in zip(single_partition, multi_partition)
    )


def test_hmm_beats_unigram_on_held_out_text_and_penalizes_shuffled_words(spark):
    rows = [(n, generate_text(n, 150, lang)) for n in range(60) for lang in SYLLABLES]
    model = MarkovTrainer().fit(documents(spark, rows[30:]))
    held_out = likelihood.score(documents(spark, rows[:30]), model).collect()
    assert all(row.score > row.base_score for row in held_out)

    words = " ".join(text for _, text in rows[:3]).split()
    pair = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    ordered, shuffled = (
        likelihood.score(documents(spark, pair), model).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > shuffled.score + 50


def test_fit_and_score_handle_empty_input(spark):
    empty_df = documents(spark, [])
    rows = [(1, "never seen"), (2, None)]
    model = MarkovTrainer(iterations=1).fit(empty_df)
    assert likelihood.score(empty_df, model).count() == 0
    assert_rows(
        likelihood.score(documents(spark, rows), model),
        reference_scores(rows, [], model),
    )
