import numpy as np
import pytest

from isohyet.llm import gru, language
from isohyet.llm.language import LanguageTrainer
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang) for n in range(40) for lang in SYLLABLES
    ]
    rows += [(1, None, "xx"), (2, "123", "xx"), (None, "no label", None), *rows[:3]]
    return LanguageTrainer().fit(documents(spark, rows))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.Network.initial(3, 2, rng))
    )
    windows = rng.integers(0, 3, (6, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 0] = gru.PADDING

    def compute_loss() -> float:
        label_probs = network.probabilities(windows)[:, labels, np.arange(4)]
        return -np.log(label_probs[windows != gru.PADDING]).mean()

    for param, grad in zip(network, network.gradient(windows, labels)):
        assert grad.any()
        for index in zip(*np.nonzero(grad)):
            base_loss = compute_loss()
            param[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                grad[index], abs=1e-5
            )
            param[index] -= 1e-6


def test_network_is_bidirectional_and_ignores_padding():
    network = gru.Network.initial(4, 3, np.random.default_rng(0))
    unpadded = network.probabilities(np.array([[5, 9, 5], [6, 6, 6], [7, 7, 9]]))
    padded = network.probabilities(
        np.array([[5], [6], [7], [gru.PADDING], [gru.PADDING]])
    )
    assert np.allclose(padded[:3, :, 0], unpadded[:, :, 0]) and not padded[3:].any()
    assert not np.allclose(unpadded[2, :, 0], unpadded[2, :, 1])
    assert not np.allclose(unpadded[0, :, 0], unpadded[0, :, 2])


def test_held_out_accuracy(spark, model):
    labels = dict(enumerate(list(SYLLABLES) * 100))
    rows = [
        (n, generate_text(f"unseen {n}", 8, lang), "misleading")
        for n, lang in labels.items()
    ]
    predictions = language.detect_languages(documents(spark, rows), model).collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.98
    assert model.languages == ("de", "en", "fr")


def test_detection_uses_full_text(spark, model):
    text = f"{generate_text(1, 10_000, 'en')} {generate_text(2, 20_000, 'fr')}"
    [prediction] = language.detect_languages(
        documents(spark, [(1, text)]), model
    ).collect()
    assert prediction.lang_pred == "fr" and 0.6 < prediction.score < 0.8


def test_detection_handles_edge_cases(spark, model):
    rows = make_edge_case_rows()
    predictions = language.detect_languages(documents(spark, rows), model).collect()
    has_letters = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert_rows(
        [(row.doc_id, row.lang_pred != "und") for row in predictions], has_letters
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.33 < row.score <= 1
        for row in predictions
    )


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    mixed_text = " ".join(generate_text(1, 100, lang) for lang in SYLLABLES)
    expected = [
        (1, generate_text(1, 30, "de")),
        (1, generate_text(1, 30, "de")),
        (None, generate_text(2, 30, "fr")),
    ]
    docs = documents(spark, expected + [(2, None), (3, "42!"), (4, mixed_text)])
    assert_rows(
        language.filter_by_language_score(docs, model), documents(spark, expected)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 30, lang), lang)
        for n, lang in enumerate(["en"] * 400 + ["de"] * 20)
    ]
    trainer = LanguageTrainer(sample_rows=40, sample_chars=50)
    sample = trainer._sample(documents(spark, rows))
    assert len(sample) <= 40 and sample["lang"].to_pylist().count("de") >= 12
    assert max(map(len, sample["text"].to_pylist())) == 50
    assert sample == trainer._sample(documents(spark, rows[::-1], partitions=7))


def test_models_trained_on_zero_or_one_language(spark):
    docs = documents(spark, [(1, "word", "en"), (2, "1", "en")])
    empty_model = LanguageTrainer().fit(documents(spark, []))
    assert_rows(
        language.detect_languages(docs, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows(
        language.filter_by_language_score(docs, empty_model).select("doc_id"), [(1,)]
    )
    assert language.detect_languages(documents(spark, []), empty_model).count() == 0
    assert_rows(
        language.detect_languages(docs, LanguageTrainer().fit(docs)),
        [(1, "en", 1), (2, "und", 0)],
    )
