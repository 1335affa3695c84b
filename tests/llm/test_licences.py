import re

import pytest

from isohyet.llm import licences
from isohyet.llm.licence_templates import MENTION_TEMPLATES, NOTICE_TEMPLATES, Template
from tests.llm import naive
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", naive.lowercase_ascii(text))


def collect_matches(spark, texts, **options) -> list[list]:
    result = licences.scan(documents(spark, enumerate(texts), partitions=1), **options)
    return [row.matches for row in result.orderBy("doc_id").collect()]


def test_mentions_match_brute_force_on_edge_cases(spark):
    mention_texts = [
        "Under the MIT license",
        "cc cc_by/NC cc by nc, APACHE\nLicense (version 2) under under the the mit license",
        "apache license version 20, éunder the mit license, cc by nc",
        f"{generate_text(1, 30_000)} CC BY-NC",
        "cc by nc " * 2000,
    ]
    rows = make_edge_case_rows() + [
        (None, mention_texts[0]),
        *enumerate(mention_texts),
        *enumerate(mention_texts),
    ]

    def find_mentions(tokens):
        phrases = [
            (words(template.text), template.label) for template in MENTION_TEMPLATES
        ]
        starts = range(len(tokens))
        return [
            (n, label)
            for n in starts
            for p, label in phrases
            if tokens[n : n + len(p)] == p
        ]

    actual = licences.scan(documents(spark, rows), MENTION_TEMPLATES).collect()
    assert_rows(
        [
            (row.doc_id, row.n_words, [(m.word, m.label) for m in row.matches])
            for row in actual
        ],
        [
            (doc_id, len(words(text)), find_mentions(words(text)))
            for doc_id, text in rows
        ],
    )


def test_phrases_do_not_match_across_documents(spark):
    assert (
        collect_matches(
            spark, ["see cc", "by", "nc and under the", None, "mit license"]
        )
        == [[]] * 5
    )


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 25)}\n{notice.text.upper()}\n{generate_text(2, 25)}"
        for notice in NOTICE_TEMPLATES
    ]
    for notice, matches in zip(NOTICE_TEMPLATES, collect_matches(spark, texts)):
        assert matches == [(notice.name, notice.label, 25, 1.0)]


def test_key_phrases_are_required_and_other_words_are_optional(spark):
    mit_notice = NOTICE_TEMPLATES[0].text
    reworded, altered_key_phrase, distant_key_phrases, key_phrases_only = (
        collect_matches(
            spark,
            [
                mit_notice.replace("any person", "all the good people"),
                mit_notice.replace("without restriction", "with restriction"),
                mit_notice.replace("to [deal", f"{generate_text(1, 30)} deal"),
                re.sub(r"\].*\[", " x" * 16 + " ", mit_notice),
            ],
            min_score=0.6,
        )
    )
    assert [match.label for match in reworded] == ["mit"] and 0.8 < reworded[
        0
    ].score < 1
    assert altered_key_phrase == distant_key_phrases == key_phrases_only == []


def test_rare_words_have_higher_weight_than_common_words(spark):
    templates = [Template("own", "own", "common [key phrase] rare")]
    texts = ["common key phrase", "key phrase rare", *["common"] * 30]
    [missing_rare], [missing_common], *_ = collect_matches(
        spark, texts, templates=templates
    )
    assert missing_rare.score < missing_common.score < 1


def test_accepts_empty_input_and_rejects_template_without_key_phrase(spark):
    assert collect_matches(spark, []) == []
    with pytest.raises(ValueError, match="key phrases"):
        collect_matches(spark, [], templates=[Template("own", "own", "no brackets")])
