import random
import re
import textwrap
from fractions import Fraction
from functools import cache
from itertools import pairwise

import pytest

from citeloom.llm import queries
from citeloom.llm.licenses import (
    LicenseSearchConfig,
    find_matching_blocks,
    scan_licenses,
)
from citeloom.llm.notices import NOTICES, LICENSE_PHRASES, LicenseNotice
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_ids,
    generate_text,
    sample_rows,
)
from tests.support.sessions import assert_same_rows


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@cache
def pairs_of(text: str | None) -> list[tuple]:
    return list(pairwise(tokenize(text)))


def find_all_matches(
    text: str | None, search: LicenseSearchConfig = LicenseSearchConfig()
) -> list[tuple]:
    bigrams = pairs_of(text)
    matches = []
    min_containment = Fraction(str(search.containment))
    doc_bigrams = set(bigrams)
    for notice_id, notice in enumerate(search.notices):
        notice_bigrams = set(pairs_of(notice.text))
        name_bigrams = {
            bigram for phrase in notice.naming for bigram in pairs_of(phrase)
        }
        stride = next(2**n for n in range(20) if 2**n > len(pairs_of(notice.text)))
        min_overlap = min_containment * len(notice_bigrams)
        for start in (
            range(0, max(len(bigrams) - stride, 1), stride)
            if len(notice_bigrams & doc_bigrams) >= min_overlap
            else ()
        ):
            block = set(bigrams[start : start + 2 * stride])
            if len(notice_bigrams & block) >= min_overlap:
                matches.append(
                    (
                        start,
                        notice_id,
                        notice.label,
                        len(notice_bigrams & block) / len(notice_bigrams),
                        name_bigrams <= block,
                    )
                )
    return matches


def find_named_notices(text: str | None) -> set[int]:
    return {
        notice_id for _, notice_id, *_, is_named in find_all_matches(text) if is_named
    }


def expected_scan_row(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize(text)
    phrase_matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    block_matches, notice_ids = find_all_matches(text), find_named_notices(text)
    for outer_notice in [NOTICES[notice_id] for notice_id in notice_ids]:
        notice_ids -= {
            inner_id
            for inner_id in find_named_notices(outer_notice.text)
            if NOTICES[inner_id].label != outer_notice.label
        }
    notice_labels = {NOTICES[notice_id].label for notice_id in notice_ids}
    labels = [
        ",".join(sorted(label_set))
        for label_set in (phrase_labels, phrase_labels | notice_labels)
    ]
    score = max((containment for *_, containment, _ in block_matches), default=0.0)
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def test_query_matches_reference_scan(spark, data_root):
    expected = [
        expected_scan_row(*row)
        for row in sample_rows(data_root, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.document_licenses(spark, str(data_root / "sf0.01")), expected
    )


def test_handles_edge_cases_and_line_wrapped_notices(spark):
    rng = random.Random(7)
    wrapped = [
        f"{generate_text(rng, 7 * n)}\n{textwrap.fill(notice.text, 25)}\n{generate_text(rng, 90)}"
        for n, notice in enumerate(NOTICES)
    ]
    phrases = [
        "CC-BY cc_by, cc cc by",
        "ends in cc",
        "by then ALL RIGHTS\nRESERVED",
        "écc by cc byé",
        "İcc BY",
    ]
    rows = with_ids(
        [
            *wrapped,
            *EDGE_CASE_TEXTS,
            *phrases,
            generate_text(rng, 100_000) + " General Public License",
        ]
    )
    rows += [rows[0], (None, phrases[0]), (0, phrases[2])]
    result = scan_licenses(create_documents_df(spark, rows, clashing=True)).collect()
    assert_same_rows(result, [expected_scan_row(*row) for row in rows])
    doc_labels = {
        (row.doc_id, label) for row in result for label in row.labels.split(",")
    }
    assert {
        (doc_id, notice.label) for doc_id, notice in enumerate(NOTICES)
    } <= doc_labels
    assert sum(label == "lgpl" for _, label in doc_labels) == 1


def test_partial_notice_is_scored_and_loses_label_only_if_identifying_phrase_is_missing(
    spark,
):
    def remove_word(word: str, notice_prefix: str) -> str:
        text = next(
            notice.text for notice in NOTICES if notice.text.startswith(notice_prefix)
        )
        return " ".join(token for token in tokenize(text) if token != word)

    # These altered notices are synthetic test data.
    cases = [
        (remove_word("hereby", "Permission is"), "mit", 25 / 27),
        (remove_word("charge", "Permission is"), "mit", 25 / 27),
        (remove_word("hereby", "Permission to"), "isc", 17 / 19),
        (remove_word("binary", "Redistribution"), "bsd", 18 / 20),
        (remove_word("spdx", "SPDX-License-Identifier: Apache"), "apache-2.0", 4 / 5),
        (
            remove_word("licensed", "Licensed under CC BY-NC-ND"),
            "cc-by,cc-by-nc-nd",
            4 / 5,
        ),
        (remove_word("fee", "Permission to"), "", 17 / 19),
        (remove_word("mozilla", "This Source Code"), "", 14 / 16),
    ]
    result = scan_licenses(
        create_documents_df(spark, with_ids([text for text, *_ in cases]))
    )
    assert_same_rows(
        result.select("doc_id", "labels", "score"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_labels_only_most_specific_license_and_ignores_ordinary_prose(spark):
    cc_template = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    longest_by_label = {
        notice.label: notice.text
        for notice in sorted(NOTICES, key=lambda notice: len(notice.text))
    }
    # These sentences are synthetic test data.
    cases = {
        cc_template.format(""): "cc-by",
        cc_template.format("-NonCommercial"): "cc-by-nc",
        cc_template.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        "The report was released on Monday by a team at MIT working under Professor Lee, without a license.": "",
        "The rights of all passengers with reserved seats": "",
        "Licensed under the Apache License, Version 1.0.": "",
        **{
            longest_by_label[label]: label
            for label in ("mit", "isc", "bsd-2-clause", "bsd-3-clause")
        },
        f"{longest_by_label['mit']} {longest_by_label['bsd-3-clause']}": "bsd-3-clause,mit",
    }
    result = scan_licenses(create_documents_df(spark, with_ids(list(cases))))
    assert_same_rows(result.select("doc_id", "labels"), with_ids(list(cases.values())))


def test_long_notice_does_not_increase_block_size_of_short_notice(spark):
    rng = random.Random(3)
    short_notice = LicenseNotice("mit", [], "Released under the MIT License")
    scattered_text = f" {generate_text(rng, 50)} ".join(
        ["released under", "under the", "the MIT", "MIT license"]
    )
    docs = create_documents_df(spark, with_ids([scattered_text, short_notice.text]))
    for notices in (
        [short_notice],
        [short_notice, LicenseNotice("long", [], "unrelated " * 300)],
    ):
        assert_same_rows(
            find_matching_blocks(docs, LicenseSearchConfig({}, notices)),
            [(1, 0, 0, "mit", 1.0, True)],
        )


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_filters_retain_all_matching_blocks(spark, containment):
    rng = random.Random(8)

    def random_text(n_words: int) -> str:
        return " ".join(
            rng.choices(
                [f"w{n}" for n in range(12)],
                [1 / (n + 2) for n in range(12)],
                k=n_words,
            )
        )

    search = LicenseSearchConfig(
        {},
        [
            LicenseNotice(f"n{n}", [random_text(2)], random_text(rng.randint(2, 12)))
            for n in range(25)
        ],
        containment,
    )
    rows = with_ids([random_text(rng.randrange(90)) for _ in range(120)])
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in find_all_matches(text, search)
    ]
    assert len(expected) > 100
    assert_same_rows(
        find_matching_blocks(create_documents_df(spark, rows), search), expected
    )


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
