import random
import re

import pytest

from keytide.llm.jobs import license_scan
from keytide.llm.licenses import (
    TEMPLATES,
    LicenseTemplate,
    match_templates,
    scan_licenses,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    assert_no_python_or_cross_join,
    documents,
    normalize_rows,
    make_edge_case_rows,
    get_executed_plan,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def reference_phrase_matches(doc_id, text):
    words = split_words(text)
    matches = [
        (offset, label)
        for phrase, label in PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(offsets, default=None)
    last = max(offsets, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_sample_corpus_matches_reference(spark, small_dir, sample_texts):
    result = license_scan(spark, small_dir)
    assert_no_python_or_cross_join(result)
    assert_rows(
        result.drop("labels", "score"),
        [reference_phrase_matches(*row) for row in sample_texts],
    )


def test_phrases_match_once_regardless_of_block_boundaries(spark):
    notice = "UNDER the\nMIT-License; cc by nc cc by nc, Apache_License version 2.0 cc by ncé"
    rows = make_edge_case_rows() + [
        (100 + offset, "é " * offset + notice) for offset in range(100)
    ]
    result = scan_licenses(documents(spark, rows)).drop("labels", "score")
    assert_rows(
        result, [reference_phrase_matches(*row) for row in normalize_rows(rows)]
    )


def test_splits_words_on_non_alphanumeric_ascii(spark):
    chars = map(chr, [*range(0x180), 0x2028, 0x212A, 0x1F375])
    rows = [(ord(char), f"{char}CC{char}by{char}{char}nc{char}") for char in chars]
    rows += [rows[ord(" ")], (-1, None), (-2, ""), (-3, "?!"), (None, "CC BY-NC")]
    result = scan_licenses(documents(spark, rows)).drop("labels", "score")
    assert_rows(
        result, [reference_phrase_matches(*row) for row in normalize_rows(rows)]
    )


def test_lowercases_only_ascii_letters(spark):
    rows = enumerate(["OK", "é OK", "O\N{KELVIN SIGN}", "CAFé", "CAFÉ"])
    templates = [LicenseTemplate("ok", "ok"), LicenseTemplate("cafe", "café")]
    matches = match_templates(documents(spark, rows), templates)
    assert_rows(matches.select("doc_id", "label"), [(0, "ok"), (1, "ok"), (3, "cafe")])


def test_duplicate_ids_share_labels_but_have_per_row_word_counts(spark):
    result = scan_licenses(
        documents(spark, [(1, "CC BY-NC"), (1, "plain text"), (1, None)])
    )
    assert_rows(
        result.select("n_words", "labels"), [(n, "cc-by-nc") for n in (3, 2, 0)]
    )


def test_plan_avoids_regex_ranges_and_prefilters_before_exploding_blocks(spark):
    plan = get_executed_plan(scan_licenses(documents(spark, [(1, "CC BY-NC")])))
    assert not re.search(r"\\x\w\w-\\x", plan)
    assert re.search(r"Generate inline\(CASE WHEN arrays_overlap\(words", plan)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def make_text(length):
        return " ".join(f"w{int(rng.paretovariate(0.5)) % 40}" for _ in range(length))

    templates = [
        LicenseTemplate("any", make_text(length)) for length in (3, 5, 8, 12, 12)
    ]
    rows = [(doc_id, make_text(rng.randrange(90))) for doc_id in range(60)]
    expected = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        for start in range(0, len(words), 10):
            for template_index, template in enumerate(templates):
                template_words = set(template.words)
                containment = len(
                    template_words & set(words[start : start + 21])
                ) / len(template_words)
                if containment >= threshold:
                    expected.append((doc_id, start, template_index, containment))
    matches = match_templates(
        documents(spark, rows), templates, threshold=threshold, stride=10
    )
    assert expected
    assert_rows(
        matches.select("doc_id", "block_start", "template", "containment"), expected
    )


def test_fuzzy_matches_add_labels_and_duplicate_rows_count_once(spark):
    reworded = (
        "Permission is granted, free of charge, to anyone obtaining a copy; hereby"
    )
    rows = [(1, reworded), (2, "CC BY-NC. All rights reserved"), (3, "a plain text")]
    result = scan_licenses(documents(spark, [*rows, rows[1]]))
    assert_rows(
        result.select("doc_id", "n_base", "base_labels", "labels", "score"),
        [(1, 0, "", "mit", 11 / 13), (3, 0, "", "", 0.0)]
        + [(2, 1, "cc-by-nc", "all-rights-reserved,cc-by-nc", 1.0)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []


@pytest.mark.parametrize(
    "templates", [[], [LicenseTemplate("none", "?")], TEMPLATES * 500]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="templates"):
        match_templates(documents(spark, []), templates)
