"""Tests for licence scanning. The modified licence notices are synthetic."""

import re

import pytest

from pricewatch.llm.licenses import TEMPLATES, WORD, Template, scan_licenses
from pricewatch.llm.queries import license_labels
from tests.llm.samples import by_id, documents, with_edge_case_rows
from tests.support import InputTables, assert_rows_equal, collect_rows

MIT_LICENSE_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"


def base_summary(text):
    words = re.findall(WORD, text.encode().lower().decode())
    phrases = {
        template.label: template.text.split() for template in TEMPLATES if template.base
    }
    matches = [
        (n, label)
        for n in range(len(words))
        for label, phrase in phrases.items()
        if words[n : n + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_span_matching_tolerates_small_edits_but_not_large_gaps(spark):
    cases = {
        f"Intro. {MIT_LICENSE_GRANT} documentation files.": [(1, 20, "mit", 1.0)],
        f"{MIT_LICENSE_GRANT.replace('any person', 'any natural or legal person')} documentation files": [
            (0, 22, "mit", 20 / 23)
        ],
        f"{MIT_LICENSE_GRANT.replace('free of charge, ', '')} documentation files": [
            (0, 16, "mit", 17 / 20)
        ],
        f"{MIT_LICENSE_GRANT.replace('person', 'company')} documentation files": [
            (0, 19, "mit", 19 / 20)
        ],
        MIT_LICENSE_GRANT.replace("to any", "filler " * 40 + "to any"): [],
        "under the MIT License, under the MIT License": [
            (0, 3, "mit", 1.0),
            (4, 7, "mit", 1.0),
        ],
        "CC BY-NC": [(0, 1, "cc-by", 1.0), (0, 2, "cc-by-nc", 1.0)],
        "all rights are reserved under the MIT dome": [],
    }
    scanned = sorted(
        collect_rows(scan_licenses(documents(spark, enumerate(cases)))),
        key=lambda row: row["doc_id"],
    )
    actual = [
        [
            (s["first_word"], s["last_word"], s["label"], s["score"])
            for s in row["spans"]
        ]
        for row in scanned
    ]
    assert actual == list(cases.values())


def test_base_phrases_match_brute_force_search(spark, data_root, tmp_path):
    texts = [row["text"] for row in InputTables(data_root / "sf0.001")["documents"]]
    texts += [
        "cc by CC_BY cc cc by",
        "cc",
        "écc by",
        "cc\xa0by",
        "All\nrights--reserved",
        "?!",
    ]
    texts.append("x " * 200_000 + "cc by")
    rows = with_edge_case_rows(["general public license; cc by", *texts])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labelled = collect_rows(license_labels(spark, str(tmp_path)))
    expected = [(doc_id, *base_summary(text)) for doc_id, text in by_id(rows).items()]
    assert sorted(tuple(row.values())[:6] for row in labelled) == expected
    for row in labelled:
        assert {*row["base_labels"].split(",")} <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_empty_table_and_empty_template(spark):
    assert_rows_equal(scan_licenses(documents(spark, [])), [])
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(documents(spark, []), [Template("none", "--")])
