from __future__ import annotations

import pytest

from propensa.llm import queries
from propensa.llm.license_templates import BSD, BSD_THIRD_CLAUSE, MIT, TEMPLATES
from propensa.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def findings(spark, texts) -> list[list]:
    return [
        matches
        for _, matches in rows(scan_licenses(documents(spark, enumerate(texts))))
    ]


def test_detects_every_template_embedded_in_text(spark):
    prefix = f"😀 {generate_text(1, 300)} "
    suffix = f" {generate_text(2, 300)}"
    texts = [prefix + template.upper() + suffix for _, template in TEMPLATES]
    for (license_id, template), text, matches in zip(
        TEMPLATES, texts, findings(spark, texts)
    ):
        assert [(match.license, match.wording) for match in matches] == [
            (license_id, "exact")
        ]
        assert text[matches[0].start : matches[0].end] == template.upper().rstrip("./")
        assert matches[0].saving > 0.8


def test_reports_differences_from_template(spark):
    # These license texts are altered on purpose.
    renamed = BSD.format(
        third_clause=BSD_THIRD_CLAUSE.replace("the copyright holder", "Acme")
    )
    commented = "\n".join(f" * {line}" for line in renamed.split("\n"))
    restricted = MIT.replace("rights to use,", "rights to non-commercial use,")
    (variant,), (altered,) = findings(
        spark, [commented, f"Copyright 2020 Acme\n\n{restricted}"]
    )
    assert (variant.license, variant.wording) == ("BSD-3-Clause", "variant")
    assert variant.differences == [("the copyright holder", "acme")]
    assert (altered.license, altered.wording) == ("MIT", "altered")
    assert altered.differences == [("", "non commercial")]


def test_handles_edge_cases_and_near_misses(spark):
    notice = "Released under the MIT Licence."
    cases = [
        *((0, text, []) for text in EDGE_CASE_TEXTS),
        (1, "This is not licensed under the MIT License.", []),
        (2, "Released under the XYZ License. My driving license has new terms.", []),
        (3, "Licensed under the Apache License, Version 1.1.", []),
        (None, f"All rights reserved. {notice}", ["All-Rights-Reserved", "MIT"]),
        (4, notice, ["MIT"]),
        (4, notice, ["MIT"]),
        (5, f"{generate_text(0, 200_000)} {notice}", ["MIT"]),
    ]
    result_df = scan_licenses(documents(spark, [case[:2] for case in cases]))
    assert_same_rows(
        rows(result_df.select("doc_id", "licenses.license")),
        [case[::2] for case in cases],
    )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_scan_detects_notices_in_sample_data(spark, data_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    texts = rows(queries.read_corpus(spark, data_dir).select("doc_id", "text"))
    expected = [
        (doc_id, ",".join(spdx for spdx, notice in notices.items() if notice in text))
        for doc_id, text in texts
    ]
    assert (
        rows(queries.license_scan(spark, data_dir).select("doc_id", "license_ids"))
        == expected
    )


def test_rejects_template_without_cue_keyword(spark):
    with pytest.raises(ValueError, match="Beer"):
        scan_licenses(documents(spark, []), [("Beer", "buy me a drink")])
