"""Secret scanning and redaction tests. All credentials here are fake."""

from __future__ import annotations

import hashlib

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows
from tillwright.llm.queries import secret_scan_query
from tillwright.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets

HEX_SECRET = "9f3a1c77e04b52d8a6c1f09b3e5d7a24"
AWS_ACCESS_KEY = "AKIA" + "7Q2ZM4XK9TB3WN5R"
OPAQUE_TOKEN = "zq_8Kd2Lm9Xv4Tn7Bw1Rs5Hy3Jc6Pf"


def findings_by_id(spark, rows, **ownership_options):
    return {
        row.doc_id: row.findings
        for row in scan_secrets(
            documents(spark, rows), OwnershipConfig(**ownership_options)
        ).collect()
    }


def test_spans_locate_secret_values_by_code_point_offset(spark):
    cases = {
        f'😀é TOKEN" : "{HEX_SECRET}"': [("assign", HEX_SECRET), ("hex", HEX_SECRET)],
        "passwd=abcde and ApiKey = 'abcdef'": [("assign", "abcdef")],
        # The first match is too short to report, but it consumes the second keyword.
        "token: token: abcdefg": [],
        "to\N{KELVIN SIGN}en=abcdefg and token\t=abcdefg": [],
        f"{AWS_ACCESS_KEY[:-1]} x{AWS_ACCESS_KEY}.": [("access", AWS_ACCESS_KEY)],
        f"{HEX_SECRET[:23]} {HEX_SECRET[:24]}": [("hex", HEX_SECRET[:24])],
        f"{generate_text(50_000, 1)} secret=at.the.end": [("assign", "at.the.end")],
        f"{OPAQUE_TOKEN} db://app:h7Kq2mZx9w@host {'Long' * 9}": [
            ("opaque", OPAQUE_TOKEN),
            ("url", "h7Kq2mZx9w"),
        ],
    }
    findings = findings_by_id(spark, list(enumerate(cases)))
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in findings[doc_id]
        ] == expected


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    cases = {
        f'😀é TOKEN" : "{HEX_SECRET}"': "assign:3:45,hex:13:45",
        "passwd=abcde and ApiKey = 'abcdef'": "assign:17:33",
        f"secret={AWS_ACCESS_KEY}": "assign:0:27,access:7:27",
        f"{HEX_SECRET}api_key=abcdef": "hex:0:33,assign:32:46",
        "token: token: abcdefg": "",
        None: "",
    }
    documents(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = secret_scan_query(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, expected_spans in zip(report, cases.values(), strict=True):
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("opaque")
            )
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        ]


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    multi_owner_rows = [
        (n, f"see {HEX_SECRET} and {OPAQUE_TOKEN}", f"owner {n % 3}") for n in range(5)
    ]
    single_owner_rows = [
        (n, f"see {AWS_ACCESS_KEY} and {OPAQUE_TOKEN[::-1]}", "owner 0")
        for n in range(10, 400)
    ]
    findings = findings_by_id(
        spark,
        [
            *multi_owner_rows,
            *multi_owner_rows,
            *single_owner_rows,
            (500, "password=letmein", None),
        ],
    )
    actual = {
        n: [
            (span.kind, span.status, span.repositories, span.owners)
            for span in findings[n]
        ]
        for n in (0, 10, 500)
    }
    assert actual == {
        0: [("hex", "example", 5, 3)],
        10: [("access", "live", 390, 1), ("opaque", "live", 390, 1)],
        500: [("assign", "weak", 1, 1)],
    }


def test_counts_distinct_repositories(spark):
    findings = findings_by_id(
        spark,
        [(n, HEX_SECRET, f"owner {n % 3}") for n in range(30)],
        repository="source",
    )
    assert [(span.status, span.repositories) for span in findings[0]] == [("live", 3)]


def test_redaction_replaces_only_secret_values(spark):
    def make_rows(assigned_secret, bare_secret):
        return [
            *make_edge_case_rows(),
            *[(None, f'é token="{assigned_secret}" {bare_secret}!', None)] * 2,
            (1, "secret=tiny", "a"),
        ]

    redacted_df = redact_secrets(documents(spark, make_rows(HEX_SECRET, OPAQUE_TOKEN)))
    assert_same_rows(redacted_df, documents(spark, make_rows("<SECRET>", "<SECRET>")))
    assert_same_rows(
        scan_secrets(redacted_df), [(row[0], []) for row in make_rows("", "")]
    )


def test_empty_input(spark):
    assert (
        scan_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )
