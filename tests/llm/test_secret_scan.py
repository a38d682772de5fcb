"""Tests for secret detection in code and configuration. All credentials here are fake."""

import re
import time
from hashlib import sha256

import pyarrow as pa
import pytest

from feedloom.llm.jobs import run_secret_scan
from feedloom.llm.secret_scan import (
    find_secrets,
    scan_texts,
    name_sensitivity,
    redact_secrets,
)
from tests.llm.samples import EDGE_CASE_ROWS

HEX = "0123456789abcdef01234567"


def scan_text(text: str) -> list[tuple[str, str]]:
    (findings,) = scan_texts(pa.array([text]))
    return [(finding.kind, text[finding.start : finding.end]) for finding in findings]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 PassWord' = 'abc123'", [("assign", "abc123")]),
        ("token=abc12 apikey:token=x1234", [("assign", "token=x1234")]),
        (f"secret: {HEX}", [("assign", HEX), ("hex", HEX)]),
        (f"{HEX[:-1]} x{HEX}0G", [("hex", HEX + "0")]),
        (f"AKIA{'B' * 15} xAKIA{'7' * 17}z", [("access", f"AKIA{'7' * 17}")]),
        ("toKen=abcdefgh", []),
    ],
)
def test_detects_secret_patterns(text, expected):
    assert scan_text(text) == expected


@pytest.mark.parametrize(
    "text, literals",
    [
        ('db_pwd: str = "h!x9#Qr2"', ["h!x9#Qr2"]),
        ("const signingKey = `q8$Lm!2zz`;", ["q8$Lm!2zz"]),
        ('clientSecretValue := "9f!Kd0#aa"', ["9f!Kd0#aa"]),
        ("{'auth' => 'Zx81!!kqp', 'user' => 'Zx81!!kqp'}", ["Zx81!!kqp"]),
        ("db:\n  host: db01.internal\n  passphrase: n0t-4-r3al-1\n", ["n0t-4-r3al-1"]),
        ("run --db-pass=Qw3rty!9 --port=5432", ["Qw3rty!9"]),
        ('env["SMTP_PASS"] = "m41l!box"', ["m41l!box"]),
        ("<password>h!x9#Qr2</password>", ["h!x9#Qr2"]),
        ('<add key="DbPassword" value="h!x9#Qr2"/>', ["h!x9#Qr2"]),
        ("- name: DB_PASSWORD\n  value: h!x9#Qr2", ["h!x9#Qr2"]),
        ('pwd = os.getenv("DB_PWD", "f4ll!back")', ["f4ll!back"]),
        (
            'a = "h!x9"\nb = a + "#Qr2"\nother = "zz!9#Qr2"\nself.pwd = b',
            ["h!x9", "#Qr2"],
        ),
        ("X='h!x9#Qr2'\nexport PASSWD=${X}", ["h!x9#Qr2"]),
        ('def login(): send(pwd=LATER)\nLATER = "h!x9#Qr2"', ["h!x9#Qr2"]),
        ('x = "0ld!v4lue"\nx = "n3w!v4lue"\npwd = x', ["n3w!v4lue"]),
        ('url = "host=db;Pwd=h!x9#Qr2;ssl=on"', ["h!x9#Qr2"]),
    ],
)
def test_detects_literals_that_flow_to_sensitive_names(text, literals):
    assert scan_text(text) == [("literal", literal) for literal in literals]


@pytest.mark.parametrize(
    "text",
    [
        'password_file = "/etc/app/pw.txt"',
        'public_key = "h!x9#Qr2zz"',
        'pwd = "${DB_PWD}"',
        'pwd = "<your password>"',
        'pwd = "********"',
        "pwd = read_password()",
        'if pwd == "h!x9#Qr2"',
        "a = b\nb = a\npwd = a",
        "The key: everything depends on the author: Someone.",
        'monkey = "b4n4n4!!"',
    ],
)
def test_benign_text_has_no_findings(text):
    assert scan_text(text) == []


def test_name_sensitivity_splits_identifiers_into_words():
    names = [
        "AWS_SECRET_ACCESS_KEY",
        "authToken",
        "db-pass",
        "cache.key",
        "tokenizer",
        "42",
    ]
    assert [name_sensitivity(name) for name in names] == [1.0, 0.9, 0.7, 0.55, 0.0, 0.0]


@pytest.mark.parametrize(
    "unit", ["a=", 'a="', "a", "-", "a: ", "pwd=x+", "<a>", " ", 'a="""']
)
def test_repetitive_texts_take_linear_time(unit):
    start_time = time.process_time()
    scan_text("x=" + unit * 30_000)
    assert time.process_time() - start_time < 5


def test_redacts_only_secrets_and_preserves_edge_case_rows(docs_of):
    filler = "plain " * 50_000
    secret_rows = [
        (20, f"{filler}password='abc123!!x' {HEX}"),
        *[(21, f"token={HEX}.")] * 2,
    ]
    redacted_rows = [
        (20, f"{filler}password='[SECRET]' [SECRET]"),
        *[(21, "token=[SECRET]")] * 2,
    ]
    docs = docs_of(EDGE_CASE_ROWS + secret_rows)
    assert (
        redact_secrets(docs).collect()
        == docs_of(EDGE_CASE_ROWS + redacted_rows).collect()
    )
    counts = [len(row.score) for row in find_secrets(docs, output="score").collect()]
    assert counts == [0] * len(EDGE_CASE_ROWS) + [3, 2, 2]
    assert find_secrets(docs_of([])).collect() == []


def test_reports_full_match_spans_sorted_by_start_offset(spark, docs_of, tmp_path):
    texts = [f"😀 secret: {HEX}", "pwd = 'token=Zx81kqp!'", "token=abc12", None]
    docs_of(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(run_secret_scan(spark, str(tmp_path)).collect())
    base_spans = ["assign:2:34,hex:10:34", "assign:7:20", "", ""]
    assert [row.spans for row in rows] == [
        base_spans[0],
        f"{base_spans[1]},literal:7:21,literal:13:21",
        "",
        "",
    ]
    assert [row.base_sha256 for row in rows] == [
        sha256(s.encode()).hexdigest() for s in base_spans
    ]
    assert [row[1:4] for row in rows] == [(1, 0, 1), (1, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_corpus_spans_match_reference_regexes(spark, sample_dir, sample_texts):
    assign_pattern = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = {
        "assign": (assign_pattern, 6),
        "access": ("()(AKIA[A-Z0-9]+)", 20),
        "hex": ("()([0-9a-f]+)", 24),
    }
    rows = run_secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and sum(row.n_assign for row in rows)
    for row in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, sample_texts[row.doc_id], re.ASCII)
            if len(match[2]) >= min_length
        ]
        expected = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(row.spans.split(","))
        assert [row[f"n_{kind}"] for kind in rules] == [
            sum(k in s for s in spans) for k in rules
        ]
