"""All credentials in these tests are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    prose,
    to_tuples,
    write_corpus,
)
from tideledger.llm.queries import scan_secrets
from tideledger.llm.secret_scan import scan_text, redact_secrets


def literals(text):
    return [
        (match.name, text[match.start : match.end])
        for match in scan_text(text)
        if match.kind == "literal"
    ]


def reference_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("db_pass = 'x!9 Tq#4'", [("db_pass", "x!9 Tq#4")]),
        ('const signingKey: string = "k3!vv#9q";', [("signingKey", "k3!vv#9q")]),
        ('{"user": "annlee", "pwd": "n0t\\"real!"}', [("pwd", 'n0t\\"real!')]),
        ("$c = ['passphrase' => 'red fox jumps'];", [("passphrase", "red fox jumps")]),
        ('conf["client.secret"] = `zz!made!up`', [("client.secret", "zz!made!up")]),
        ("export DB_PWD=p@ss!w0rd # local\nPORT=808080", [("DB_PWD", "p@ss!w0rd")]),
        (
            "db:\n  host: db.example\n  credentials: n0t!real\n",
            [("credentials", "n0t!real")],
        ),
        ("<config><password>n0t!real</password></config>", [("password", "n0t!real")]),
        ('dsn = "Server=db;Uid=ann;Pwd=n0t!real;"', [("Pwd", "n0t!real")]),
        ('a = "n0t!real"\nb = a\nself.password = b', [("self.password", "n0t!real")]),
        (
            'left = "ab!3"\nright = "c#9z"\napiKey = left + "-" + right',
            [("apiKey", s) for s in ("ab!3", "c#9z", "-")],
        ),
        ('X=n0t!real\nAUTH_TOKEN="${X}"', [("AUTH_TOKEN", "n0t!real")]),
        ('a = "first!one"\na = "second!one"\npwd = a', [("pwd", "second!one")]),
        (
            'key = "Zq8!rT2#mW5$xK9@bN4%"\nkey = "colour"',
            [("key", "Zq8!rT2#mW5$xK9@bN4%")],
        ),
        (
            'pem = """made "up"\nk3y!"""\nprivate_key = pem',
            [("private_key", 'made "up"\nk3y!')],
        ),
        (
            'pwd = (\n  "ab!3"\n  "c#9z"\n)\n"unrelated"',
            [("pwd", "ab!3"), ("pwd", "c#9z")],
        ),
        (
            "tls:\n  psk: |-\r\n    ab!3\r\n\n    c#9z\n  host: db.example",
            [("psk", "ab!3"), ("psk", "c#9z")],
        ),
        ('pwd = os.environ.get("DB_LOGIN", "n0t!real")', [("pwd", "n0t!real")]),
        ('const pwd = process.env.DB_LOGIN || "n0t!real";', [("pwd", "n0t!real")]),
    ],
)
def test_detects_literals_propagated_to_sensitive_names(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "n0t!real"',
        'password_file = "/etc/app/pw!"',
        'pwd = "<fill in>"\npwd = "********"\npwd = "${FROM_VAULT}"\npwd = "change_me"\npwd = ""',
        'pwd = read_input("Type it here")',
        'pwd = os.getenv("DATABASE_LOGIN")',
        "pwd: |\nhost: db.example",
        'pwd = """never closed\nand so no string',
        'if pwd == "n0t!real": pass',
        "The secret: nobody knows, and that's the point.",
        'tokenizer = "whitespace!"\nbypass = "something!"',
    ],
)
def test_ignores_non_secret_assignments(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    ("name", "value", "is_secret"),
    [
        pytest.param("pwd", "*" * 300 + "n0t!real", True, id="after a run"),
        pytest.param(
            "pwd", "*" * 300 + "n0t!real" + "*" * 300, True, id="inside a run"
        ),
        pytest.param("pwd", "[" + "x!" * 127 + "]n0t!real", True, id="after brackets"),
        pytest.param(
            "key", "*" * 300 + "Zq8!rT2#mW5@xK9" + "*" * 300, True, id="weak name"
        ),
        pytest.param("pwd", "*" * 1_000, False, id="only a run"),
        pytest.param("pwd", "<" + "fill in " * 100 + ">", False, id="only brackets"),
    ],
)
def test_classifies_long_values_without_truncation(name, value, is_secret):
    for text in (f'{name} = "{value}"', f'a = "{value}"\n{name} = a'):
        assert literals(text) == [(name, value)] * is_secret
    halves = value[: len(value) // 2], value[len(value) // 2 :]
    concat_source = f'a = "{halves[0]}"\nb = "{halves[1]}"\n{name} = a + b'
    assert literals(concat_source) == [(name, half) for half in halves] * is_secret


def test_scan_scales_to_exponential_concatenation_and_long_lines():
    exponential_source = (
        'v0 = "n0t!real"\n'
        + "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(500))
        + "pwd = v500"
    )
    assert literals(exponential_source) == [("pwd", "n0t!real")]
    assert (
        literals("x" * 200_000 + " " + "a=" * 20_000 + "<a>" * 20_000 + " -" * 20_000)
        == []
    )
    assert literals(" a: |\n" * 20_000 + 'a = """' * 20_001 + "a = (\n" * 20_000) == []


def test_scan_secrets_matches_reference_patterns(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "Secret'",
        " ",
        "=",
        ": ",
        '"',
        "short",
        "é😀",
        "\n",
    ]
    fragments += ["AKIA", "ABCD1234", "0f" * 8, "AKIAABCD", "token="]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, f'{prose(1, 60_000)} token = "{"ab" * 20}"']
    rows = sorted(
        to_tuples(
            scan_secrets(spark, write_corpus(tmp_path, documents=enumerate(texts)))
        )
    )
    for text, (_, *counts, digest, spans, literal_count) in zip(
        texts, rows, strict=True
    ):
        expected = reference_pattern_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and "literal" not in span
        ] == formatted_spans
        assert spans.count("literal") == literal_count
    assert all(sum(row[column] for row in rows) > 5 for column in (1, 2, 3))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert to_tuples(scan_secrets(spark, write_corpus(tmp_path))) == []


def test_redacts_all_secrets_and_preserves_other_text(spark):
    text = f'é😀 token = "{"ab" * 20}" and AKIA{"Q7" * 8}.\nx = "n0t!real"\npwd = x'
    redacted = evaluate_column(spark, [text, *EDGE_CASE_TEXTS], redact_secrets("text"))
    assert (
        redacted[0] == 'é😀 token = "[SECRET]" and [SECRET].\nx = "[SECRET]"\npwd = x'
    )
    assert scan_text(redacted[0]) == []
    assert redacted[1:] == [
        "[SECRET]" if text == "a" * 3_000 else text for text in EDGE_CASE_TEXTS
    ]
