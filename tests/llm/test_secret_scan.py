"""Tests for detecting and redacting plaintext and encoded secrets. All credentials are fake."""

from __future__ import annotations

import base64
import bz2
import gzip
import json
import lzma
import zlib
from functools import reduce
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from quotemill.llm import layers
from quotemill.llm.queries import secret_spans
from quotemill.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.helpers import rows
from tests.llm import brute_force, corpus

SECRET = "password=not-a-real-one"


def encode_base64(data):
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "html": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": lambda text: encode_base64(text.encode()),
    "base64/gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "base64/zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "base64/bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "base64/xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
}


def scan_secrets_with_spark(spark, texts):
    results = find_secrets(corpus.documents(spark, texts)).sort("doc_id").collect()
    return [row.secrets for row in results]


def test_detects_plaintext_secrets_in_random_and_edge_case_texts(spark):
    fragments = ["TOKEN", "to\u212aen", "api_key", "passwd", "=", ": ", '"', "AKIA"]
    fragments += ["0A" * 4, "ab12" * 3]
    rng = Random(1)
    texts = ["".join(rng.choices([*fragments, "😀", "\n"], k=30)) for _ in range(400)]
    texts += [*corpus.EDGE_CASE_TEXTS, f"{corpus.make_long_text()} {SECRET}"]
    results = scan_secrets_with_spark(spark, texts)
    plaintext_spans = [
        [finding[:3] for finding in findings if not finding.encodings]
        for findings in results
    ]
    assert plaintext_spans == list(map(brute_force.plain_secrets, texts))
    assert [list(map(tuple, findings)) for findings in results] == [
        scan(text or "") for text in texts
    ]


def test_triple_encoded_secrets_map_to_source_spans(spark):
    chains = list(product(ENCODERS, repeat=3))
    # xz stores incompressible data verbatim, so pad the secret to make the innermost layer compress.
    payload = SECRET + "-x" * 40
    encoded_texts = [
        reduce(lambda text, name: ENCODERS[name](text), chain[::-1], payload)
        for chain in chains
    ]
    results = scan_secrets_with_spark(
        spark, [f"é {text} end" for text in encoded_texts]
    )
    for encodings, text, findings in zip(chains, encoded_texts, results):
        (assignment,) = (finding for finding in findings if finding.kind == "assign")
        assert (assignment.start, assignment.end) == (2, 2 + len(text))
        assert assignment.encodings.replace("xz/", "") == "/".join(encodings).replace(
            "xz/", ""
        )


@pytest.mark.parametrize(
    "hidden",
    [
        "pass\u200bword\uff1dabcdefg",
        "token&" + "amp;" * 30 + "#61;abcdefg",
        r"token\": \"abcdefg",
        "https://example.test/a/" + encode_base64(f"a b {SECRET}".encode()),
        encode_base64(SECRET.encode("utf-16-le")),
        base64.encodebytes(f"{'x' * 50} {SECRET}".encode()).decode(),
        encode_base64(
            gzip.compress(b"first member") + gzip.compress(SECRET.encode())[:-8]
        ),
    ],
    ids=[
        "wide",
        "deep",
        "quoted",
        "unaligned",
        "utf-16",
        "wrapped",
        "second member cut off",
    ],
)
def test_detects_obfuscated_secrets(spark, hidden):
    assert brute_force.plain_secrets(hidden) == []
    assert [
        finding.kind for finding in scan_secrets_with_spark(spark, [hidden])[0]
    ] == ["assign"]


def test_detects_secret_in_line_wrapped_base64_inside_json_string():
    encoded = json.dumps(base64.encodebytes(f"{'x' * 50} {SECRET}".encode()).decode())
    assert [(finding.kind, finding.encodings) for finding in scan(encoded)] == [
        ("assign", "unicode/base64")
    ]


def test_decodes_deeply_nested_escapes_in_long_text_without_false_positives():
    clean, escaped_equals = corpus.prose(1, 2_000), "&" + "amp;" * 300 + "#61;"
    assert scan(f"{clean} {escaped_equals} {clean}") == []
    encoded = f"token   {escaped_equals}   abcdefg"
    (finding,) = scan(f"{clean} {encoded} {clean}")
    assert finding[:3] == ("assign", len(clean) + 1, len(clean) + 1 + len(encoded))


def test_context_window_scan_matches_full_text_scan(monkeypatch):
    rng = Random(3)
    escapers = [ENCODERS[name] for name in ("url", "unicode", "html")]

    def escape_randomly(text):
        return "".join(
            rng.choice(escapers)(c) if rng.random() < 0.01 else c for c in text
        )

    parts = [corpus.prose(4, 3), 'token" = "abcdefg', encode_base64(SECRET.encode())]
    texts = [
        escape_randomly(escape_randomly(" ".join(rng.choices(parts, k=12))))
        for _ in range(100)
    ]
    windowed_results = list(map(scan, texts))
    monkeypatch.setattr(layers, "CONTEXT_WORDS", 10**6)
    for actual, expected in zip(windowed_results, map(scan, texts)):
        assert [finding[:5] for finding in actual] == [
            finding[:5] for finding in expected
        ]


def test_encoded_clean_text_has_no_findings():
    assert [scan(encode(corpus.prose(1))) for encode in ENCODERS.values()] == [
        []
    ] * len(ENCODERS)


def test_reports_decompression_bomb_and_continues_scanning():
    bomb = encode_base64(gzip.compress(gzip.compress(b" " * 50_000_000)))
    findings = scan(f"{bomb} {ENCODERS['base64/gzip'](ENCODERS['base64'](SECRET))}")
    assert [finding.kind for finding in findings] == ["opaque", "assign"]
    assert findings[0][1:3] == (0, len(bomb))


def test_scan_terminates_on_cyclic_encodings(monkeypatch):
    def reverse_content(layer, _):
        yield layer.inner(layer.content[::-1], (0, len(layer.content)), "mirror")

    monkeypatch.setattr(layers, "unwrap", reverse_content)
    assert [(finding.kind, finding.encodings) for finding in scan(SECRET[::-1])] == [
        ("assign", "mirror")
    ]


def test_redaction_masks_only_secrets(spark):
    expected_by_input = {
        f'é token = "{"ab12" * 8}" and AKIA{"X" * 16}.': 'é token = "[REDACTED]" and [REDACTED].',
        f"q?token%3Dabc%64efg&x {ENCODERS['base64'](SECRET)}": "q?token%3D[REDACTED]&x [REDACTED]",
        "token = short": "token = short",
        "": "",
        None: None,
    }
    redacted_df = redact_secrets(corpus.documents(spark, expected_by_input))
    assert rows(redacted_df) == list(enumerate(expected_by_input.values()))
    assert rows(find_secrets(redacted_df).filter("size(secrets) > 0")) == []


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs_df = corpus.with_extra_columns(
        corpus.make_documents_df(spark, [(None, SECRET)] * 2), "secrets"
    )
    assert rows(find_secrets(docs_df), "secrets.kind") == [(["assign"],)] * 2
    assert (
        rows(redact_secrets(docs_df))
        == [(None, "password=[REDACTED]", "extra", "extra")] * 2
    )
    assert (
        rows(find_secrets(docs_df.limit(0)))
        == rows(redact_secrets(docs_df.limit(0)))
        == []
    )


def test_secret_spans_match_brute_force_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in corpus.read_sample_texts(sample_dir).items():
        findings = brute_force.plain_secrets(text)
        counts = (
            [finding[0] for finding in findings].count(kind)
            for kind in ("assign", "access", "hex")
        )
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest(), spans))
    assert rows(secret_spans(spark, sample_dir)) == expected
