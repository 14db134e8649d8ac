"""Secret scans. Every key and password in this file is made up for the test."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from prizeledger.llm import queries, secret_scan
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    write_documents,
    generate_text,
    read_texts,
)


def generate_fake_key(
    seed: int, length: int = 32, alphabet: str = string.ascii_letters + string.digits
):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_expected_base_spans(text: str) -> str:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    spans = [
        (*m.span(), "assign")
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 12
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans))


def test_pattern_matches_use_code_point_offsets(spark, tmp_path):
    texts = [
        None,
        "",
        "😀 PassWord : 'aaaaaaaaaaaa'",
        "token=elevenchars ſecret=aaaaaaaaaaaa",
        f"AKIA{'A' * 13} AKIA{'A' * 14} {'f' * 15} {'f' * 16}",
        "x " * 500_000 + "0" * 16,
    ]
    result_df = queries.document_secrets(spark, write_documents(tmp_path, texts))
    assert collect_by_doc_id(result_df, "n_assign", "n_access", "n_hex", "spans") == {
        0: (0, 0, 0, ""),
        1: (0, 0, 0, ""),
        2: (1, 0, 0, "assign:2:26"),
        3: (0, 0, 0, ""),
        4: (0, 1, 1, "access:18:36,hex:53:69"),
        5: (0, 0, 1, "hex:1000000:1000016"),
    }


def find_novel_strings(spark, texts: list[str], **options) -> list[list[str]]:
    secrets_by_doc = collect_by_doc_id(
        secret_scan.scan_secrets(documents(spark, texts), **options), "secrets"
    )
    return [
        [
            text[span.start : span.end]
            for span in secrets_by_doc[i]
            if span.kind == secret_scan.NOVEL_KIND
        ]
        for i, text in enumerate(texts)
    ]


def test_flags_random_strings_in_sensitive_contexts(spark):
    templates = [
        "Authorization: Bearer {}",
        "db://me:{}@host/x",
        "the signing key is {0} or {0}",
    ]
    keys = [generate_fake_key(i, 20 + i % 30) for i in range(150)]
    texts = [
        f"{generate_text(i, i)}\n{templates[i % 3].format(key)}\n"
        for i, key in enumerate(keys)
    ]
    assert (
        sum(
            key in detected
            for key, detected in zip(keys, find_novel_strings(spark, texts))
        )
        >= 147
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        string.digits + "ABCDEF",
    ],
)
def test_flags_every_key_in_multi_key_documents(spark, alphabet):
    # The keys and log lines are fake test data.
    keys = [generate_fake_key(i, 40, alphabet) for i in range(100)]
    header_lines = [f"Authorization: Bearer {key}" for key in keys]
    log_lines = [
        f"request {generate_fake_key(100 + i, 40, alphabet)} {line}"
        for i, line in enumerate(header_lines)
    ]
    prefixed_keys = [f"zz_demo_4711_{key}" for key in keys]
    texts = [
        header_lines,
        header_lines[:3],
        log_lines,
        [f"signing_key = {key}" for key in prefixed_keys],
    ]
    detected = find_novel_strings(spark, ["\n".join(lines) for lines in texts])
    assert detected == [keys, keys[:3], keys, prefixed_keys]


def test_ignores_identifiers_and_paths_among_keys(spark):
    # The keys are fake test data.
    keys = [generate_fake_key(i, 40) for i in range(20)]
    values = [
        *keys[:10],
        "read_from_the_vault_at_startup",
        "/etc/service/credentials",
        *keys[10:],
    ]
    assert find_novel_strings(
        spark, ["\n".join(f"Bearer {value}" for value in values)]
    ) == [keys]


def test_keyword_applies_to_multiline_and_embedded_values(spark):
    # The keys and URLs are fake test data.
    templates = [
        '"client_secret":\n  "{0}",\n"commit": "{2}"',
        "password: >\r\n  {0}\r\n\r\n  {1}\r\ncommit: {2}",
        'token = (  # rotated\n"{0}"\n"{1}"\n)\ncommit = "{2}"',
        "secrets:\n  mail: {0}\n  store: {1}\ncommit: {2}",
        "export TOKEN=\\\n{0}\necho {2}",
        "https://h.example/api/token/{0}",
        "NOTION=secret_{0}",
        "SHOP=key_{0}",
        "The token for the staging deployment of our billing service is {0}\n{2}",
    ]
    keys = [generate_fake_key(i) for i in range(3)]
    expected = [
        [keys[i] for i in (0, 1) if f"{{{i}}}" in template] for template in templates
    ]
    assert (
        find_novel_strings(spark, [template.format(*keys) for template in templates])
        == expected
    )
    non_secrets = ["replace_with_your_access_token_here", "x" * 24, keys[2]]
    assert find_novel_strings(
        spark, [template.format(*non_secrets) for template in templates]
    ) == [[]] * len(templates)


def test_flags_key_embedded_in_low_entropy_text(spark):
    # Fake test data. A few adjacent words may be included in the key's span; long runs are excluded.
    key = generate_fake_key(0)
    path = "/account/settings/profile/default/configuration/version"
    prefix = "default_application_production_environment_secret_"
    text_pairs = [
        (f"https://h.example/api/token/{key}{path * n}", f"cookie {prefix * n}{key}")
        for n in (1, 5)
    ]
    detected = find_novel_strings(spark, [*text_pairs[0], *text_pairs[1]])
    assert [[key in span for span in spans] for spans in detected[:2]] == [
        [True],
        [True],
    ]
    assert detected[2:] == [[key], [key]]


def test_function_bodies_and_encoded_data_are_not_sensitive_contexts(spark):
    # The random strings are fake test data.
    texts = [
        f"def lookup(key):\n    log()\n    commit = '{generate_fake_key(1)}'",
        f"data:image/png;base64,{generate_fake_key(2)}pWd{generate_fake_key(3)}",
    ]
    assert find_novel_strings(spark, texts) == [[], []]


def test_flags_every_line_of_private_key_block(spark):
    # The blocks are fake test data: random lines, not real keys.
    alphabet = string.ascii_letters + string.digits + "+/"
    body = [*(generate_fake_key(i, 64, alphabet) for i in range(50)), "q7Zx0w=="]

    def make_pem_block(label: str, *headers: str) -> str:
        lines = [f"-----BEGIN {label}-----", *headers, *body, f"-----END {label}-----"]
        return "\n".join([*lines, generate_fake_key(99)])

    texts = [
        make_pem_block("RSA PRIVATE KEY"),
        make_pem_block("PGP PRIVATE KEY BLOCK", "Version: 1", ""),
        "\n".join(["-----BEGIN PRIVATE KEY-----", *body[:5]]),
        make_pem_block("PUBLIC KEY"),
        make_pem_block("CERTIFICATE"),
    ]
    assert find_novel_strings(spark, texts) == [body, body, body[:5], [], []]


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(spark):
    texts = [
        "token = replace_with_your_access_token_here",
        "password: xxxxxxxxxxxxxxxxxxxxxxxx",
        "def zqvortex_jmbk_lookup(): ...\nsecret = zqvortex_jmbk_lookup2()",
        f"commit {generate_fake_key(1)}",
        f"my token\n{generate_fake_key(2)}",
    ]
    assert find_novel_strings(spark, texts) == [[]] * len(texts)


def test_ignores_frequent_corpus_identifiers(spark):
    identifier = "qzxJwvkXqjzbFhgmkVwpq"
    texts = [f"{identifier}() {generate_fake_key(5).lower()}_x1"] * 3 + [
        "rare_name",
        f"cookie {identifier}",
    ]
    frequent_identifiers = secret_scan.find_frequent_identifiers(
        documents(spark, texts)
    )
    assert frequent_identifiers == [identifier]
    assert find_novel_strings(spark, texts[-1:]) == [[identifier]]
    assert find_novel_strings(spark, texts[-1:], identifiers=frequent_identifiers) == [
        []
    ]


def test_ignores_recurring_identifier_regardless_of_frequency_rank(spark, tmp_path):
    # The identifiers and the key are fake test data.
    recurring_name = "qzxJwvkXqjzbFhgmkVwpq"
    rare_name = "vkqZxjwQpfzgKxwqjBzvm"
    key = generate_fake_key(7)
    frequent_names = " ".join(
        f"get_{generate_fake_key(i, 8, string.ascii_lowercase)}" for i in range(2_100)
    )
    rows = [
        *[{"doc_id": 0, "text": frequent_names}] * 9,
        *[
            {"doc_id": doc_id, "text": f"cookie {recurring_name}"}
            for doc_id in (1, 1, None)
        ],
        {"doc_id": 1, "text": f"cookie {rare_name}"},
        {"doc_id": 2, "text": f"cookie {recurring_name} {key} {'0' * 16}"},
        {"doc_id": 3, "text": f"cookie {recurring_name}.{key}"},
        {"doc_id": 4, "text": f"cookie self.{recurring_name}2"},
    ]
    result_df = queries.document_secrets(spark, write_documents(tmp_path, rows))
    assert Counter(map(tuple, result_df.select("doc_id", "spans").collect())) == {
        (0, ""): 9,
        (1, ""): 2,
        (None, ""): 1,
        (1, "novel:7:28"): 1,
        (2, "novel:29:61,hex:62:78"): 1,
        (3, "novel:29:61"): 1,
        (4, ""): 1,
    }


def test_scans_duplicate_rows_and_null_ids(spark):
    rows = [{"doc_id": doc_id, "text": "0" * 16} for doc_id in (1, 1, None)]
    actual = secret_scan.scan_secrets(documents(spark, rows)).collect()
    assert [row.secrets for row in actual] == [[("hex", 0, 16, None)]] * 3


def test_sample_base_spans_match_reference_and_clean_documents_are_not_flagged(
    spark, sample_dir
):
    actual = collect_by_doc_id(
        queries.document_secrets(spark, sample_dir), "base_sha256", "spans"
    )
    for doc_id, text in read_texts(sample_dir).items():
        base_spans, (digest, spans) = find_expected_base_spans(text), actual[doc_id]
        assert digest == hashlib.sha256(base_spans.encode()).hexdigest()
        assert (
            ",".join(span for span in spans.split(",") if "novel" not in span)
            == base_spans
        )
        assert base_spans or not spans
    assert any("novel" in spans for _, spans in actual.values())
