"""The random forest distinguishes credentials from similar non-secret strings. All credentials here are fake."""

import hashlib
import random
import string
from itertools import pairwise

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr

from datalathe.llm.secret_scan import (
    DICTIONARY,
    FEATURES,
    SecretForest,
    fit_secret_forest,
    scan_secrets,
)
from datalathe.llm.starter_findings import starter_findings
from datalathe.operators.classifiers import read_trees
from tests.llm import plain

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
OPAQUE_TOKEN = "q7Zr2LxV9mKd4TbW8nYc3HsJ6pFg1RaE"
FINDING_SCHEMA = (
    "candidate STRING, before STRING, after STRING, path STRING, is_secret BOOLEAN"
)


def test_redacts_credentials_and_preserves_non_secrets(documents, forest):
    key_block = "\n".join(
        [
            "-----BEGIN RSA PRIVATE KEY-----",
            OPAQUE_TOKEN * 2,
            OPAQUE_TOKEN,
            "-----END RSA PRIVATE KEY-----",
        ]
    )
    secrets_by_template = {
        'né😀 token = "{}" and more': HEX_TOKEN,
        "curl -H 'Authorization: Bearer {}'": OPAQUE_TOKEN,
        "mysql://root:{}@db.example/shop": "tR9!vb2Lq",
        "password: {}": "Xk29#mPq7z",
        "I pasted {} by mistake": "ghp_" + OPAQUE_TOKEN,
        "{}\nthanks": key_block,
    }
    non_secrets = [
        f"fixed in commit {HEX_TOKEN}.",
        f'"integrity": "{OPAQUE_TOKEN}"',
        "request 3f2b8c1e-7a4d-4e9b-a1c5-0d6f8e2b7c94 failed",
        "password = ${DB_PASSWORD}",
        "api_key: YOUR_SECRET_KEY_HERE",
        "new AbstractSessionFactoryBean2()",
        "parcel 4920183746501928 is late",
    ]
    texts = [template.format(value) for template, value in secrets_by_template.items()]
    rows = plain.collect_sorted(scan_secrets(documents(texts + non_secrets), forest))
    assert [row.redacted_text for row in rows] == [
        *(template.format("[SECRET]") for template in secrets_by_template),
        *non_secrets,
    ]
    assert all(len(row.findings) == 1 for row in rows)
    for row, (template, value) in zip(rows, secrets_by_template.items()):
        assert (
            row.findings[0][:2]
            == (template.index("{"), template.index("{") + len(value))
            and row.n_secrets == 1
        )


def test_redacts_entire_private_key_in_any_format(documents, forest):
    def make_key_lines(key_type: str = "RSA PRIVATE KEY", *headers: str) -> list[str]:
        return [
            f"-----BEGIN {key_type}-----",
            *headers,
            *[f"{OPAQUE_TOKEN}+/{OPAQUE_TOKEN}"] * 25,
            "q7Zr=",
            f"-----END {key_type}-----",
        ]

    encrypted_key = make_key_lines(
        "EC PRIVATE KEY",
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{HEX_TOKEN[:16]}",
        "",
    )
    secrets_by_template = {
        '{{"private_key": "{}\\n", "id": 7}}': "\\n".join(
            make_key_lines("PRIVATE KEY")
        ),
        'KEY="{}"': "\n".join(make_key_lines()),
        "const key = `{}`;": "\r\n".join(make_key_lines("OPENSSH PRIVATE KEY")),
        'String pem = "{}";': '\\n" +\n    "'.join(make_key_lines()),
        "you wrote:\n> {}\nDon't!": "\n> ".join(make_key_lines()),
        "{}\n": "\n".join(encrypted_key),
        "{} ": "\n".join(
            make_key_lines("PGP PRIVATE KEY BLOCK", "Version: 1 (Linux)", "")
        ),
        "{}\nand the rest was cut off": "\n".join(encrypted_key[:9]),
        "secret: {}...": "\\n".join(make_key_lines()[:4]),
    }
    non_secret = "Keys lie between -----BEGIN RSA PRIVATE KEY----- and -----END RSA PRIVATE KEY----- lines."
    texts = [
        *(template.format(value) for template, value in secrets_by_template.items()),
        non_secret,
    ]
    rows = plain.collect_sorted(scan_secrets(documents(texts), forest))
    assert [row.redacted_text for row in rows] == [
        *(template.format("[SECRET]") for template in secrets_by_template),
        non_secret,
    ]


def test_redacts_entire_value_and_preserves_surrounding_text(documents, forest):
    password = "Xk29#mPq7z"
    secrets_by_template = {
        "'password' => '{}',": password,
        'password := "{}"': password,
        "password        =    {}": password,
        'settings["password"] = "{}"': "Xk2,9;mPq7z",
        "pwd={} ok": "Xk2)9&mPq7z",
        "<password>{}</password>": password,
        "mysql --password {} -u root": password,
        "redis://:{}@cache.example:6379": password,
        "https://api.example/v1?key={}&page=2&sort=name": OPAQUE_TOKEN,
        "connect(token={})": OPAQUE_TOKEN,
        "Authorization: Basic {}": OPAQUE_TOKEN + "==",
    }
    redacted = [template.format("[SECRET]") for template in secrets_by_template]
    texts = [template.format(value) for template, value in secrets_by_template.items()]
    rows = plain.collect_sorted(scan_secrets(documents(texts + redacted), forest))
    assert [row.redacted_text for row in rows] == redacted * 2
    assert [row.n_secrets for row in rows] == [1] * len(texts) + [0] * len(texts)


def test_redacts_short_values_and_values_with_long_key_names(documents, forest):
    # These are fake credentials.
    secrets_by_template = {
        'password = "{}"': "hunter2",
        "pwd={} ok": "x7Kq2",
        "mysql://root:{}@db.example/shop": "k9Z",
        "OAUTH2_CLIENT_SECRET={}": "Xk29fjq7m3",
        '"databaseAdminPassword": "{}"': "hunter2",
        "token: Bearer {}": HEX_TOKEN,
        'key= token="{}"': "Xk29fjq7m3",
    }
    non_secrets = [
        "password = None",
        "sorted(rows, key=abs)",
        "if token == other:",
        "the key: be kind",
        'password = ""',
    ]
    texts = [template.format(value) for template, value in secrets_by_template.items()]
    rows = plain.collect_sorted(scan_secrets(documents(texts + non_secrets), forest))
    assert [row.redacted_text for row in rows] == [
        *(template.format("[SECRET]") for template in secrets_by_template),
        *non_secrets,
    ]


def test_values_of_any_length_are_scored(documents):
    templates = [
        "key={}",
        "password: '{}'",
        "<token>{}</token>",
        "--pwd {} -v",
        "redis://:{}@cache.example",
    ]
    texts = [
        template.format("z" * length)
        for length in (1, 7, 300)
        for template in templates
    ]
    rows = plain.collect_sorted(scan_secrets(documents(texts), SecretForest([1.0])))
    assert [row.redacted_text for row in rows] == [
        template.format("[SECRET]") for template in templates
    ] * 3


def test_regex_does_not_hang_or_overflow_on_long_repetitive_input(documents):
    pem_header = "-----BEGIN PRIVATE KEY-----"
    unmatched = [
        "-" * 300_000,
        "key= " * 60_000,
        f"{pem_header} " * 10_000,
        pem_header + "\\n" * 150_000,
    ]
    matched = [
        "key=" + ")" * 300_000,
        f"{pem_header}\n{OPAQUE_TOKEN}" + " a-b" * 75_000,
        pem_header + f"\n{OPAQUE_TOKEN}" * 10_000,
    ]
    rows = plain.collect_sorted(
        scan_secrets(documents(unmatched + matched), SecretForest([1.0]))
    )
    assert [row.n_secrets for row in rows] == [0] * len(unmatched) + [1] * len(matched)


def test_precision_and_recall_on_holdout_findings(spark, forest):
    holdout_df = starter_findings(spark, 5400).offset(4200)
    docs = holdout_df.select(
        "is_secret", "path", concat("before", "candidate", "after").alias("text")
    )
    rows = scan_secrets(docs, forest, keep=["is_secret"]).collect()
    flagged_labels = [row.is_secret for row in rows if row.n_secrets]
    assert sum(flagged_labels) > 0.95 * len(flagged_labels) and sum(
        flagged_labels
    ) > 0.95 * sum(row.is_secret for row in rows)


def test_forest_learns_safe_paths_from_reviewed_findings(table):
    reviewed = [
        (
            OPAQUE_TOKEN[n % 9 :],
            "key=",
            None,
            "tests/a.py" if n % 2 else "src/a.py",
            n % 2 == 0,
        )
        for n in range(200)
    ]
    custom_forest = fit_secret_forest(
        table([*reviewed, (None,) * 5], FINDING_SCHEMA), max_findings=150
    )
    files = [
        (0, f"key={OPAQUE_TOKEN}", "lib/b.py"),
        (1, f"key={OPAQUE_TOKEN}", "x/tests/b.py"),
    ]
    docs = table(files, "doc_id LONG, text STRING, path STRING")
    probabilities = [
        row.findings[0].probability
        for row in plain.collect_sorted(scan_secrets(docs, custom_forest))
    ]
    assert probabilities[0] > 0.5 > probabilities[1]
    assert fit_secret_forest(table([], FINDING_SCHEMA)) == SecretForest([1.0])


def test_offsets_are_correct_for_thousands_of_findings_in_one_document(documents):
    text = "".join(f"{'é' * (n % 5)} {HEX_TOKEN[: 16 + n % 20]}\n" for n in range(3000))
    findings = scan_secrets(documents([text]), SecretForest([1.0])).first().findings
    assert [text[finding.start : finding.end] for finding in findings] == [
        HEX_TOKEN[: 16 + n % 20] for n in range(3000)
    ]


def test_scan_plan_has_no_shuffle_or_python_udf(spark, small_tables, forest, capsys):
    scan_secrets(
        spark.read.parquet(f"{small_tables}/documents.parquet"), forest
    ).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "UDF", "Exchange")
    )


def test_matches_key_names_as_whole_words_and_quoted_values_in_full(documents, forest):
    secrets_by_template = {
        "DB_PASS={}": "Xk29fjq7m3",
        "smtpPass: {}": "Xk29fjq7m3",
        "apikey={}": "Xk29fjq7m3",
        'password = "{}" # old': "Xk29fjq7 m3Zp81",
        'key: "use {} to log in"': "ghp_" + OPAQUE_TOKEN,
    }
    non_secrets = [
        "Turkey: 85million people",
        "The secret: 30g of butter.",
        '<li key="row12">',
        "compass: N45E",
    ]
    non_secrets += ['password = "Enter your password"', "a day pass: 12km from here"]
    texts = [template.format(value) for template, value in secrets_by_template.items()]
    rows = plain.collect_sorted(scan_secrets(documents(texts + non_secrets), forest))
    assert [row.redacted_text for row in rows] == [
        *(template.format("[SECRET]") for template in secrets_by_template),
        *non_secrets,
    ]


def test_forest_sql_matches_fitted_model_probabilities(spark):
    training_df = spark.range(300).selectExpr(
        "array(sin(id), cos(3 * id), id % 7) AS x", "double(sin(id) > id % 3 / 3) label"
    )
    training_df = training_df.withColumn("features", array_to_vector("x"))
    model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=0).fit(training_df)
    sql_probability = expr(SecretForest(read_trees(spark, model)).as_sql("x"))
    assert (
        model.transform(training_df)
        .agg(F.max(F.abs(vector_to_array("probability")[1] - sql_probability)))
        .first()[0]
        < 1e-12
    )


def test_candidate_features_match_reference(table):
    rng = random.Random(0)
    parts = [*"aaBfZ0079_-/", "user", "Password", "test"]
    candidates = ["".join(rng.choices(parts, k=length % 14)) for length in range(200)]

    def compute_features(candidate: str) -> dict[str, float]:
        pairs, remaining, covered_chars = (
            list(pairwise(candidate)),
            candidate.lower(),
            0,
        )
        while remaining:
            match_length = max(
                (len(word) for word in DICTIONARY if remaining.startswith(word)),
                default=0,
            )
            remaining, covered_chars = (
                remaining[match_length or 1 :],
                covered_chars + match_length,
            )
        counts = {
            "digit_share": sum(char.isdigit() for char in candidate),
            "hex_share": sum(char in string.hexdigits for char in candidate),
            "case_transitions": sum(
                (a + b).isalpha() and a.isupper() != b.isupper() for a, b in pairs
            ),
            "digit_transitions": sum(
                (a + b).isalnum() and a.isdigit() != b.isdigit() for a, b in pairs
            ),
            "sign_transitions": sum(a.isalnum() != b.isalnum() for a, b in pairs),
            "repeats": sum(a == b for a, b in pairs),
            "dictionary_coverage": covered_chars if candidate else 1,
        }
        return {"length": len(candidate)} | {
            name: count / (len(candidate) or 1) for name, count in counts.items()
        }

    findings_df = table(
        [(candidate,) for candidate in candidates], "candidate STRING"
    ).selectExpr("struct(*) AS f")
    for candidate, *values in findings_df.selectExpr(
        "f.candidate", *(FEATURES[name] for name in compute_features(""))
    ).collect():
        assert values == pytest.approx(list(compute_features(candidate).values()))
