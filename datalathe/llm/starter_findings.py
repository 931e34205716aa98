"""Synthetic labelled findings for bootstrapping the secret classifier until findings from the target corpus are reviewed.

Every value is generated from a hash of its row ID. None is a real credential.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    initcap,
    inline,
    left,
    lit,
    md5,
    regexp_replace,
    repeat,
    reverse,
    right,
    rpad,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    upper,
    when,
)

from datalathe.functions.columns import array_literal
from datalathe.functions.hashing import random_bucket
from datalathe.llm.secret_scan import DICTIONARY

# Contexts that precede a candidate value.
KEY_CONTEXTS = [
    'token = "',
    "api_key: ",
    "SECRET_KEY=",
    '"access_token": "',
    "Authorization: Bearer ",
    "the token is ",
]
KEY_CONTEXTS += [
    "client_secret='",
    "?key=",
    'TOKEN = "',
    "secret ",
    "Authorization: Basic ",
    "--token ",
    "<apiKey>",
]
PASSWORD_CONTEXTS = [
    "password: ",
    'password = "',
    "DB_PASSWORD=",
    "pwd=",
    "postgres://admin:",
    "redis://:",
]
PASSWORD_CONTEXTS += ["'password' => '", "<password>", "--password ", "DB_PASS="]
QUOTED_CONTEXTS = ['password = "', "passphrase: '", 'SECRET="', '"password": "']
# Sensitive keywords used in ordinary prose or as markup attributes.
PROSE_CONTEXTS = [
    "The secret: ",
    "the key: ",
    "Key: ",
    "a season pass: ",
    "first pass: ",
]
MARKUP_CONTEXTS = ['<li key="', "<Row class='a' key='", '<entry key="', "<td key="]
HASH_CONTEXTS = [
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5=",
    '"integrity": "',
    "etag: ",
    "request id ",
    "revision ",
]
HASH_CONTEXTS += ['id = "', "public_key: ", "data:image/png;base64,"]
PLAIN_CONTEXTS = ["", "see ", "as noted in ", "value = ", 'name: "', "(", "use "]
LEADING_TEXT = [
    "",
    "",
    "  ",
    "export ",
    "and then we set the ",
    "self.",
    "the key point of this is, ",
    "for example, ",
]
TRAILING_TEXT = [
    "",
    '"',
    '",',
    " and so on",
    '" # rotate monthly',
    ".",
    " (id of the build)",
    ">",
    " of it.",
]
SOURCE_PATHS = ["", "", "crawl", "src/app/client.py", "notes/todo.txt", "docs/setup.md"]
SETTINGS_PATHS = [".env", "config/production.yml", "deploy/settings.py"]
SAMPLE_PATHS = ["tests/test_login.py", "README.md", "examples/basic.js"]
GENERATED_PATHS = ["package-lock.json", "go.sum", "static/app.min.js", "report.ipynb"]
# Prefixes of weak passwords, and short benign values that follow a sensitive name in code and prose.
PASSWORD_STEMS = [
    "tiger",
    "Summer",
    "abc",
    "qwerty",
    "dragon",
    "Max",
    "love",
    "monkey",
    "Berlin",
    "pa55",
]
SHORT_VALUES = [
    "true",
    "false",
    "None",
    "null",
    "nil",
    "str",
    "String",
    "int",
    "0",
    "1",
    "42",
    "-1",
    "256",
    "x",
    "k",
]
SHORT_VALUES += [
    "$PASS",
    "$1",
    "%s",
    "{}",
    "{0}",
    "?",
    "***",
    "...",
    ")",
    "[",
    "|",
    "<key>",
    "row[0]",
    "lambda",
    "len",
]
SHORT_VALUES += [
    "the",
    "a",
    "it",
    "we",
    "This",
    "keep",
    "never",
    "yes",
    "no",
    "TODO",
    "Bearer",
    "Basic",
    "self.pw",
]
UNITS = ["g", "kg", "ml", "th", "am", "km", "%", "x", "min", "million", ".5", "/7", "s"]
# Text between a private key's BEGIN line and its body.
PEM_BODY_PREFIXES = [
    "\n",
    "\n",
    "\\n",
    '\\n" +\n"',
    "\n> ",
    "\nProc-Type: 4,ENCRYPTED\n\n",
    "\nVersion: 2 (Linux)\n\n",
]


def starter_findings(spark: SparkSession, count: int = 5250) -> DataFrame:
    """Generate ``count`` rows of candidate, before, after, path and ``is_secret``, balanced across common finding types."""
    hex_digest = left(
        sha2(col("id").cast("string"), 512), _random_choice([32, 40, 40, 64], 1, "int")
    )
    base64 = translate(F.base64(unhex(sha2(concat(lit("b"), "id"), 512))), "\r\n=", "")
    alphanumeric = translate(base64, "+/", "")
    token = left(alphanumeric, _random_choice([20, 24, 32, 36, 40, 48], 2, "int"))
    hex_token = when(
        random_bucket("id", buckets=4, seed=3) == 0, upper(hex_digest)
    ).otherwise(hex_digest)
    opaque_token = get(
        array(token, hex_token, hex_token, left(base64, lit(40))), _draw(4, 4)
    )
    words = [_random_choice(DICTIONARY, seed) for seed in (5, 6, 7)]
    digits = F.abs(F.hash("id").cast("long")).cast("string")
    prefixed_token = concat(
        _random_choice(
            ["ghp_", "sk_live_", "sk-", "xoxb-", "AIza", "glpat-", "hf_"], 8
        ),
        token,
    )
    placeholders = [
        "${DB_PASSWORD}",
        "<your-token>",
        "x" * 24,
        "changeme",
        "os.environ[",
        "********",
        "getToken()",
    ]
    password = concat(
        left(alphanumeric, _draw(8, 9) + 6),
        _random_choice(["", "!", "#", "_"], 10),
        right(digits, lit(2)),
    )
    weak_password = concat(
        _random_choice(PASSWORD_STEMS, 16), right(digits, _draw(2, 17) + 1)
    )
    short_password = get(
        array(weak_password, right(password, _draw(4, 18) + 4)), _draw(2, 19)
    )
    short_value = when(_draw(4, 24) == 0, words[0]).otherwise(
        _random_choice(SHORT_VALUES, 25)
    )
    passphrase = concat_ws(" ", password, substring(alphanumeric, 20, _draw(6, 26) + 3))
    quantity = concat(left(digits, _draw(3, 27) + 1), _random_choice(UNITS, 28))
    markup_key_prefix = _random_choice(
        ["row", "tab", "item", "col", "k", "opt", "node", "user"], 29
    )
    markup_key = concat(
        markup_key_prefix,
        _random_choice(["", "", "-", "_"], 30),
        left(digits, _draw(4, 31) + 1),
    )
    uuid = regexp_replace(md5(digits), "(.{8})(.{4})(.{4})(.{4})(.*)", "$1-$2-$3-$4-$5")
    file_path = concat_ws(
        "/", *words[:2], concat_ws("-", words[2], left(digits, lit(4)))
    )
    variable_names = array(
        upper(concat_ws("_", *words)), concat_ws(".", *words), concat(*words[:2])
    )
    pem_body = concat(
        _random_choice(PEM_BODY_PREFIXES, 14),
        repeat(concat(base64, lit("\n")), _draw(20, 15) + 1),
    )
    private_key = format_string(
        "-----BEGIN %s-----%s-----END %1$s-----", lit("PRIVATE KEY"), pem_body
    )
    general_contexts = KEY_CONTEXTS + PLAIN_CONTEXTS
    named_password_contexts = [
        context for context in PASSWORD_CONTEXTS if "://" not in context
    ]
    secret_specs = [
        (opaque_token, KEY_CONTEXTS),
        (hex_token, KEY_CONTEXTS),
        (prefixed_token, general_contexts),
        (concat(lit("AKIA"), upper(left(alphanumeric, lit(16)))), general_contexts),
        (
            concat_ws(".", concat(lit("eyJ"), token), alphanumeric, reverse(token)),
            general_contexts,
        ),
        (private_key, general_contexts),
        (password, PASSWORD_CONTEXTS),
        (
            short_password,
            [*named_password_contexts, "SECRET_KEY=", "client_secret='", "secret: "],
        ),
        (passphrase, QUOTED_CONTEXTS),
    ]
    benign_specs = [
        (opaque_token, HASH_CONTEXTS, GENERATED_PATHS),
        (hex_digest, PLAIN_CONTEXTS + HASH_CONTEXTS, GENERATED_PATHS),
        (uuid, PLAIN_CONTEXTS + HASH_CONTEXTS, []),
        (rpad(digits, 16, reverse(digits)), PLAIN_CONTEXTS, []),
        (
            concat(*map(initcap, words), _random_choice(["", "2", "V3"], 11)),
            general_contexts,
            SAMPLE_PATHS,
        ),
        (file_path, PLAIN_CONTEXTS, SETTINGS_PATHS),
        (
            get(variable_names, _draw(3, 12)),
            KEY_CONTEXTS + PASSWORD_CONTEXTS,
            SAMPLE_PATHS,
        ),
        (
            _random_choice(placeholders, 13),
            KEY_CONTEXTS + PASSWORD_CONTEXTS,
            SAMPLE_PATHS + SETTINGS_PATHS,
        ),
        (short_value, KEY_CONTEXTS + named_password_contexts, SETTINGS_PATHS),
        (
            concat_ws(" ", initcap(words[0]), *words[1:]),
            [*QUOTED_CONTEXTS, 'key: "'],
            SAMPLE_PATHS,
        ),
        (quantity, PROSE_CONTEXTS, []),
        (markup_key, MARKUP_CONTEXTS, []),
    ]
    findings = [
        _build_finding(value, contexts, SETTINGS_PATHS, True)
        for value, contexts in secret_specs
    ]
    findings += [
        _build_finding(value, contexts, paths, False)
        for value, contexts, paths in benign_specs
    ]
    selected_finding = get(array(*findings), (col("id") % len(findings)).cast("int"))
    return spark.range(count, numPartitions=1).select(inline(array(selected_finding)))


def _build_finding(
    value: Column, contexts: list[str], paths: list[str], is_secret: bool
) -> Column:
    return struct(
        value.alias("candidate"),
        concat(_random_choice(LEADING_TEXT, 20), _random_choice(contexts, 21)).alias(
            "before"
        ),
        _random_choice(TRAILING_TEXT, 22).alias("after"),
        _random_choice(SOURCE_PATHS + paths, 23).alias("path"),
        lit(is_secret).alias("is_secret"),
    )


def _draw(num_choices: int, seed: int) -> Column:
    return random_bucket("id", buckets=num_choices, seed=seed).cast("int")


def _random_choice(values: list, seed: int, element_type: str = "string") -> Column:
    return get(array_literal(values, element_type), _draw(len(values), seed))
