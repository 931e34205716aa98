"""Detect and redact credentials using a broad regex and a random forest that filters out its false positives.

The forest is trained with Spark ML and compiled to a SQL expression. A scan is therefore a single projection of
built-in functions, with no shuffle and no Python on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from datalathe.functions.columns import select_without_pushdown
from datalathe.functions.hashing import random_sort_key
from datalathe.llm.frames import (
    PASSTHROUGH_COLUMN,
    optional_text,
    pack_passthrough,
    unpack_passthrough,
    valid_text,
)
from datalathe.operators.classifiers import Tree, read_trees
from datalathe.runtime import checkpoint

REDACTION_MARKER = "[SECRET]"
CONTEXT_CHARS = 40

# Many ordinary words end in "key" or "pass", so require a word boundary, a camelCase boundary or a common qualifier.
_SHORT_NAME = (
    "(?=(?i:key|pass))"
    "(?:(?<![A-Za-z])|(?-i:(?<=[a-z])(?=[A-Z]))|(?<=(?i:access|admin|api|app|auth|db|master|private|secret)))"
    "(?i:key|pass)"
)
_SENSITIVE_NAME = (
    f"(?:(?i:password|passphrase|passwd|pwd|secret|token|credentials)|{_SHORT_NAME})"
)
# Syntaxes that bind a value to a sensitive name: an assignment, a markup element and a command-line option.
_ASSIGNMENT = "|".join(
    [
        r"""[:=](?<="""
        + _SENSITIVE_NAME
        + r"""["'\]]{0,2} {0,16}[:=])(?:(?<=:)=|(?<==)>)?+[ \t]{0,16}+""",
        r">(?<=<\w{0,24}" + _SENSITIVE_NAME + ">)",
        r"--(?=[a-z])[a-z-]{0,24}" + _SENSITIVE_NAME + " (?!-)",
    ]
)
# Text after a name that is not its value: the rest of a comparison operator, or the next name after an empty assignment.
_NO_VALUE = (
    r"""=++(?![^\s"',;])|(?<=[ \t])"""
    rf"""(?:(?:\w{{0,32}}_)?{_SENSITIVE_NAME}[:=](?![^\s"'])|--[a-z-]{{0,24}}{_SENSITIVE_NAME} )"""
)
# A quoted value extends across spaces to the closing quote, unless that would consume a separate long token.
_QUOTED = "|".join(
    rf"(?<={quote})[^\s{quote}]++(?: ++[^\s{quote}:=]{{1,15}}+)++(?={quote})"
    for quote in "\"'"
)
# An unquoted value also ends at the next URL query parameter, a closing tag or trailing closing brackets.
_VALUE = (
    rf"""(?!\[SECRET\]|\S{{0,8}}-----BEGIN )(?:{_QUOTED}|(?<=["'])[^\s"']++"""
    rf"|(?!{_NO_VALUE})"
    r"""(?:(?!&(?:amp;)?\w{1,32}=|</|[)\]}>]{1,4}+(?![^\s"',;]))[^\s"',;])++)"""
)
_NAMED_VALUE = rf"""(?=[:=>-])(?:{_ASSIGNMENT})["']?+{_VALUE}"""
_URL_USER = r"://[^\s:/@]{0,64}+:"
_PEM_LABEL = r" [A-Z0-9 ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
# Private key lines may be escaped, quoted or commented out. A truncated key ends at its last long line.
_KEY_LINE_BREAK = r"""(?:\\++[nr]|// |[\s"'+,>#*])++"""
_COMPLETE_KEY = (
    r"(?=(?s:(?!-----).){0,400}?[A-Za-z0-9+/]{32})(?:[^-]++|-(?!----))*+-----END"
    + _PEM_LABEL
)
_TRUNCATED_KEY = rf"(?:{_KEY_LINE_BREAK}[\w-]++: [^\n\\]*+)*+(?:{_KEY_LINE_BREAK}[A-Za-z0-9+/=]{{16,}}+)++"
# Matches a candidate along with its prefix, if any: a value assigned to a sensitive name, a password in a URL, a private
# key block, or any long run of token characters with a digit or a case change. Such a run includes trailing "=" padding,
# but not an assignment operator.
CANDIDATE_PATTERN = "|".join(
    [
        _NAMED_VALUE,
        _URL_USER + r"(?!\[SECRET\])[^\s/@]++(?=@)",
        f"-----BEGIN{_PEM_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})",
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++(?:\.[\w-]{16,}+)*+"
        rf"(?:(?!{_NAMED_VALUE})={{1,2}})?",
    ]
)
_CANDIDATE_PREFIX = (
    rf"""^(?:{_URL_USER}|(?:(?::=?|=>?)[ \t]*+|>|--[a-z][A-Za-z-]*+ )["']?)"""
)

# Words commonly found in identifiers, paths and placeholders.
DICTIONARY = """
    abstract access account admin application auth base bean buffer build cache change class client code column config
    connection content context controller core count create data default delete document dummy element error event
    example exception factory field file filter format function handler header here home http image impl index input
    insert instance interface item json key layout length library line list load local main manager message method model
    module name node none null number object option output package page param password path placeholder project property
    provider public query read redacted release replace report request resource response result sample secret server
    service session settings size source state static stream string system table template test text time token type
    update user util value version view window with write xxxx your
    """.split()
# Context words that suggest a candidate is, or is not, a credential.
SECRET_WORDS = f"pass(?:word|phrase|wd)|pwd|secret|token|{_SHORT_NAME}|credential|auth(?:orization: basic)?|bearer"
BENIGN_WORDS = r"sha\d|md5|hash|checksum|digest|commit|revision|integrity|etag|uuid|(?<![a-z])id\b|public|base64|example"
# Prefixes of well-known credential formats.
ISSUER_PREFIXES = r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|hf_|npm_|eyJ|-----BEGIN"


def _match_count_sql(pattern: str, text_expr: str = "f.candidate") -> str:
    return f"regexp_count({text_expr}, r'{pattern}')"


def _match_rate_sql(pattern: str) -> str:
    return f"{_match_count_sql(pattern)} / greatest(length(f.candidate), 1)"


# SQL feature expressions over a finding struct ``f`` with the fields candidate, before, after and path.
FEATURES = {
    "length": "length(f.candidate)",
    "digit_share": _match_rate_sql("[0-9]"),
    "hex_share": _match_rate_sql("[0-9a-fA-F]"),
    "case_transitions": _match_rate_sql("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
    "digit_transitions": _match_rate_sql("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
    "sign_transitions": _match_rate_sql(
        r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
    ),
    "repeats": _match_rate_sql(r"(.)(?=\1)"),
    "dictionary_coverage": (
        f"1 - length(regexp_replace(lower(f.candidate), '{'|'.join(sorted(DICTIONARY, key=len, reverse=True))}', ''))"
        " / greatest(length(f.candidate), 1)"
    ),
    "plain_words": _match_count_sql(r"(?<!\S)[A-Za-z]?[a-z]++[,.!?]?(?!\S)")
    + " / (1 + regexp_count(f.candidate, ' +'))",
    "issuer_prefix": _match_count_sql(f"^(?:{ISSUER_PREFIXES})"),
    "reference": _match_count_sql(r"^[$<{%]|[(\[]"),
    "sample_path": _match_count_sql(
        r"(?i)(?:^|/)(?:tests?|examples?|samples?|docs?|fixtures)/|\.(?:md|rst)$",
        "f.path",
    ),
    "settings_path": _match_count_sql(
        r"(?i)\.(?:env|ini|cfg|ya?ml|properties|pem)$|config|settings|credentials",
        "f.path",
    ),
    "generated_path": _match_count_sql(
        r"(?i)[.-]lock|\.(?:sum|svg|map|ipynb|min\.js)$", "f.path"
    ),
    "secret_words_before": _match_count_sql(f"(?i){SECRET_WORDS}", "f.before"),
    "secret_word_adjacent": _match_count_sql(
        rf"(?i)(?:(?:{SECRET_WORDS})s?(?: is)?(?:\s++|[^\w\s]){{1,6}}|{_URL_USER})$",
        "f.before",
    ),
    "harmless_words_before": _match_count_sql(f"(?i){BENIGN_WORDS}", "f.before"),
    "harmless_words_after": _match_count_sql(f"(?i){BENIGN_WORDS}", "f.after"),
    "ordinary_word_adjacent": _match_count_sql(
        r"(?<![\w?&\x22\x27.-])(?:[Kk]ey|[Ss]ecret|[Pp]ass)\W{1,3}$", "f.before"
    ),
    "inside_tag": _match_count_sql(r"<[A-Za-z][^<>]*+$", "f.before"),
    "prose_after": _match_count_sql(r"^ [a-z]++(?: [a-z]|[,.]|$)", "f.after"),
    "quantity": _match_count_sql(
        r"^[0-9]{1,4}+(?:[.,/:-][0-9]++)?+(?:[a-z]*+|%)[.!?]?$"
    ),
    "assigned": _match_count_sql(r"[:=>]\s*[\x22\x27]?$", "f.before"),
}


@dataclass(frozen=True)
class SecretForest:
    """A random forest over :data:`FEATURES` whose leaves hold the fraction of true credentials."""

    trees: list[Tree]

    def as_sql(self, features_expr: str) -> str:
        """Return a SQL expression that averages the tree predictions for an array of feature values."""

        def tree_to_sql(tree: Tree) -> str:
            if isinstance(tree, float):
                return f"{tree!r}D"
            feature_index, threshold, left, right = tree
            return f"if({features_expr}[{feature_index}] <= {threshold!r}D, {tree_to_sql(left)}, {tree_to_sql(right)})"

        return f"({' + '.join(map(tree_to_sql, self.trees))}) / {len(self.trees)}"


def fit_secret_forest(
    findings: DataFrame,
    max_findings: int = 100_000,
    num_trees: int = 24,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Train on up to ``max_findings`` labelled findings with columns candidate, before, after, path and ``is_secret``.

    Null strings are treated as empty and unlabelled rows are dropped. If no rows are labelled, the forest classifies
    every candidate as a secret.
    """
    text_columns = ["candidate", "before", "after", "path"]
    fields = [
        coalesce(optional_text(findings, name), lit("")).alias(name)
        for name in text_columns
    ]
    labelled_df = findings.select(
        struct(*fields).alias("f"), col("is_secret").cast("double").alias("label")
    ).dropna()
    sample_df = labelled_df.orderBy(random_sort_key("f", "label", seed=seed)).limit(
        max_findings
    )
    train_df = checkpoint(
        sample_df.select(
            array_to_vector(expr(_feature_array_sql())).alias("features"), "label"
        )
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SecretForest([1.0 if min_label is None else min_label])
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    return SecretForest(read_trees(findings.sparkSession, classifier.fit(train_df)))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    min_probability: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``findings``, the number classified as credentials (``n_secrets``) and ``redacted_text``.

    A finding has ``start`` and ``end`` (exclusive) offsets in code points, the forest's ``probability`` and
    ``is_secret``. It never contains the matched value. Redaction replaces each credential with [SECRET] and changes
    nothing else; a whole private key block counts as one credential. The ``path`` column is used if present and
    populated. Null text is treated as empty and has no findings.
    """
    df = docs.select(
        pack_passthrough(keep),
        valid_text(),
        coalesce(optional_text(docs, "path"), lit("")).alias("path"),
    )
    # The text alternates between gaps and matches. Each match is a prefix (``lead``) followed by a candidate.
    df = select_without_pushdown(
        df,
        PASSTHROUGH_COLUMN,
        "text",
        "path",
        split("text", CANDIDATE_PATTERN).alias("gaps"),
    )
    matches = when(
        size("gaps") > 1, regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
    ).otherwise(array())
    df = select_without_pushdown(
        df, PASSTHROUGH_COLUMN, "path", "gaps", matches.alias("matches")
    )
    df = select_without_pushdown(
        df,
        PASSTHROUGH_COLUMN,
        "gaps",
        transform("matches", _candidate_with_context).alias("candidates"),
    )
    probabilities_sql = f"transform(transform(candidates, f -> {_feature_array_sql()}), x -> {forest.as_sql('x')})"
    segment_lengths = expr(
        "transform(candidates, (f, place) -> bigint(length(concat(gaps[place], f.lead, f.candidate))))"
    )
    end_offsets = _prefix_sums(segment_lengths).alias("ends")
    df = select_without_pushdown(
        df,
        PASSTHROUGH_COLUMN,
        "gaps",
        "candidates",
        expr(probabilities_sql).alias("chances"),
        end_offsets,
    )

    def is_secret(place: Column) -> Column:
        return col("chances")[place] >= min_probability

    def build_finding(match: Column, place: Column) -> Column:
        end = col("ends")[place]
        probability = col("chances")[place]
        start = end - length(match.candidate)
        fields = {
            "start": start,
            "end": end,
            "probability": probability,
            "is_secret": is_secret(place),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def redact_segment(match: Column, place: Column) -> Column:
        replacement = when(is_secret(place), REDACTION_MARKER).otherwise(
            match.candidate
        )
        return concat(match.lead, replacement, col("gaps")[place + 1])

    return unpack_passthrough(
        df.select(
            PASSTHROUGH_COLUMN,
            transform("candidates", build_finding).alias("findings"),
            size(
                F.filter("chances", lambda probability: probability >= min_probability)
            )
            .cast("long")
            .alias("n_secrets"),
            concat_ws(
                "", col("gaps")[0], transform("candidates", redact_segment)
            ).alias("redacted_text"),
        )
    )


def _feature_array_sql() -> str:
    return f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"


def _candidate_with_context(match: Column, place: Column) -> Column:
    """Return a struct of the match at index ``place`` and its context on the same line.

    The left context includes the previous match, which may be the name the candidate is assigned to.
    """
    prefix = regexp_extract(match, _CANDIDATE_PREFIX, 0)
    context_chars = lit(CONTEXT_CHARS)
    preceding_text = concat_ws(
        "",
        get("gaps", place - 1),
        get("matches", place - 1),
        col("gaps")[place],
        prefix,
    )
    return struct(
        prefix.alias("lead"),
        substr(match, length(prefix) + 1).alias("candidate"),
        substring_index(F.right(preceding_text, context_chars), "\n", -1).alias(
            "before"
        ),
        substring_index(F.left(col("gaps")[place + 1], context_chars), "\n", 1).alias(
            "after"
        ),
        col("path"),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending to an accumulator would be quadratic in the array length."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            sums,
            lambda value, place: value + coalesce(get(sums, place - stride), lit(0)),
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, add_shifted
    )
