"""Detect and redact credentials in text using native Spark expressions, without a shuffle.

High-recall regexes extract candidates. A random forest, trained on labelled findings, then removes
the false positives: checksums, identifiers, placeholders and long numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    get,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from podium.llm.columns import (
    let,
    replace_spans,
    prefix_sums,
    temp_column_name,
    text_or_empty,
)
from podium.llm.forest import Forest
from podium.sources.scratch import materialize_and_measure

REDACTION_MARKER = "[SECRET]"
CONTEXT_LENGTH = 48

# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY = """
    access account add admin and api app application auth base buffer build cache change class
    client code config connection content context count create data default demo dummy enter env
    environ error event example factory fake false field file for format from function get handler
    here host http index info input insert item key length list load local manager max message model
    name new none null number object option output page parse pass password path placeholder private
    process public read redacted replace request required response result sample secret server
    service session set settings size src state status string system test text the this time todo
    token true type undefined update user util value version view with word write your
""".split()
# Prefixes of provider credentials, JSON web tokens and private keys.
SECRET_PREFIXES = """
    AKIA ASIA AIza ghp_ gho_ ghu_ ghs_ ghr_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_ rk_live_
    xoxa- xoxb- xoxp- eyJ -----BEGIN
""".split()

_SECRET_KEYWORDS = (
    "password|passwd|passphrase|pwd|secret|token|key|credentials?|auth|bearer"
)
_BENIGN_KEYWORDS = (
    r"commit|sha\d*|md5|hash|checksum|digest|integrity|etag|revision|base64|id|public"
)
_TOKEN_CHARACTER = r"[\w+/-]"
_CANDIDATE_PATTERN = "(?<![A-Za-z0-9])(?:%s)" % "|".join(
    [
        # A private key block, with optional header lines.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:\r?\n[A-Z][\w-]{0,20}: [^\r\n]*+(?=\r?\n)){0,8}+[A-Za-z0-9+/=\s\\]++"
        r"(?:-----END [A-Z ]{0,40}-----)?",
        # A value assigned to a name like `password`. The first lookbehind is only an optimization.
        rf"""(?<=[=:][ "']{{0,3}})(?<=(?i:{_SECRET_KEYWORDS})[ "']{{0,3}}[=:][ "']{{0,3}})"""
        r"""[^\s"'`,;]{6,}(?<!\.)""",
        # A password embedded in a URL.
        r"(?<=:)(?<=://[\w.%-]{0,40}:)[^\s@/]{4,}+(?=@)",
        # A long token that is not just a word.
        rf"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}{{16}})(?={_TOKEN_CHARACTER}+?[0-9A-Z])"
        rf"{_TOKEN_CHARACTER}++(?:\.[\w-]{{10,}}+){{0,2}}(?:={{1,2}}+(?![^\s\"',;.]))?",
    ]
)


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a candidate's feature vector for the random forest."""
    length = F.length(value)
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    length_features = [length, size(array_distinct(split(value, "")))]
    pattern_features = [
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"),
        match_ratio("[0-9](?=[0-9])"),
        match_ratio(r"(.)(?=\1)"),
        value.rlike(f"^(?:{'|'.join(SECRET_PREFIXES)})"),
        value.rlike(r"^[$%]?[<{\[(].*[>}\])]$|^\$[A-Z_]+$|^[a-z_.]+[(\[]"),
    ]
    dictionary_features = [match_ratio(f"(?i){dictionary_pattern}")]
    path_features = [
        path.rlike("(?i)test|example|sample|fixture|mock|docs?/|readme"),
        path.rlike(r"(?i)\.env|config|secret|credential|settings|deploy"),
    ]
    context_features = [
        before.rlike(rf"(?i)(?:{_SECRET_KEYWORDS})(?:\W{{1,6}}| is )\z|://[^\s:/]*:\z"),
        before.rlike(rf"(?i)(?<![a-z])(?:{_BENIGN_KEYWORDS})(?:_key)?\W{{1,6}}\z"),
        before.rlike(r"""[=:][ "']{0,3}\z"""),
        after.rlike(r"^(?:[(/]|\.[a-z]|\s?=)"),
    ]
    features = [
        *length_features,
        *pattern_features,
        *dictionary_features,
        *path_features,
        *context_features,
    ]
    return array(*(feature.cast("double") for feature in features))


def fit_secret_forest(
    findings: DataFrame, num_trees: int = 21, max_depth: int = 9
) -> Forest:
    """Fit a random forest on findings with `value`, `before`, `after`, `path` and `is_secret`.

    `before` and `after` hold the text around the value. Findings without a value or a label are
    dropped, and other nulls are treated as empty strings. If no training examples remain, the
    model classifies every candidate as a secret.
    """
    before = right(text_or_empty("before"), lit(CONTEXT_LENGTH))
    after = left(text_or_empty("after"), lit(CONTEXT_LENGTH))
    examples = findings.filter("value != '' AND is_secret IS NOT NULL").select(
        _extract_features(col("value"), before, after, text_or_empty("path")).alias(
            "features"
        ),
        col("is_secret").alias("label"),
    )
    examples, num_examples = materialize_and_measure(examples, count("*"))
    return (
        Forest.fit(examples, num_trees, max_depth) if num_examples else Forest(("1",))
    )


def _find_candidates(text: Column, path: Column) -> Column:
    """Return the byte offsets and features of each candidate pattern match."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            before = right(
                concat_ws("", get(matches, i - 1), gaps[i]), lit(CONTEXT_LENGTH)
            )
            after = left(gaps[i + 1], lit(CONTEXT_LENGTH))
            return struct(
                (end - octet_length(matches[i])).cast("int").alias("start"),
                end.cast("int").alias("end"),
                let(
                    before,
                    lambda left_context: _extract_features(
                        matches[i], left_context, after, path
                    ),
                ).alias("features"),
            )

        byte_lengths = transform(
            matches, lambda value, i: octet_length(concat(gaps[i], value))
        )
        return transform(prefix_sums(byte_lengths), build_candidate)

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, _CANDIDATE_PATTERN))
        return let(gaps, lambda bound_gaps: build_candidates(matches, bound_gaps))

    return let(regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), locate_matches)


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    path: str | None = None,
    threshold: float = 0.5,
    output_col: str = "findings",
) -> DataFrame:
    """Add an array of the candidate secrets in each `text`, in order of occurrence.

    Each has byte offsets `start` and `end`, a `score` and `is_secret`, which is true if the
    fraction of positive tree votes is at least `threshold`. `path` optionally names a column with
    the text's source path. A null or empty text has no candidates. Offsets are computed after
    replacing invalid UTF-8 with U+FFFD.
    """
    temp_col = temp_column_name(docs.withColumn(output_col, lit(None)))
    source_path = text_or_empty(col(path).cast("string")) if path else lit("")

    def build_finding(candidate: Column, score: Column) -> Column:
        start, end = (candidate[field].alias(field) for field in ("start", "end"))
        return struct(
            start, end, score.alias("score"), (score >= threshold).alias("is_secret")
        )

    return (
        docs.withColumn(
            temp_col,
            _find_candidates(make_valid_utf8(text_or_empty("text")), source_path),
        )
        .withColumn(
            output_col,
            zip_with(temp_col, forest.votes(f"{temp_col}.features"), build_finding),
        )
        .drop(temp_col)
    )


def redact_text(text: Column, findings: Column) -> Column:
    """Replace each finding classified as a secret with `REDACTION_MARKER`.

    If the text contains a secret, invalid UTF-8 is replaced with U+FFFD to match the offsets.
    """

    def redact(secrets: Column) -> Column:
        redacted = replace_spans(make_valid_utf8(text), secrets, REDACTION_MARKER)
        return when(size(secrets) > 0, redacted).otherwise(text)

    return let(F.filter(findings, lambda finding: finding["is_secret"]), redact)


def redact_secrets(
    docs: DataFrame, forest: Forest, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Redact secrets in `text`, keeping all rows. Nulls and texts without secrets are unchanged."""
    findings_col = temp_column_name(docs)
    scanned = scan_secrets(docs, forest, path, threshold, findings_col)
    return scanned.withColumn("text", redact_text(col("text"), col(findings_col))).drop(
        findings_col
    )
