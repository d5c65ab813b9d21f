"""The platform's record format: a tag followed by fields, as a log line or a JSON message.

`field` and the validation expressions read two columns: `tokens` (the tokenized record) and `tag`
(its first token).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    from_json,
    is_valid_utf8,
    isnull,
    lit,
    split,
    to_json,
    when,
)

from podium.functions.text import strip, to_integer

PROBLEM, COMPETITION, SOLUTION = KINDS = ("problem", "competition", "solution")
END_MARKER = "EOF"

# The fields that follow each tag, in order.
RECORD_LAYOUTS = {
    PROBLEM: "user_id problem_id category difficulty submission_id status language runtime".split(),
    COMPETITION: (
        "competition_id user_id problem_id category difficulty submission_id status language "
        "runtime time_taken"
    ).split(),
    SOLUTION: "user_id problem_id submission_id upvotes".split(),
}
FIELDS = (*RECORD_LAYOUTS[COMPETITION], "upvotes")
NUMERIC_FIELDS = ("runtime", "time_taken", "upvotes")

# `from_json` coerces numbers to strings and ignores trailing text, so validate the format first.
# Possessive quantifiers keep matching time linear in the length of the message.
_JSON_WHITESPACE = r"[ \t\n\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_STRING_ARRAY = rf"\A{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}{_JSON_STRING}(?:{_JSON_WHITESPACE},{_JSON_WHITESPACE}{_JSON_STRING})*+{_JSON_WHITESPACE}\]{_JSON_WHITESPACE}\z"


def tokenize(line: Column | str) -> Column:
    """Strip a line and split it on single spaces. Consecutive spaces produce empty tokens."""
    return split(strip(line), " ")


def encode(tokens: Column | str) -> Column:
    """Serialize tokens as a UTF-8 JSON array. Numeric tokens remain strings."""
    return to_json(tokens).cast("binary")


def is_valid_payload(payload: Column) -> Column:
    """Check whether the payload is a non-empty UTF-8 JSON array of strings; never null."""
    text = payload.cast("string")
    return text.isNotNull() & is_valid_utf8(text) & text.rlike(_JSON_STRING_ARRAY)


def decode(payload: Column) -> Column:
    """Deserialize a payload into tokens, or return null if it is invalid."""
    return when(
        is_valid_payload(payload), from_json(payload.cast("string"), "array<string>")
    )


def field(name: str) -> Column:
    """Extract a field by name, parsing numeric fields as bigint; null if the record lacks it."""
    index_cases = " ".join(
        f"WHEN '{kind}' THEN {layout.index(name) + 1}"
        for kind, layout in RECORD_LAYOUTS.items()
        if name in layout
    )
    token = expr(f"get(tokens, CASE tag {index_cases} END)")
    return to_integer(token) if name in NUMERIC_FIELDS else token


def is_end_marker() -> Column:
    """Check whether the record marks the end of its feed; never null."""
    return col("tag").eqNullSafe(END_MARKER)


def structure_error() -> Column:
    """Return the structural error (`unreadable`, `blank`, `unknown_tag` or `short`), or null."""
    size_cases = " ".join(
        f"WHEN '{kind}' THEN {len(layout) + 1}"
        for kind, layout in RECORD_LAYOUTS.items()
    )
    min_tokens = expr(f"CASE tag {size_cases} END")
    return (
        when(isnull("tokens"), "unreadable")
        .when(expr("tokens = array('')"), "blank")
        .when(min_tokens.isNull(), "unknown_tag")
        .when(array_size("tokens") < min_tokens, "short")
    )


def numeric_field_error(field_names: Sequence[str] = NUMERIC_FIELDS) -> Column:
    """Return the error code of the first numeric field that is invalid for scoring, or null.

    Expects columns extracted with `field`, and checks only fields in the record's layout.
    """
    errors = []
    for name in field_names:
        kinds = [kind for kind, layout in RECORD_LAYOUTS.items() if name in layout]
        value = col(name)
        errors.append(when(col("tag").isin(kinds) & value.isNull(), f"bad_{name}"))
        if name == "runtime":
            errors.append(when(value == 0, "zero_runtime"))
    return coalesce(*errors, lit(None).cast("string"))
