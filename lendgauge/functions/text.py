"""Expressions for cleaning and parsing manually entered text."""

from collections.abc import Mapping, Sequence

from lendgauge.functions.numbers import finite_or_null
from lendgauge.functions.syntax import case_when, literal
from lendgauge.schema import MISSING

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Lowercase tokens recognised as null, "yes" and "no".
NULL_TOKENS = ("", "nan", "null", "na", "n/a", "<na>", "none", "unknown?")
YES_TOKENS = ("yes", "y", "true", "1")
NO_TOKENS = ("no", "n", "false", "0")

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"\A *{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NON_LETTER_PATTERN = r"(\P{L})"
_WORD_BOUNDARY_MARKER = "\x01 "
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def trim_whitespace(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def _matches_any_word(text: str, words: Sequence[str]) -> str:
    """Check whether the text is one of the words, ignoring case. This generates far less code than an IN list."""
    return f"find_in_set(lower({text}), {literal(','.join(words))}) > 0"


def null_if_missing_token(text: str) -> str:
    """Replace missing-value tokens with null. The text must already be trimmed."""
    return f"if({_matches_any_word(text, NULL_TOKENS)}, NULL, {text})"


def normalise_yes_no(text: str) -> str:
    """Normalise common boolean spellings to 'Yes' or 'No', returning null for anything else."""
    return case_when(
        {
            "Yes": _matches_any_word(text, YES_TOKENS),
            "No": _matches_any_word(text, NO_TOKENS),
        }
    )


def title_case(text: str) -> str:
    """Convert text to title case, treating every non-letter as a word boundary, as in 'Non-Binary'.

    `initcap` only splits words on spaces, so a marker and a space are temporarily inserted after each non-letter.
    """
    marked_text = f"regexp_replace({text}, {literal(_NON_LETTER_PATTERN)}, {literal('$1' + _WORD_BOUNDARY_MARKER)})"
    return f"replace(initcap({marked_text}), {literal(_WORD_BOUNDARY_MARKER)})"


def normalise_spelling(text: str, spellings: Mapping[str, str]) -> str:
    """Map text to its canonical spelling, leaving unmapped values unchanged."""
    entries = ", ".join(
        f"{literal(variant)}, {literal(canonical)}"
        for variant, canonical in spellings.items()
    )
    return f"coalesce(map({entries})[{text}], {text})"


def segment_label(value: str) -> str:
    """Cast a value to a string segment label, using `MISSING` for nulls."""
    return f"coalesce(string({value}), {literal(MISSING)})"


def humanise_name(name: str) -> str:
    """Convert a snake_case name to a title-case display name."""
    return f"initcap(replace({name}, '_', ' '))"


def parse_number(text: str) -> str:
    """Parse a finite decimal number, or return null. Stricter than a cast, which also accepts 'inf' or '1d'."""
    return f"if({text} RLIKE {literal(_NUMBER_PATTERN)}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def parse_integer(text: str) -> str:
    """Parse a signed 64-bit integer, or return null."""
    return f"if({text} RLIKE {literal(_INTEGER_PATTERN)}, try_cast({text} AS bigint), NULL)"


def split_csv_line(line: str) -> str:
    """Split a CSV line into fields, preserving quotes. Unlike `from_csv`, this needs no fixed column count."""
    field_pattern = literal(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)")
    return f"""if(contains({line}, '"'), regexp_extract_all(concat(',', {line}), {field_pattern}, 1), split({line}, ','))"""


def unquote_csv_field(field: str) -> str:
    """Unquote and unescape a field returned by `split_csv_line`."""
    unquoted = f"regexp_replace({field}, {literal('^' + _QUOTED_FIELD_PATTERN)}, '$1')"
    return f"""if(startswith({field}, '"'), replace({unquoted}, '""', '"'), {field})"""
