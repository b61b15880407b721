"""Column expressions for splitting and normalising text.

All of them compile to Spark's built-in regular-expression and string
functions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default delimiter set of the title tokenizer: space, tab and the
# punctuation , ; . ? ! - : @ [ ] ( ) { } _ * /
DEFAULT_DELIMITERS = " \t,;.?!-:@[](){}_*/"

# Line breaks always delimit, so a multi-line text splits like its lines.
LINE_BREAKS = "\n\r"

# Characters that separate words in sentences, besides whitespace and the
# digits 0-9. Hyphen and vertical bar are deliberately absent.
SENTENCE_PUNCTUATION = "~`!@#$%^&*()+=_:;'\",.<>?/\\[]{}"

# Whitespace as Java's \s understands it: space, \t, \n, \x0B, \f, \r.
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def char_class(chars: str, negate: bool = False) -> str:
    """A regex character class matching exactly ``chars`` (or their complement).

    Each character is written as ``\\x{hex}`` so no character needs special
    escaping; Java (Spark) and RE2 (DuckDB) both read this form.
    """
    body = "".join(f"\\x{{{ord(c):x}}}" for c in dict.fromkeys(chars))
    return f"[{'^' if negate else ''}{body}]"


def run_pattern(separators: str, extra_ranges: str = "") -> str:
    """Regex for one maximal run of characters outside ``separators``."""
    body = char_class(separators, negate=True)[:-1] + extra_ranges + "]"
    return body + "+"


def delimiter_tokens(text: Column, delimiters: str = DEFAULT_DELIMITERS) -> Column:
    """Array of the maximal runs of non-delimiter characters of ``text``.

    Line breaks are always delimiters. Empty runs are not tokens, and a NULL
    text gives an empty array.
    """
    pattern = run_pattern(delimiters + LINE_BREAKS)
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array().cast("array<string>"))


# One word of a sentence: a run of anything but whitespace, digits and the
# sentence punctuation.
SENTENCE_WORD_PATTERN = run_pattern(ASCII_WHITESPACE + SENTENCE_PUNCTUATION, "0-9")


def sentence_words(text: Column) -> Column:
    """Array of the words of a sentence, case kept; empty pieces are dropped."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(SENTENCE_WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def java_trim(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (controls and space)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs only."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def normalize_word(token: Column) -> Column:
    """Trim controls and spaces, then lower-case by Unicode rules."""
    return F.lower(java_trim(token))
