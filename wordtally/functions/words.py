"""Column expressions of the word rule.

A token is a maximal run of characters that are not delimiters.  Space, TAB,
LF and CR always split; the caller's delimiter list adds more.  Every helper
here returns a built-in Spark ``Column`` so the whole rule runs inside
whole-stage code generation, with no Python in the per-row path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that split text whatever the delimiter list says.
ALWAYS_DELIMITERS = " \t\n\r"

# Pattern of a token made only of Unicode decimal digits.  ``\A`` and ``\z``
# anchor the whole token: ``$`` would also match before a final U+0085 or
# U+2028 and wrongly drop tokens such as "123 ".
NUMERIC_TOKEN = r"\A\p{Nd}+\z"

# Line ends of a text file: CRLF, lone CR or lone LF.
LINE_END = r"\r\n|\r|\n"

# Fifteen hyphens separate two report sections.
SECTION_SEPARATOR = "-" * 15


def _code_point_escape(ch: str) -> str:
    return "\\x{%x}" % ord(ch)


def token_pattern(delimiters: Iterable[str]) -> str:
    """Java regex matching one token: a run of anything but the delimiters.

    Each delimiter is written as ``\\x{hex}`` so characters that are special
    inside a character class (``] ^ \\ - &``) stay literal.
    """
    chars = sorted(set(ALWAYS_DELIMITERS).union(*[set(d) for d in delimiters]))
    return "[^" + "".join(_code_point_escape(c) for c in chars) + "]+"


def extract_tokens(text: Column | str, pattern: str) -> Column:
    """Array of the tokens of ``text``; null text gives null (no tokens)."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text,
                                F.lit(pattern), F.lit(0))


def is_numeric(token: Column | str) -> Column:
    """True for a token made only of Unicode decimal digits (``007``, ``١٢٣``)."""
    col = F.col(token) if isinstance(token, str) else token
    return col.rlike(NUMERIC_TOKEN)


def fold_case(token: Column | str) -> Column:
    """Locale-independent Unicode lower case (full mapping: İ → i̇, final Σ → ς)."""
    return F.lower(F.col(token) if isinstance(token, str) else token)


def base_name(path: Column | str) -> Column:
    """Everything after the last ``/`` of a path, kept exactly."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def is_hidden_name(name: Column | str) -> Column:
    """File names a file reader skips: those starting with ``_`` or ``.``."""
    col = F.col(name) if isinstance(name, str) else name
    return col.startswith("_") | col.startswith(".")


def format_entry(rnk: Column | str, word: Column | str, cnt: Column | str) -> Column:
    """Report entry ``rank:word,count`` with no spaces or quoting."""
    return F.format_string("%d:%s,%d", rnk, word, cnt)
