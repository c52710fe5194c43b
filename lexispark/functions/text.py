"""Text expressions with Python string semantics, built from Spark's JVM-side functions.

Spark's obvious functions differ from Python's on exactly the cases a multilingual lexicon hits:
``split`` on ``\\s+`` counts an empty string as one token and misses no-break spaces, and ``initcap``
only capitalises after spaces. These helpers keep the Python meaning while staying inside
whole-stage codegen (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() treats as whitespace: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000. U+200B is not one.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A token is a maximal run of non-whitespace characters.
TOKEN = "[^" + WHITESPACE_CLASS + "]+"

# Maximal runs of letters, or of anything else, in order; used for Python-style title case.
LETTER_RUNS = r"\p{L}+|\P{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_count(c: Column | str) -> Column:
    """Number of whitespace-separated tokens, as ``len(s.split())``; 0 for empty or blank text."""
    return F.regexp_count(_col(c), F.lit(TOKEN)).cast("long")


def title_case(c: Column | str) -> Column:
    """Python ``str.title()`` per letter run: first letter upper-cased, the rest lower-cased.

    ``body_part`` becomes ``Body_Part`` and `` food`` becomes `` Food``; non-letters are kept.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(LETTER_RUNS), 0)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(cased, "")


def guide_heading(category: Column | str) -> Column:
    """Markdown heading of a category: ``## `` and the title-cased label."""
    return F.concat(F.lit("## "), title_case(category))


def guide_entry(word: Column | str, explanation: Column | str) -> Column:
    """Guide line of an entry: bold headword, colon, explanation; text is not escaped."""
    return F.concat(F.lit("**"), _col(word), F.lit("**: "), _col(explanation))


def token_count_sql(column: str) -> str:
    """Reference SQL (DuckDB) of ``token_count`` for a column name."""
    return f"len(regexp_extract_all({column}, '{TOKEN}'))::BIGINT"
