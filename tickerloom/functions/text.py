"""Trimming and tokenizing on Unicode whitespace. Spark's built-in ``trim`` removes only ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, upper

# Characters with the Unicode White_Space property, as a literal string and as a regex character class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

_WORD_EDGE = rf"[^{SPACE}\p{{Punct}}]"
_TOKEN = rf"{_WORD_EDGE}(?:[^{SPACE}]*{_WORD_EDGE})?"


def trim_sql(text: str) -> str:
    """Build SQL that strips leading and trailing whitespace."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def trim(text: str) -> Column:
    """Strip leading and trailing whitespace."""
    return expr(trim_sql(text))


def trim_to_null(text: str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return expr(f"nullif({trim_sql(text)}, '')")


def ticker_key(ticker: str) -> Column:
    """Normalize a ticker into the join key for requests: trimmed and uppercased, or null if blank."""
    return upper(trim_to_null(ticker))


def non_blank_items(items: str) -> Column:
    """Trim the array's elements and drop null and blank ones. A null array becomes an empty array."""
    return expr(
        f"coalesce(filter(transform({items}, item -> {trim_sql('item')}), item -> item != ''), array())"
    )


def tokens_sql(text: str) -> str:
    """Build SQL that tokenizes on whitespace, strips surrounding ASCII punctuation and drops empty tokens."""
    return f"regexp_extract_all({text}, r'{_TOKEN}', 0)"
