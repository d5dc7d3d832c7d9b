"""Strict JSON parsing, and serialization and deserialization of headline lists for tables and CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, from_json, lit, nullif, to_json
from pyspark.sql.types import ArrayType

from tickerloom.functions.binding import let
from tickerloom.functions.text import non_blank_items, trim_sql

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# These patterns use \x27 for the single quote, which cannot appear inside a raw SQL string literal.
_QUOTED = r'(?s:\x27(?:[^\x27\\]++|\\.)*+\x27|"(?:[^"\\]++|\\.)*+")'
_LIST_LITERAL = rf"^\[\s*+(?:{_QUOTED}\s*+(?:,\s*+|(?=\])))*+\]\z"
_JSON_TOKEN = r'(?s)(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{},]++)++|.'
_HEX = r"\p{XDigit}"
_RUN_OR_ESCAPE = rf"(?s)[^\\]++|\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}}|[0-7]{{1,3}}|.)"

# Single-character escapes: maps the character after the backslash to its decoded value.
_SHORT_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
}


def _parse_strict_json_sql(
    text: str, data_type: str, sentinel_template: str, sentinel_expr: str
) -> str:
    """Build SQL that parses ``text`` as ``data_type``, returning null unless it is exactly one valid JSON value.

    ``from_json`` alone ignores trailing content and returns partial results for truncated input. To detect both,
    the text is parsed as the first element of a two-element array. The second is a sentinel containing the text's
    hash, so the input cannot forge it. The sentinel is parsed in second position only if the text is one value.
    """
    pair = f"concat('[', {text}, ',', replace('{sentinel_template}', '@', mark), ']')"
    bindings = {
        "mark": f"string(xxhash64({text}))",
        "pair": f"from_json({pair}, 'array<{data_type}>', {_STRICT_JSON})",
    }
    return let(
        bindings, f"if(size(pair) = 2 AND {sentinel_expr} = mark, pair[0], NULL)"
    )


def json_object_sql(text: str, fields: str) -> str:
    """Build SQL that parses ``text`` into a struct with ``fields``; null unless it is exactly one valid JSON object."""
    return _parse_strict_json_sql(
        text, f"struct<{fields}, _mark: string>", '{"_mark":"@"}', "pair[1]._mark"
    )


def raw_json_items_sql(array_text: str) -> str:
    """Build SQL that splits a valid JSON array into the raw text of its elements."""
    tokens = f"regexp_extract_all({array_text}, r'{_JSON_TOKEN}', 0)"
    depth_delta = "CASE WHEN piece IN ('[', '{') THEN 1 WHEN piece IN (']', '}') THEN -1 ELSE 0 END"
    # Valid JSON never contains a raw NUL, so it is a safe delimiter to replace top-level brackets and commas.
    is_delimiter = "seen.depth = 0 OR seen.depth = 1 AND piece IN (',', ']')"
    merge = f"struct(seen.depth + {depth_delta} AS depth, seen.text || if({is_delimiter}, chr(0), piece) AS text)"
    delimited = f"aggregate({tokens}, struct(0 AS depth, '' AS text), (seen, piece) -> {merge}).text"
    return let(
        {"cut": f"split({delimited}, chr(0))"},
        "slice(cut, 2, greatest(size(cut) - 2, 0))",
    )


def _parse_json_list_sql(text: str) -> str:
    """Build SQL that parses a JSON array; null for other input. Non-string elements keep their raw text."""
    select_item = "(item, spelling) -> if(item IS NULL OR spelling RLIKE r'^\\s*\"', item, spelling)"
    merged_items = f"zip_with(items, {raw_json_items_sql(text)}, {select_item})"
    items = _parse_strict_json_sql(text, "array<string>", '["@"]', "get(pair[1], 0)")
    return let(
        {"items": items},
        f"if(items IS NULL OR {text} RLIKE r'{_LIST_LITERAL}', items, {merged_items})",
    )


def _unescape_sql(escape: str) -> str:
    """Build SQL that decodes one escape sequence. Unrecognized sequences are left unchanged."""
    map_entries = ", ".join(
        f"{ord(char)}, {ord(decoded)}" for char, decoded in _SHORT_ESCAPES.items()
    )
    code_point = f"""
        CASE WHEN {escape} RLIKE '^.[xuU].' THEN int(conv(substr({escape}, 3), 16, 10))
             WHEN {escape} RLIKE '^.[0-7]' THEN int(conv(substr({escape}, 2), 8, 10))
             ELSE try_element_at(map({map_entries}), ascii(substr({escape}, 2)))
        END"""
    # Surrogate code points are not valid characters and become U+FFFD. The bytes start with a byte order mark.
    hex_digits = (
        f"lpad(hex(if(code BETWEEN {0xD800} AND {0xDFFF}, {0xFFFD}, code)), 8, '0')"
    )
    return let(
        {"code": code_point},
        f"coalesce(decode(unhex('0000FEFF' || {hex_digits}), 'UTF-32'), {escape})",
    )


def _parse_list_literal_sql(text: str) -> str:
    """Build SQL that parses a Python-style list of string literals; null for other input."""
    tokens = f"regexp_extract_all(substr(quoted, 2, length(quoted) - 2), r'{_RUN_OR_ESCAPE}', 0)"
    item = rf"array_join(transform({tokens}, piece -> if(startswith(piece, '\\'), {_unescape_sql('piece')}, piece)), '')"
    items = f"transform(regexp_extract_all({text}, r'{_QUOTED}', 0), quoted -> {item})"
    return f"if({text} RLIKE r'{_LIST_LITERAL}', {items}, NULL)"


def parse_list(text: str) -> Column:
    """Parse a JSON array or Python-style string list, dropping blank elements. Other input yields an empty array."""
    # The JSON parser is slow to initialize and slower on failure, so skip it for common, unambiguous cases.
    json_items = rf"""
        CASE WHEN source = '[]' OR NOT startswith(source, '[') THEN array()
             WHEN NOT startswith(source, '[\'') THEN {_parse_json_list_sql("source")}
        END"""
    return non_blank_items(
        let(
            {"source": trim_sql(text)},
            f"coalesce({json_items}, {_parse_list_literal_sql('source')})",
        )
    )


def read_list(df: DataFrame, column: str) -> Column:
    """Convert a string or array column to arrays of non-blank strings. A missing column yields empty arrays."""
    if column not in df.columns:
        return array().cast("array<string>")
    if isinstance(df.schema[column].dataType, ArrayType):
        return non_blank_items(f"cast(`{column}` AS array<string>)")
    return parse_list(f"`{column}`")


def encode_list(df: DataFrame, column: str) -> Column:
    """Serialize a list column as a JSON array. Strings pass through unchanged; a missing list becomes ``[]``."""
    if column not in df.columns:
        return lit("[]")
    is_array = isinstance(df.schema[column].dataType, ArrayType)
    return coalesce(to_json(column) if is_array else nullif(column, lit("")), lit("[]"))


def decode_list(text: Column | str) -> Column:
    """Deserialize a JSON array of strings; the exact inverse of :func:`encode_list`."""
    return from_json(text, "array<string>")
