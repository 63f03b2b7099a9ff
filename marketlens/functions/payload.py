"""Reading dictionary literals embedded in text columns.

Payloads arrive written as Python dict literals (single quotes, ``None``/``True``/
``False``) or as JSON. The bare Python tokens in value position are rewritten to their
JSON spelling, then the text is parsed by Spark's JSON reader with single quotes allowed.
Anything that is not a dictionary (NULL, empty, malformed, a bare number) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PY_TO_JSON = (("None", "null"), ("True", "true"), ("False", "false"))
_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""


def _token_pattern(token: str) -> str:
    """A bare token in value position, and all text since the last one as group 1.

    Quoted text is stepped over whole, so a token spelled inside it stays as written.
    """
    other = rf"[^'\"{token[0]}]++|{_QUOTED}|{token[0]}(?!{token[1:]}\b)"
    return rf"(?s)\G((?:{other})*+){token}(?=\s*+[,}}\]])"


def _outside_quotes(mark: str, before: str = "") -> str:
    """A character that stands outside quoted text, and all text since the last one as group 1."""
    other = rf"[^'\"{mark}]++|{_QUOTED}" + (rf"|{mark}(?!{before})" if before else "")
    return rf"(?s)\G((?:{other})*+){mark}" + (f"(?={before})" if before else "")


def _dictionary(depth: int) -> str:
    """One dictionary with balanced braces, nested up to ``depth`` levels."""
    inner = f"|{_dictionary(depth - 1)}" if depth else ""
    return rf"\{{(?:[^'\"{{}}]++|{_QUOTED}{inner})*+\}}"


_ONE_DICTIONARY = rf"(?s)\A\s*+{_dictionary(4)}\s*+\z"
#: Nearly all payloads have one pair of braces, which is quicker to see.
_FLAT_DICTIONARY = r"\A\s*+\{[^{}]*+\}\s*+\z"
_CLOSING = r"\s*+[}\])]"


_BYTE_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"


def python_literal_to_json(col: Column) -> Column:
    """Bare tokens, byte escapes, trailing commas and tuples in the spelling of JSON.

    Each step is applied only to text that may need it, as most payloads are long and plain.
    """
    text = col
    for token, json_token in _PY_TO_JSON:
        text = F.when(col.contains(token),
                      F.regexp_replace(text, _token_pattern(token), f"$1{json_token}")).otherwise(text)
    rare = text
    for pattern, replacement in ((_BYTE_ESCAPE, r"$1\\u00$2"), (_outside_quotes(",", _CLOSING), "$1"),
                                 (_outside_quotes(r"\("), "$1["), (_outside_quotes(r"\)"), "$1]")):
        rare = F.regexp_replace(rare, pattern, replacement)
    needed = col.contains("\\x") | col.contains("(") | col.contains(")") | col.rlike(f",{_CLOSING}")
    return F.when(needed, rare).otherwise(text)


def _last_of_equal_keys(payload: Column) -> Column:
    keys = F.array_distinct(F.map_keys(payload))
    last = lambda key: F.element_at(F.filter(F.map_entries(payload), lambda entry: entry["key"] == key), -1)["value"]
    return F.when(F.size(keys) < F.size(payload), F.map_from_arrays(keys, F.transform(keys, last))).otherwise(payload)


def payload_map(col: Column) -> Column:
    """The payload as ``map<string,string>``: values are the text of each literal.

    Text around the dictionary, or nesting of more than five levels, makes the payload malformed.
    Of equal keys, the last one counts.
    """
    parsed = F.from_json(python_literal_to_json(col), "map<string,string>",
                         {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "mode": "PERMISSIVE"})
    # As the argument of a function, the payload is parsed once, however often it is used.
    single = F.transform(F.array(parsed), _last_of_equal_keys)[0]
    return F.when(col.rlike(_FLAT_DICTIONARY) | col.rlike(_ONE_DICTIONARY), single)


def payload_value(payload: Column, key: str) -> Column:
    """The value for ``key`` (NULL when the key is absent or its value is None)."""
    return F.try_element_at(payload, F.lit(key))


def payload_has(payload: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(payload, F.lit(key)), F.lit(False))
