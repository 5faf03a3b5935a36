"""Strict JSON parsing. As in ``conversions``, functions take and return SQL expression strings.

Spark's parsers stop after the first value on a line, so they accept ``{"a": 1} junk`` as an
object. Here each line is wrapped in a two-element array whose second element, a sentinel, is
reached only if the line contains exactly one value. The wrapper and sentinel keys are randomly
generated per process, so input cannot spoof them.

This fast path handles nearly all lines, but it normalizes unquoted numbers, makes nested values
indistinguishable from strings, and cannot return deeply nested values. It also rejects very long
keys and excessive key hash collisions. Only lines that may be affected fall back to a second, exact
parse, with numbers quoted, nested values replaced and keys converted to values.
"""

import uuid
from collections.abc import Callable, Mapping

from mainstreet.functions.text import sql_literal, quoted

_LINE, _END, _NESTED = (
    f"{name}_{uuid.uuid4().hex}" for name in ("_line", "_end", "_nested")
)
_NO_LIMIT = 2**31 - 1
_STRICT = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '{_NO_LIMIT}',
    'maxNumLen', '{_NO_LIMIT}',
    'maxStringLen', '{_NO_LIMIT}',
    'columnNameOfCorruptRecord', '_error'
)"""
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


def evaluate_once(expression: str) -> str:
    """Wrap an expression in a single-row generator, to be selected with an alias.

    Catalyst inlines a plain expression into every filter and field access that uses it, which
    would parse each line many times. Generators are not inlined.
    """
    return f"explode_outer(array({expression}))"


def _numbers_quoted(line: str) -> str:
    """Quote numeric literals so that Spark does not normalize them when reading them as strings."""
    prefix_pattern = rf'(?:"{_STRING_BODY}"|[^"0-9-]++)*+'
    return rf"""regexp_replace({line}, r'\G({prefix_pattern})({_NUMBER})(?!\s*:)', '$1"$2"')"""


def _prefix_strings(line: str) -> str:
    """Prefix each key and string with ``s``, so a value's first character identifies its type."""
    return f"""regexp_replace({line}, r'"({_STRING_BODY}"?)', '"s$1')"""


def _replace_keys(line: str, replacement: str) -> str:
    """Replace keys at any depth with ``replacement``, in which ``$2`` is the quoted key."""
    prefix_pattern = rf'(?:[^"]++|"{_STRING_BODY}"(?!\s*+:))*+'
    return rf"""regexp_replace({line}, r'\G({prefix_pattern})("{_STRING_BODY}")', '$1{replacement}')"""


def _parse_entries(flat_json: str) -> str:
    """Parse a well-formed object without nested keys into a ``(key, value)`` array, as written."""
    objects = _replace_keys(flat_json, '"":0},{"key":$2,"value"')
    entry_type = "struct<key: string, value: string>"
    parsed = f"from_json(concat('[', {objects}, ']'), 'array<{entry_type}>', {_STRICT})"
    return f"filter({parsed}, entry -> entry.key IS NOT NULL)"


def _parse_single_object(line: str, object_type: str) -> str:
    parsed = f"""from_json(
        concat('{{"{_LINE}":[', {line}, ',{{"{_END}":0}}]}}'),
        '{_LINE} array<{object_type}>, _error string',
        {_STRICT}
    )"""
    is_valid = f"p._error IS NULL AND size(p.{_LINE}) = 2 AND get(p.{_LINE}, 1).{_END} IS NOT NULL"
    return f"transform(array({parsed}), p -> IF({is_valid}, p.{_LINE}[0], NULL))[0]"


def _is_object(line: str) -> str:
    """Check for a single JSON object, blanking keys and skipping values to avoid parser limits."""
    with_empty_keys = _replace_keys(line, '"":$2,""')
    return f"{_parse_single_object(with_empty_keys, f'struct<{_END}: string>')} IS NOT NULL"


def _replace_nested_values(line: str, placeholder: str) -> str:
    """Replace each nested value in a well-formed object with ``placeholder``.

    The placeholder expression can refer to the value's opening bracket as ``piece``.
    """
    tokens = rf"""regexp_extract_all({line}, r'(?:"{_STRING_BODY}"|[^"\[\]{{}}]++)++|.', 0)"""
    depth_delta = "CASE WHEN piece IN ('{', '[') THEN 1 WHEN piece IN ('}', ']') THEN -1 ELSE 0 END"
    output_token = f"IF(seen.depth = 1 AND piece IN ('{{', '['), {placeholder}, piece)"
    return f"""aggregate(
        {tokens},
        struct(0 AS depth, '' AS kept),
        (seen, piece) -> struct(
            seen.depth + {depth_delta} AS depth,
            IF(seen.depth > 1, seen.kept, concat(seen.kept, {output_token})) AS kept
        )
    ).kept"""


def parse_string_fields(
    line: str, reparse_checks: Mapping[str, Callable[[str], str]]
) -> str:
    """Parse a line into a struct with one string field per key in ``reparse_checks``.

    The result is null unless the line is a single JSON object. ``reparse_checks[key](value)`` must
    be true wherever number normalization of ``value`` could affect the result. Objects and arrays
    are returned as a placeholder that ``is_container`` detects.
    """
    fields = ", ".join(f"{quoted(key)}: string" for key in (*reparse_checks, _END))
    field_refs = {key: f"quick.{quoted(key)}" for key in reparse_checks}
    first_chars = ", ".join(f"ascii({ref})" for ref in field_refs.values())
    needs_reparse = " OR ".join(
        [
            "quick IS NULL",
            f"arrays_overlap(array({first_chars}), array(ascii('{{'), ascii('[')))",
            *(reparse_checks[key](ref) for key, ref in field_refs.items()),
        ]
    )
    flat_json = _numbers_quoted(_replace_nested_values(line, f"'\"{_NESTED}\"'"))
    last_values = ", ".join(
        f"try_element_at(filter(entries, e -> e.key = {sql_literal(key)}), -1).value AS {quoted(key)}"
        for key in (*reparse_checks, _END)
    )
    extracted = f"transform(array({_parse_entries(flat_json)}), entries -> struct({last_values}))[0]"
    exact_parse = f"IF({_is_object(line)}, {extracted}, NULL)"
    fast_parse = _parse_single_object(line, f"struct<{fields}>")
    return f"transform(array({fast_parse}), quick -> IF({needs_reparse}, {exact_parse}, quick))[0]"


def is_container(text: str) -> str:
    """Check whether a field from ``parse_string_fields`` was an object or array, not a scalar."""
    return f"{text} <=> '{_NESTED}'"


def infer_key_types(line: str) -> str:
    """Return an array of ``(json_key, json_type)``; null unless the line is a single JSON object.

    The type is string, number, boolean, object, array or the literal "null". For duplicate
    top-level keys, the last value is used.
    """
    indexed = (
        "transform(fields, (entry, place) -> struct(entry.key AS key, place, entry))"
    )
    deduplicated = f"""transform(array(sort_array({indexed})), sorted ->
        filter(sorted, (one, n) -> NOT one.key <=> get(sorted, n + 1).key).entry)[0]"""
    has_duplicate_keys = "size(array_distinct(fields.key)) < size(fields)"
    json_type = """CASE coalesce(left(entry.value, 1), 'n')
        WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    fast_parse = f"map_entries({_parse_single_object(_prefix_strings(line), 'map<string, string>')})"
    exact_parse = _parse_entries(
        _prefix_strings(_replace_nested_values(line, "IF(piece = '{', '{}', '[]')"))
    )
    return f"""transform(
        array(coalesce({fast_parse}, IF({_is_object(line)}, {exact_parse}, NULL))),
        fields -> transform(
            IF({has_duplicate_keys}, {deduplicated}, fields),
            entry -> struct(substring(entry.key, 2) AS json_key, {json_type} AS json_type)
        )
    )[0]"""
