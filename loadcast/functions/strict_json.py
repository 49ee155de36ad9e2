"""Strict, type-preserving JSON parsing on top of ``from_json``.

Accepts RFC 8259 plus the numbers ``NaN``, ``Infinity`` and ``-Infinity``. For duplicate keys, the
last value wins. The input is preprocessed to work around five limitations of ``from_json``:

* When read as STRING, ``14`` and ``"14"`` are indistinguishable. Every string value is prefixed
  with a one-letter marker, so the first character of a *marked value* identifies its JSON type.
* It ignores trailing content after the first value. A sentinel is inserted before the final brace
  and is parsed only if that brace closes the top-level object. The sentinel is the only unmarked
  string, so no input can forge it.
* It accepts ``+Infinity``, ``+INF`` and ``-INF`` as numbers. Their ``I`` is replaced with a Unicode
  escape, which is equivalent inside a string and a syntax error outside one.
* It rejects keys longer than 50,000 characters. A long key is moved into the value of an extra
  member, with a different marker, and ``as_members`` restores it.
* It cannot return values nested more than 1,000 levels deep. Once such input has been validated,
  its deeply nested arrays and objects are emptied. Only their type is ever read.

The last two steps are a fallback for input that failed to parse and may exceed these limits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from loadcast.functions.expressions import let
from loadcast.functions.numbers import finite_or_null

STRING = "string"
NUMBER = "number"
BOOLEAN = "boolean"
NESTED = "nested"

_MARK, _NAME_MARK = "s", "k"
_SENTINEL_SUFFIX = '"_seal":"intact"}'
_ESCAPED_I = rf"\u{ord('I'):04x}"

_SPACE = r"[ \t\r\n]*"
_UP_TO_FINAL_BRACE = rf"(?s)\A{_SPACE}(\{{.*)\}}{_SPACE}\z"
_STRING_REST = r'[^"\\]*(?:\\.[^"\\]*)*+"'
_NEXT_STRING_VALUE = (
    rf'(?s)\G((?:[^"]*"{_STRING_REST}{_SPACE}:)*+[^"]*")({_STRING_REST})'
)

_LONG_NAME_CHARS = 10_000
_SHORT_STRING_REST = rf'(?:[^"\\]|\\.){{0,{_LONG_NAME_CHARS}}}+"'
_NO_LONG_NAME = rf'[^"]*+"(?:{_SHORT_STRING_REST}|{_STRING_REST}(?!{_SPACE}:))'
_NEXT_LONG_NAME = rf'(?s)\G((?:{_NO_LONG_NAME})*+[^"]*+)"({_STRING_REST})'
_DEEP_NESTING, _KEPT_DEPTH = 1000, 8
_BRACKET_SEGMENT = rf'(?s)[\[\]{{}}](?:[^"\[\]{{}}]++|"{_STRING_REST})*+'

_UNLIMITED = str(2**31 - 1)
_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}


def mark_strings(text: Column) -> Column:
    """Convert a JSON object or array to a marked value, leaving keys unchanged."""
    return regexp_replace(text, _NEXT_STRING_VALUE, f"$1{_MARK}$2")


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse the top-level fields in ``fields_ddl``. The struct is valid only if ``is_sound`` holds.

    A field declared as STRING contains a marked value of whichever JSON type the input had.
    """

    def parse_truncated(rewritten: Column) -> Column:
        return _parse_with_sentinel(
            when(
                let(_parse_with_sentinel(rewritten), is_sound),
                _truncate_nesting(rewritten),
            ),
            fields_ddl,
        )

    def parse_with_fallback(prepared: Column) -> Column:
        may_exceed_limits = (octet_length(prepared) > _DEEP_NESTING) & (
            (regexp_count(prepared, lit(r"[\[{]")) >= _DEEP_NESTING)
            | prepared.rlike(_NEXT_LONG_NAME)
        )
        fallback = let(_move_long_names_to_values(prepared), parse_truncated)
        return let(
            _parse_with_sentinel(prepared, fields_ddl),
            lambda parsed: when(
                ~is_sound(parsed) & may_exceed_limits, fallback
            ).otherwise(parsed),
        )

    return let(_append_sentinel(text), parse_with_fallback)


def try_parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse like ``parse_object``, but without the fallback.

    Cheaper to plan, but input that exceeds the key length or nesting limit fails ``is_sound``.
    """
    return _parse_with_sentinel(_append_sentinel(text), fields_ddl)


def parse_members(text: Column) -> Column:
    """Parse exactly one flat JSON object with ``as_members``; null if the text is not an object."""
    marked = _move_long_names_to_values(mark_strings(btrim(text, lit(" \t\r\n"))))
    return as_members(
        when(
            let(
                _parse_with_sentinel(
                    _move_long_names_to_values(_append_sentinel(text))
                ),
                is_sound,
            ),
            marked,
        )
    )


def is_sound(parsed: Column) -> Column:
    """Check that the input was exactly one JSON object whose members have the declared types."""
    return parsed["_seal"].eqNullSafe("intact") & parsed["_corrupt"].isNull()


def kind_of(value: Column) -> Column:
    """Return a marked value's type: STRING, NUMBER, BOOLEAN or NESTED; null for null input."""
    return (
        when(value.startswith(_MARK), STRING)
        .when(value.startswith("{") | value.startswith("["), NESTED)
        .when(value.isin("true", "false"), BOOLEAN)
        .when(value.isNotNull(), NUMBER)
    )


def as_string(value: Column) -> Column:
    """Return the decoded text of a marked string, or null for other types."""
    return when(value.startswith(_MARK), substr(value, lit(2)))


def as_integer(value: Column, data_type: str = "int") -> Column:
    """Cast a marked number with no fraction or exponent to ``data_type`` if it fits, else null."""
    return when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast(data_type))


def as_finite(value: Column) -> Column:
    """Cast a marked number to double; null for non-finite or non-numeric values."""
    return when(value.rlike(r"\A-?[0-9]"), finite_or_null(value.try_cast("double")))


def as_number(value: Column) -> Column:
    """Like ``as_finite``, but return NaN instead of null, and +/-infinity for integer overflow."""
    return coalesce(as_integer(value, "double"), as_finite(value), lit(math.nan))


def as_array(value: Column) -> Column:
    """Return the marked elements of a marked array, or null for other types."""
    return from_json(when(value.startswith("["), value), "ARRAY<STRING>", _OPTIONS)


def as_members(value: Column) -> Column:
    """Return a marked object's ``key`` and marked ``value`` pairs, or null for other types.

    Preserves order and duplicate keys.
    """

    def holds_long_name(member: Column) -> Column:
        return member["value"].startswith(_NAME_MARK).eqNullSafe(True)

    def restore_long_names(members: Column) -> Column:
        def restore_name(member: Column, index: Column) -> Column:
            previous = get(members, index - 1)
            restored = member.withField("key", substr(previous["value"], lit(2)))
            return when(holds_long_name(previous), restored).otherwise(member)

        return F.filter(
            transform(members, restore_name), lambda member: ~holds_long_name(member)
        )

    def parse_map(marked: Column) -> Column:
        return from_json(
            when(marked.startswith("{"), marked), "MAP<STRING, STRING>", _OPTIONS
        )

    return let(map_entries(let(value, parse_map)), restore_long_names)


def _append_sentinel(text: Column) -> Column:
    def close_with_sentinel(unclosed: Column) -> Column:
        marked = mark_strings(_invalidate_nonstandard_numbers(unclosed))
        return when(unclosed.rlike(rf"\A\{{{_SPACE}\z"), "{" + _SENTINEL_SUFFIX).when(
            unclosed != "", concat(marked, lit("," + _SENTINEL_SUFFIX))
        )

    return let(regexp_extract(text, _UP_TO_FINAL_BRACE, 1), close_with_sentinel)


def _parse_with_sentinel(prepared: Column, fields_ddl: str = "") -> Column:
    schema = ", ".join(filter(None, [fields_ddl, "_seal STRING, _corrupt STRING"]))
    return from_json(prepared, schema, _OPTIONS)


def _move_long_names_to_values(marked: Column) -> Column:
    return regexp_replace(marked, _NEXT_LONG_NAME, f'$1"":"{_NAME_MARK}$2,""')


def _truncate_nesting(valid_json: Column) -> Column:
    """Empty the arrays and objects nested deeper than ``_KEPT_DEPTH`` in valid JSON.

    The text is split before each bracket. Depth is the number of opening minus closing brackets,
    so it can be derived from a segment's overall index and its index among segments of the same
    kind (opening or closing).
    """

    def bracket_balance(segment: Column, index_in_kind: Column) -> Column:
        return 2 * index_in_kind + 1 - segment["place"]

    def is_opening(segment: Column) -> Column:
        return kind_of(segment["text"]) == NESTED

    def truncate_opening(segment: Column, index_in_kind: Column) -> Column:
        depth = bracket_balance(segment, index_in_kind)
        text = segment["text"]
        bracket_only = when(depth == _KEPT_DEPTH + 1, left(text, lit(1)))
        return segment.withField(
            "text", when(depth <= _KEPT_DEPTH, text).otherwise(bracket_only)
        )

    def truncate_segments(segments: Column) -> Column:
        closing = F.filter(segments, lambda segment: ~is_opening(segment))
        retained = concat(
            transform(F.filter(segments, is_opening), truncate_opening),
            F.filter(
                closing, lambda segment, i: -bracket_balance(segment, i) <= _KEPT_DEPTH
            ),
        )
        return array_join(sort_array(retained)["text"], "")

    segment_texts = regexp_extract_all(valid_json, lit(_BRACKET_SEGMENT), 0)
    indexed = transform(
        segment_texts, lambda text, i: struct(i.alias("place"), text.alias("text"))
    )
    return let(indexed, truncate_segments)


def _invalidate_nonstandard_numbers(text: Column) -> Column:
    escaped = text
    for prefix in ("+I", "-INF"):
        escaped = replace(escaped, lit(prefix), lit(prefix.replace("I", _ESCAPED_I)))
    return when(text.contains("+I") | text.contains("INF"), escaped).otherwise(text)
