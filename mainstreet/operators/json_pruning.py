"""Pruning of JSON text, for documents without a schema. It runs inside tasks.

Built-in expressions cannot recurse, and they respell numbers. Here the open containers are kept on
a stack, so depth has no limit, and every surviving key and value stays as it was written.
"""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

_TOKEN = re.compile(
    r""" "(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
    | -?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?
    | true | false | null | [^ \t\n\r]""",
    re.VERBOSE,
)
_CLOSERS = {"{": "}", "[": "]"}


class PrunedValue(NamedTuple):
    """A value's text, and the ``(path, json_type, element_count)`` of what survives in it."""

    text: str
    fields: list[tuple[str, str, int | None]]


def _parse_scalar(token: str) -> PrunedValue:
    if token == "null":
        return PrunedValue(token, [])
    if token in ("true", "false"):
        return PrunedValue(token, [("", "boolean", None)])
    if len(token) > 1 and token[0] == '"':
        return PrunedValue(token, [("", "string", None)])
    if "0" <= token[-1:] <= "9":
        return PrunedValue(token, [("", "number", None)])
    raise ValueError(f"{token!r} is no JSON value")


class _Container:
    """An object or array being read. Within an array, it is ``verbatim``."""

    def __init__(self, opener: str, verbatim: bool):
        self.opener = opener
        self.closer = _CLOSERS[opener]
        self.verbatim = verbatim
        self._keys: list[str] = []
        self.values: list[PrunedValue] = []

    def start_member(self, token: str, tokens: Iterator[str]) -> str:
        """Read the key, if it is an object; return the first token of the member's value."""
        if self.opener == "[":
            return token
        if len(token) < 2 or token[0] != '"' or next(tokens, "") != ":":
            raise ValueError(f"{token!r} is no JSON key")
        self._keys.append(token)
        return next(tokens, "")

    def close(self) -> PrunedValue:
        """The container without its nulls. Of a key written twice, the last value counts."""
        if self.opener == "[":
            texts = [text for text, _ in self.values if self.verbatim or text != "null"]
            return PrunedValue(
                f"[{','.join(texts)}]", [("", "array", len(texts))] if texts else []
            )
        members = {
            json.loads(key): (key, value) for key, value in zip(self._keys, self.values)
        }
        texts = [
            f"{key}:{text}"
            for key, (text, left) in members.values()
            if self.verbatim or left
        ]
        fields = [
            (f".{name}{path}", kind, count)
            for name, (_, value) in members.items()
            for path, kind, count in value.fields
        ]
        return PrunedValue("{" + ",".join(texts) + "}", fields)


def pruned(text: str) -> PrunedValue:
    """Prune one JSON value; each path starts with a dot. Anything else is a ``ValueError``."""
    tokens = (match[0] for match in _TOKEN.finditer(text))
    token, stack = next(tokens, ""), []
    while True:
        if token in _CLOSERS:
            verbatim = bool(stack) and (stack[-1].verbatim or stack[-1].opener == "[")
            stack.append(_Container(token, verbatim))
            if (token := next(tokens, "")) != stack[-1].closer:
                token = stack[-1].start_member(token, tokens)
                continue
            value = stack.pop().close()
        else:
            value = _parse_scalar(token)
        while (token := next(tokens, "")) != "," or not stack:
            if not stack and not token:
                return value
            if not stack or token != stack[-1].closer:
                raise ValueError(f"{token!r} cannot follow a JSON value")
            stack[-1].values.append(value)
            value = stack.pop().close()
        stack[-1].values.append(value)
        token = stack[-1].start_member(next(tokens, ""), tokens)


def pruned_document(line: str | None) -> tuple[str, list] | None:
    """The pruned text and its fields, with paths in UTF-8; None unless the line is one object."""
    try:
        text, fields = pruned(line or "")
    except ValueError:
        return None
    listed = [
        (path[1:].encode(errors="replace"), kind, count) for path, kind, count in fields
    ]
    return (text, listed) if text.startswith("{") else None
