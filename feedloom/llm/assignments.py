"""Extract assignments of literals to names from source code and configuration in any language.

A single lexer matches the syntax common to most languages, anywhere in a text:

    name = "text"      name: Type = 'text'     name := `text`     "name" => "text"
    name: word         --name=word             env["name"] = "a" + other
    <name>word</name>  name="key" value="text" name = getenv("KEY", "fallback")

An expression may reference constants, directly or as `$name` and `${name}`. Their literals then
propagate to the assignment target.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME_PATTERN = r"[^\W\d][\w.\-]*+"
_TARGET_PATTERN = re.compile(
    rf"""
    <(?P<element>{_NAME_PATTERN})>[ \t]*+(?P<content>[^<\s]++)[ \t]*+</
  | \b(?:name|key)["']?[ \t]*+[:=][ \t]*+["']?(?P<setting>{_NAME_PATTERN})["']?,?\s++["']?value["']?
    [ \t]*+[:=]
  | (?<![\w.\-])[.\-]*+(?P<name>{_NAME_PATTERN})["']?\]?[ \t]*+
    (?::[ \t]*+[A-Za-z&][\w.\[\]<>]*+[ \t]++(?==))?
    (?::=|=>|\+=|=(?!=)|:(?!:|//))
    """,
    re.VERBOSE,
)
_TOKEN_PATTERN = re.compile(
    r"""
    [ \t]*+(?:
        [bBfFrRuU@]{0,2}(?:
            \"\"\"(?P<long_double>(?s:.*?))\"\"\" | '''(?P<long_single>(?s:.*?))'''
          | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)'
          | `(?P<backtick>[^`\n]*+)`
        )
      | \$\{?(?P<variable>[^\W\d]\w*+)(?:\}|(?![^\s"'`;,)]))
      | (?P<lookup>(?i:[\w.]{0,40}?(?:getenv|get|getproperty|fetch))\([^,()\n]{1,80}+,)
      | (?P<call>[\w.]++[(\[])
      | (?P<joint>(?:\|\||\?\?|(?:\+|\.\.?|or)(?=[\s"'$])|\\\r?\n|\()\s*+)
      | (?P<word>[^\s"'`,;()\[\]{}<>]++)
    )
    """,
    re.VERBOSE,
)
_INTERPOLATION_PATTERN = re.compile(r"\$?\{([^\W\d][\w.]*+)\}|^\$([^\W\d]\w*+)$")


class Literal(NamedTuple):
    """The span of a string's content or an unquoted word, in code points."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """A target name, its expression's literals, and the indices of assignments it references."""

    name: str
    literals: list[Literal]
    sources: list[int]


def _iter_expression_terms(text: str, position: int) -> Iterator[re.Match]:
    """Yield the string, variable and word tokens of the expression starting at `position`."""
    expects_term = True
    while (token := _TOKEN_PATTERN.match(text, position)) and token.lastgroup != "call":
        if token.lastgroup in ("joint", "lookup"):
            expects_term = True
        elif expects_term or token.lastgroup in ("double", "single"):
            expects_term = False
            yield token
        else:
            return
        position = token.end()


def _unqualified_name(name: str) -> str:
    """Strip any qualifier, so that `self.key` and `Config.key` both resolve to `key`."""
    return name.rpartition(".")[2]


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in `text`, in source order.

    A reference resolves to the latest preceding assignment, falling back to the first later one.
    An unquoted word that does not name an already assigned constant is also treated as a literal.
    """
    assignments: list[Assignment] = []
    latest_index: dict[str, int] = {}
    forward_refs: dict[str, list[Assignment]] = {}

    def add_reference(referrer: Assignment, constant: str) -> None:
        if _unqualified_name(constant) in latest_index:
            referrer.sources.append(latest_index[_unqualified_name(constant)])
        else:
            forward_refs.setdefault(_unqualified_name(constant), []).append(referrer)

    position = 0
    while target := _TARGET_PATTERN.search(text, position):
        position = target.end()
        assignment = Assignment(
            target["element"] or target["setting"] or target["name"], [], []
        )
        if target["element"]:
            assignment.literals.append(Literal(*target.span("content"), quoted=True))
        for term in () if target["element"] else _iter_expression_terms(text, position):
            kind = term.lastgroup
            content = term[term.lastgroup]
            if kind in ("variable", "word"):
                if kind == "word" and _unqualified_name(content) not in latest_index:
                    assignment.literals.append(Literal(*term.span(kind), quoted=False))
                add_reference(assignment, content)
                position = term.end()
            else:
                assignment.literals.append(Literal(*term.span(kind), quoted=True))
                for braced_name, bare_name in _INTERPOLATION_PATTERN.findall(content):
                    add_reference(assignment, braced_name or bare_name)
        for referrer in forward_refs.pop(_unqualified_name(assignment.name), []):
            referrer.sources.append(len(assignments))
        latest_index[_unqualified_name(assignment.name)] = len(assignments)
        assignments.append(assignment)
    return assignments
