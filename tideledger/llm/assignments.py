"""Extract name-literal pairs from source code and configuration files in any language.

An assignment consists of a target, an operator and terms: quoted strings, bare configuration values,
and names of constants, possibly concatenated. This covers ``a = "x"``, ``a: str = "x" + b``,
``a := "x"``, ``"a": "x"``, ``c["a"] = b``, ``'a' => 'x'``, ``A=x``, ``a: ${B}`` and ``<a>x</a>``.
A value may span lines in triple quotes, in parentheses or as a YAML block. A lookup's default is
treated as its value, as in ``a = getenv("A", "x")`` and ``a = env.A || "x"``.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import takewhile

# Repeatedly doubling a constant would exhaust memory, so a constant-folded value keeps only a prefix and
# suffix of this length, plus counts of the characters in between. That is all that scoring needs.
_AFFIX_LENGTH = 128
# Keeps counts within float range. Once one character reaches this count, any other character yields the maximum score.
_MAX_COUNT = 1 << 100

_TARGET_PATTERN = re.compile(
    r"""
      (?<![\w.-]) -{0,2}+ (?P<name> [A-Za-z_][\w.-]*+ ) ["']? \]? [ \t]*+
      (?: : [ \t]*+ &?[A-Za-z_][\w.\[\]]*+ [ \t]++ (?==) )?     # a type annotation
      (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+
    | < (?P<tag> [A-Za-z_][\w.-]*+ ) > (?P<content> [^<>\n]++ ) </ (?P=tag) >
    """,
    re.VERBOSE,
)
_TERM_PATTERN = re.compile(
    r"""
      [bfru]{0,2} (?P<fence> "{3} | '{3} ) (?P<lines> (?: (?!(?P=fence)) [^\\] | \\[\s\S] )*+ ) (?P=fence)
    | [bfru]{0,2} (?P<quote> ["'`] ) (?P<string> (?: (?!(?P=quote)) [^\\\n] | \\. )*+ ) (?P=quote)
    | \$ \{? (?P<variable> [A-Za-z_]\w*+ ) \}?
    | (?P<bare> [^\s"'`,;&=:()\[\]{}<>]++ ={0,2} )
    """,
    re.VERBOSE,
)
_OPERATOR_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\|\||\?\?|or\b|\.(?=[ \t"'$])|(?=["']))[ \t]*+"""
)
_OPENING_PATTERN = re.compile(
    r"""\(\s*+|(?:\w++\.)*+(?:get|getenv|env|fetch|getProperty)\(\s*+["'][\w.-]*+["']\s*+,\s*+"""
)
_OPERATOR_IN_PARENS_PATTERN = re.compile(r"""\s*+(?:\+|(?=[bfru]{0,2}["']))\s*+""")
_BLOCK_HEADER_PATTERN = re.compile(r"[|>][+-]?[ \t]*+\r?\n")
_NON_EMPTY_LINE_PATTERN = re.compile(
    r"^(?P<indent> *+)(?P<content>[^\r\n]++)", re.MULTILINE
)
_END_OF_VALUE_PATTERN = re.compile(
    r"""[;&"']|[ \t]*+(?:[\r\n]|\Z)|[ \t]++(?:#|//|--|\w++=)"""
)
_PLACEHOLDER_PATTERN = re.compile(r"\$?\{([A-Za-z_]\w*+)\}|\$([A-Za-z_]\w*+)")


@dataclass
class Assignment:
    """A parsed assignment whose ``value`` is constant-folded from its own ``literals`` and earlier ``sources``.

    Literals are text spans, and sources are indices into the list of assignments. For a long constant,
    ``value`` holds the prefix and suffix, and ``middle`` counts the characters between them.
    """

    name: str
    value: str = ""
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    middle: Mapping[str, int] = field(default_factory=dict)

    def extend(self, value: str, middle_counts: Mapping[str, int]) -> None:
        """Append a literal, or another constant's prefix, suffix and middle character counts."""
        self.value += value
        if len(self.value) > 2 * _AFFIX_LENGTH:
            counts = Counter(self.value[_AFFIX_LENGTH:-_AFFIX_LENGTH])
            counts.update(self.middle)
            counts.update(middle_counts)
            self.middle = {
                character: min(count, _MAX_COUNT) for character, count in counts.items()
            }
            self.value = self.value[:_AFFIX_LENGTH] + self.value[-_AFFIX_LENGTH:]
        elif middle_counts:
            self.middle = middle_counts

    def outline(self) -> str:
        """Return the constant with the characters between its prefix and suffix deduplicated."""
        return (
            self.value[:_AFFIX_LENGTH]
            + "".join(self.middle)
            + self.value[_AFFIX_LENGTH:]
        )

    def character_counts(self) -> Counter[str]:
        """Count the occurrences of each character in the full constant."""
        return Counter(self.value) + Counter(self.middle)


def parse_assignments(text: str) -> list[Assignment]:
    """Parse the assignments in ``text`` in order, propagating each constant until its name is reassigned."""
    assignments: list[Assignment] = []
    constants: dict[str, int] = {}
    for target in _TARGET_PATTERN.finditer(text):
        assignment = Assignment(target["name"] or target["tag"])
        for term in _parse_value(target, constants):
            if isinstance(term, int):
                assignment.sources.append(term)
                assignment.extend(assignments[term].value, assignments[term].middle)
            else:
                assignment.literals.append(term)
                assignment.extend(text[term[0] : term[1]], {})
        constants[_unqualified_name(assignment.name)] = len(assignments)
        assignments.append(assignment)
    return assignments


def _parse_value(
    target: re.Match, constants: dict[str, int]
) -> Iterator[tuple[int, int] | int]:
    """Yield a value's terms: XML element content, YAML block lines indented past the key, or concatenated terms."""
    text = target.string
    if target["tag"]:
        yield target.span("content")
    elif header := _BLOCK_HEADER_PATTERN.match(text, target.end()):
        key_indent = target.start() - text.rfind("\n", 0, target.start()) - 1
        lines = takewhile(
            lambda line: len(line["indent"]) > key_indent,
            _NON_EMPTY_LINE_PATTERN.finditer(text, header.end()),
        )
        yield from (line.span("content") for line in lines)
    else:
        yield from _parse_terms(text, target.end(), constants)


def _parse_terms(
    text: str, start: int, constants: dict[str, int]
) -> Iterator[tuple[int, int] | int]:
    """Yield the literal spans and constant indices of the expression that begins at ``start``."""
    opening = _OPENING_PATTERN.match(text, start)
    term = _TERM_PATTERN.match(text, opening.end() if opening else start)
    while term:
        name = _unqualified_name(term["variable"] or term["bare"] or "")
        if term["quote"] or term["fence"]:
            yield from _parse_string_parts(
                text, *term.span("string" if term["quote"] else "lines"), constants
            )
        elif name in constants:
            yield constants[name]
        elif (
            term["bare"]
            and term.start() == start
            and _END_OF_VALUE_PATTERN.match(text, term.end())
        ):
            yield term.span()
            return
        operator = (
            _OPERATOR_IN_PARENS_PATTERN if opening else _OPERATOR_PATTERN
        ).match(text, term.end())
        term = operator and _TERM_PATTERN.match(text, operator.end())


def _parse_string_parts(
    text: str, start: int, end: int, constants: dict[str, int]
) -> Iterator[tuple[int, int] | int]:
    for placeholder in _PLACEHOLDER_PATTERN.finditer(text, start, end):
        name = placeholder[1] or placeholder[2]
        if name in constants:
            if start < placeholder.start():
                yield start, placeholder.start()
            yield constants[name]
            start = placeholder.end()
    if start < end:
        yield start, end


def _unqualified_name(qualified_name: str) -> str:
    return qualified_name.rpartition(".")[2]
