"""Candidate secret detection and feature extraction for the random forest classifier."""

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

CONTEXT_CHARS = 60
SHORTEST_WORD, LONGEST_WORD = 3, 12
# Words common in identifiers and placeholders, regardless of the corpus language.
CODE_WORDS = frozenset(
    "access account api application auth build change client config connection controller data database default dummy "
    "env environ example factory false file get handler here image index insert key lib main manager module name none "
    "null pass password path placeholder provider redacted replace request required response sample secret server "
    "service session set settings src string test the this todo token true update user util value xxx your".split()
)

# URLs and bearer headers can contain a secret but are not secrets themselves.
_NOT_URL_OR_BEARER = r"""(?!["']?(?:(?:\w++:)?//|Bearer\b))"""
# A complete assigned value: quoted, unquoted up to whitespace or the next parameter, or the text of an XML element.
_VALUE_PATTERN = r"""(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|((?:[^\s"',;&.]|[,;&.](?!\w++=|\s|\Z))++))"""
_ASSIGNMENT_PATTERN = re.compile(
    rf"(?>:=|=>|:|={{1,3}})[ \t]*+{_NOT_URL_OR_BEARER}{_VALUE_PATTERN}|>{_NOT_URL_OR_BEARER}([^<>\n]++)</"
)
_PASSWORD_PHRASE_PATTERN = re.compile(rf"assword (?:is|was) {_VALUE_PATTERN}")
_DELIMITER_PATTERN = re.compile("[:=>]")
_MIN_UNNAMED_LENGTH = 6
# Generic candidates in any text: an assigned token, or a long run of characters typical of API keys.
_CANDIDATE_PATTERN = re.compile(
    r"""(?:[:=]>?(?! ?Bearer )|Bearer )[ \t]{0,3}["']?(?!//)([^\s"',;:=]{6,}+={0,2})"""
    r"""|(?<![\w+/-])([A-Za-z0-9_+/-]{16,}+(?:={1,2}+(?![^\s,;.]))?)(?![\w=])"""
)
_CHAR_CLASSES = (
    dict.fromkeys(ascii_lowercase, 0)
    | dict.fromkeys(ascii_uppercase, 1)
    | dict.fromkeys(digits, 2)
)
_OTHER_CHAR_CLASS = 3
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HEX_PATTERN = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_NEIGHBOURS = 3
# Context word categories. Each category is also a feature, so the training data need not contain every word in it.
_WORD_KINDS = {
    "<credential>": "apikey auth bearer credential key pass passphrase passwd password pin pw pwd secret token",
    "<digest>": "checksum commit digest etag hash id integrity md revision sha uuid",
    "<fixture>": "docs example examples fixture fixtures mock sample spec test tests",
}
_KIND_OF_WORD = {
    word: kind for kind, words in _WORD_KINDS.items() for word in words.split()
}
_CREDENTIAL_SUFFIXES = ("password", "passwd", "secret", "token")


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Return the sorted ``(start, end)`` spans of candidate secrets.

    A value assigned to a credential name is returned in full, regardless of its length or characters, as is any
    other single-word quoted value or element text. The remaining text is searched for key-like tokens.
    """
    value_spans = sorted(
        {
            *_find_credential_values(text),
            *(
                match.span(match.lastindex)
                for match in _PASSWORD_PHRASE_PATTERN.finditer(text)
            ),
        }
    )
    single_word_spans = [
        (start, end) for start, end in value_spans if " " not in text[start:end]
    ]

    def is_part_of_value(start: int, end: int) -> bool:
        index = bisect(single_word_spans, (start, len(text)))
        return index > 0 and end <= single_word_spans[index - 1][1]

    key_like_spans = (
        match.span(match.lastindex) for match in _CANDIDATE_PATTERN.finditer(text)
    )
    return sorted(
        {
            *value_spans,
            *(span for span in key_like_spans if not is_part_of_value(*span)),
        }
    )


def _find_credential_values(text: str) -> Iterator[tuple[int, int]]:
    last_end = 0
    for delimiter in _DELIMITER_PATTERN.finditer(text):
        pos = delimiter.start()
        name = _WORD_PATTERN.findall(
            text[max(pos - CONTEXT_CHARS, 0) : pos].rpartition("\n")[2]
        )[-1:]
        is_credential = "<credential>" in map(_classify_word, name)
        is_delimited = delimiter[0] == ">" or text[pos : pos + CONTEXT_CHARS].lstrip(
            ":=> \t"
        ).startswith(("'", '"'))
        if (
            pos >= last_end
            and (is_credential or is_delimited)
            and (match := _ASSIGNMENT_PATTERN.match(text, pos))
        ):
            value = match[match.lastindex]
            if is_credential or len(value) >= _MIN_UNNAMED_LENGTH and " " not in value:
                last_end = match.end()
                yield match.span(match.lastindex)


def _classify_word(word: str) -> str | None:
    word = word.lower()
    return (
        "<credential>"
        if word.endswith(_CREDENTIAL_SUFFIXES)
        else _KIND_OF_WORD.get(word)
    )


def measures(value: str, dictionary: Set[str]) -> list[float]:
    """Compute length, entropy, dictionary coverage, a hex flag, and character class ratios and transition rates."""
    classes = [_CHAR_CLASSES.get(char, _OTHER_CHAR_CLASS) for char in value]
    bigram_counts = Counter(pairwise(classes))
    size = max(len(value), 1)
    transitions = [
        bigram_counts[first, second] / size for first in range(4) for second in range(4)
    ]
    change_rate = (
        sum(
            count for (first, second), count in bigram_counts.items() if first != second
        )
        / size
    )
    entropy = -sum(
        count / size * math.log2(count / size) for count in Counter(value).values()
    )
    class_ratios = [classes.count(char_class) / size for char_class in range(4)]
    is_hex = float(bool(_HEX_PATTERN.fullmatch(value)))
    return [
        len(value),
        entropy,
        _dictionary_coverage(value.lower(), dictionary) / size,
        is_hex,
        change_rate,
        *class_ratios,
        *transitions,
    ]


def describe(
    value: str, before: str, after: str, path: str, dictionary: Set[str]
) -> tuple[list[float], list[str]]:
    """Return the numeric features and token features of a finding.

    The tokens are the nearest words on the same line, the words in the path, and the value's prefix, each tagged with
    its source. The numeric features are its ``measures``, flags for the word categories found in its context and
    name, and a flag for whether the value is assigned.
    """
    preceding = _WORD_PATTERN.findall(before.rpartition("\n")[2])[-_NEIGHBOURS:]
    following = _WORD_PATTERN.findall(after.partition("\n")[0])[:_NEIGHBOURS]
    context = {
        "before": preceding,
        "after": following,
        "path": _WORD_PATTERN.findall(path),
    }
    flags = [
        kind in map(_classify_word, words)
        for words in (*context.values(), preceding[-1:])
        for kind in _WORD_KINDS
    ]
    flags.append(before.rstrip(" \t\"'").endswith((":", "=", ">", " is", " was")))
    tokens = [
        f"{source}:{word.lower()}"
        for source, words in context.items()
        for word in words
    ]
    return [*measures(value, dictionary), *map(float, flags)], [
        *tokens,
        f"start:{value[:4]}",
    ]


def _dictionary_coverage(value: str, dictionary: Set[str]) -> int:
    """Return the maximum number of characters covered by non-overlapping dictionary words."""
    best = [0]
    for end in range(1, len(value) + 1):
        starts = range(max(end - LONGEST_WORD, 0), end - SHORTEST_WORD + 1)
        best.append(
            max(
                [
                    best[-1],
                    *(
                        best[start] + end - start
                        for start in starts
                        if value[start:end] in dictionary
                    ),
                ]
            )
        )
    return best[-1]
