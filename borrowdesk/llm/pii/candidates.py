"""Extraction of candidate PII spans. All searches run in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column

from borrowdesk.llm.batches import map_texts
from borrowdesk.llm.pii import gazetteers

# Base kinds are rule-based and always reported. All other kinds go through the classifier.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "account",
    "iban",
    "ssn",
    "local_phone",
    "birth_date",
    "address",
    "person",
    "secret",
)

_CANDIDATE_SCHEMA = "struct<kind string, start long, end long, value string, before string, after string, valid boolean>"
_CONTEXT_CHARS = 32
_VALUE_CHARS = 80

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")

_NAME = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_UPPERCASE_START_PATTERN = rf"""
      (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?)
    | (?P<person>(?:(?:{"|".join(gazetteers.TITLES)})\.?|{"|".join(gazetteers.GIVEN_NAMES)})(?:[ -]{_NAME}){{1,3}})
"""
_DIGIT_START_PATTERN = rf"""
      (?P<account>[0-9]{{12,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}})
    | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
    | (?P<birth_date>[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}[./][0-9]{{1,2}}[./][0-9]{{4}})
    | (?P<local_phone>(?:\([0-9]{{3}}\)[ ]?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}
                     |0[0-9]{{1,4}}(?:[ /-][0-9]{{2,8}}){{1,4}})
    | (?P<address>[0-9]{{1,5}}(?:[ ]{_NAME}){{1,3}}[ ](?:{"|".join(gazetteers.STREET_WORDS)}))
"""
_SECRET = r"(?P<secret>(?=[A-Za-z0-9_-]{20})[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+)"
_CANDIDATE_PATTERN = re.compile(
    rf"(?<![\w-])(?:(?=[A-Z])(?:{_UPPERCASE_START_PATTERN})|(?=[0-9(])(?:{_DIGIT_START_PATTERN})|{_SECRET})(?!\w)",
    re.VERBOSE,
)


def candidates(text_col: str) -> Column:
    """Return an array of the text's candidate spans, sorted by ``start`` and then in ``KINDS`` order.

    Each span has a ``kind``, plus ``start`` and exclusive ``end`` offsets in code points. It also carries the labeler
    inputs: the truncated ``value``, the context ``before`` and ``after`` it, and whether its checksum is ``valid``
    (null if it has no checksum).
    """
    return map_texts(
        lambda texts: [_extract_candidates(text) for text in texts],
        f"array<{_CANDIDATE_SCHEMA}>",
        text_col,
    )


def split_at_candidates(text_col: str) -> Column:
    """Split the text into one segment per group of overlapping candidates, or an empty array if there are none.

    Each segment has its own ``offset``, ``text`` and ``candidates``, so it can be rewritten independently.
    """
    return_type = f"array<struct<offset: long, text: string, candidates: array<{_CANDIDATE_SCHEMA}>>>"
    return map_texts(
        lambda texts: [_pieces(text) for text in texts], return_type, text_col
    )


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each base kind's leftmost non-overlapping matches that pass validation. Failed matches are not retried."""
    yield from _find_emails(text)
    rules = (
        ("ip", _IP, _has_valid_octets),
        ("card", _CARD, _passes_luhn),
        ("phone", _PHONE, _has_phone_length),
    )
    for kind, pattern, is_valid in rules:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _extract_candidates(text: str) -> list[tuple]:
    spans = [
        (match.lastgroup, *match.span()) for match in _CANDIDATE_PATTERN.finditer(text)
    ]
    records, base_end = [], 0
    for kind, start, end in sorted(
        [*find_base_spans(text), *spans],
        key=lambda span: (span[1], KINDS.index(span[0])),
    ):
        if kind in BASE_KINDS:
            base_end = max(base_end, end)
        elif end <= base_end:
            continue
        value = text[start : min(end, start + _VALUE_CHARS)]
        valid = (
            _passes_mod_97(value)
            if kind == "iban"
            else True if kind == "card" else None
        )
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        after = text[end : end + _CONTEXT_CHARS]
        records.append((kind, start, end, value, before, after, valid))
    return records


def _pieces(text: str) -> list[tuple]:
    offsets, groups, max_end = [], [], 0
    for candidate in _extract_candidates(text):
        _, start, end, *_ = candidate
        if start >= max_end:
            offsets.append(start if groups else 0)
            groups.append([])
        groups[-1].append(candidate)
        max_end = max(max_end, end)
    return [
        (start, text[start:end], group)
        for (start, end), group in zip(pairwise([*offsets, len(text)]), groups)
    ]


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find emails by scanning backwards from each @. Matching the local part first would rescan every long word."""
    search_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(_MAILBOX_CHARS)
        )
        if start < match.start():
            yield "email", start, match.end()
            search_start = match.end()
        else:
            search_start = match.start()


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(number: str) -> bool:
    digits = _NON_DIGIT.sub("", number)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _has_phone_length(number: str) -> bool:
    return 9 <= len(_NON_DIGIT.sub("", number)) <= 15


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )
