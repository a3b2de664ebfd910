"""Labeling functions. Each takes a candidate span and votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from borrowdesk.llm.pii import gazetteers

Labeler = Callable[[Column], Column]


def usual_format(span: Column) -> Column:
    """Regex: vote 1 if the value matches its kind's standard format and is not the fractional part of a decimal."""
    formats = {
        "email": r"\.[A-Za-z]{2,}$",
        "ip": r"^[1-9]",
        "card": r"^(\d{15,16}|\d{4}([ -]\d{4,6}){2,3})$",
        "phone": r"^\+[1-9]",
        "account": r"^\d{4}([ -]?\d{4}){3}$",
        "ssn": r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)",
        "local_phone": r"^(\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\2\d{4}|0\d( \d\d){4})$",
        "address": r"^[1-9]",
        "person": rf"^{_regex_alternation(gazetteers.TITLES)}\.? ",
    }
    return _vote(
        _matches_by_kind(span, "value", formats) & ~span["before"].rlike(r"\d\.\z"), 1
    )


def check_digits(span: Column) -> Column:
    """Checksum: vote 1 if the value's check digits are valid and -1 if they are invalid."""
    return _vote(span["valid"], 1) + _vote(~span["valid"], -1)


def dummy_value(span: Column) -> Column:
    """Regex: vote -1 for placeholder values, i.e. a single repeated digit or a run of x characters."""
    return _vote(span["value"].rlike(r"^\W*(\d)(\W*\1)+$|[xX]{6}"), -1)


def known_beginning(span: Column) -> Column:
    """Gazetteer: vote 1 if the value starts with a given name, a card network prefix or an API key prefix."""
    card_prefix_pattern = f"^{_regex_alternation(gazetteers.CARD_PREFIXES)}"
    prefix_patterns = {
        "card": card_prefix_pattern,
        "account": rf"{card_prefix_pattern}[\d -]{{13,}}",
        "person": rf"(^| ){_regex_alternation(gazetteers.GIVEN_NAMES)}[ -]",
        "secret": f"^{_regex_alternation(gazetteers.KEY_PREFIXES)}",
    }
    return _vote(_matches_by_kind(span, "value", prefix_patterns), 1)


def known_ending(span: Column) -> Column:
    """Gazetteer: vote 1 if a name ends with a surname and -1 if it ends with a place or organisation word."""

    def ends_with(words: Iterable[str]) -> Column:
        return _matches_by_kind(
            span, "value", {"person": f"[ -]{_regex_alternation(words)}$"}
        )

    return _vote(ends_with(gazetteers.SURNAMES), 1) + _vote(
        ends_with(gazetteers.INSTITUTION_WORDS), -1
    )


def cue_before(span: Column) -> Column:
    """Context: vote 1 if the preceding few words contain a cue word for the span's kind."""
    cues = {
        **gazetteers.CUES,
        "account": gazetteers.CUES["card"],
        "local_phone": gazetteers.CUES["phone"],
    }
    cue_patterns = {
        kind: rf"(?iuU)\b{_regex_alternation(words)}\b" for kind, words in cues.items()
    }
    return _vote(_matches_by_kind(span, "before", cue_patterns), 1)


def counter_cue_before(span: Column) -> Column:
    """Context: vote -1 if the preceding word or two indicate a non-PII value, e.g. a version, order number or hash."""
    return _vote(
        span["before"].rlike(
            rf"(?i)\b{_regex_alternation(gazetteers.NEGATIVE_CUES)}(\W+(id|no|number))?\W*$"
        ),
        -1,
    )


def inside_something_else(span: Column) -> Column:
    """Context: vote -1 if the span is part of a path, a file name or a longer number."""
    return _vote(
        span["before"].rlike(r"(/|\d[.,])\z")
        | span["after"].rlike(r"^(/|[.,]\d|\.[a-z]{2,4}\b)"),
        -1,
    )


LABELERS: tuple[Labeler, ...] = (
    usual_format,
    check_digits,
    dummy_value,
    known_beginning,
    known_ending,
    cue_before,
    counter_cue_before,
    inside_something_else,
)


def _vote(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def _matches_by_kind(span: Column, field: str, patterns: Mapping[str, str]) -> Column:
    return coalesce(
        *(
            when(span["kind"] == kind, span[field].rlike(regex))
            for kind, regex in patterns.items()
        )
    )


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"
