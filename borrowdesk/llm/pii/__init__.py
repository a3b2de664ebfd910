"""PII detection in text using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Expectation-maximisation
estimates each labeler's reliability from the votes across the corpus, and its soft labels train the span classifier.
"""

from borrowdesk.llm.pii.candidates import BASE_KINDS, KINDS
from borrowdesk.llm.pii.model import SpanClassifier, fit_span_classifier
from borrowdesk.llm.pii.spans import find_personal_data, redact, span_list

__all__ = [
    "BASE_KINDS",
    "KINDS",
    "SpanClassifier",
    "find_personal_data",
    "fit_span_classifier",
    "redact",
    "span_list",
]
