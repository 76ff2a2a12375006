"""Candidate detection and feature extraction for the secret classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise

# Size of the context window on each side of a candidate.
CONTEXT_CHARS = 60
MIN_WORD_LETTERS = 4

# Documented access key formats: AWS, GitHub, GitLab, Slack, Stripe, Google, npm, and JSON Web Tokens.
_PROVIDER_KEY_PATTERN = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16,}|(?i:gh[pousr]_)[A-Za-z0-9]{20,}|github_pat_\w{20,}|glpat-[\w-]{20,}"
    r"|(?i:xox[abprs]-)[\w-]{10,}|(?i:[sr]k_live_)\w{16,}|AIza[\w-]{35}|npm_[A-Za-z0-9]{36}"
    r"|eyJ[\w-]{8,512}\.[\w-]{8,}\.[\w-]{8,}"
)
_CREDENTIAL_NAME_PATTERN = r"passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|(?:api|access|auth|private)[_-]?key"
# Private key body, whose line breaks may be JSON-escaped. A short line matches only before the
# END marker, so that the match for a truncated key does not consume the words that follow it.
_BREAK = r"(?:(?:\s|\\[nr])++)"
_KEY_LINE = r"[A-Za-z0-9+/=]{16,}"
_KEY_BODY_PATTERN = rf"{_KEY_LINE}(?:{_BREAK}{_KEY_LINE})*(?:{_BREAK}[A-Za-z0-9+/=]+(?={_BREAK}?-----END))?"
# Group 1 of each pattern captures the candidate. Earlier kinds take priority when candidates overlap.
SECRET_PATTERNS = {
    "private_key": rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----{_BREAK}?({_KEY_BODY_PATTERN})",
    "issued_key": rf"\b({_PROVIDER_KEY_PATTERN})",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{3,256})@",
    "assigned_value": rf"""(?i:{_CREDENTIAL_NAME_PATTERN})\w{{0,20}}["']?[ \t]{{0,3}}[:=][ \t]{{0,3}}["']?([^\s"',;]{{6,}})""",
    "opaque_string": r"(?!(?<=\\)[nr])([A-Za-z0-9+/_-]{16,}=?=?)",
}
# Matches every text that contains a candidate, and is cheap enough to run on the whole corpus.
CANDIDATE_PREFILTER_PATTERN = r"[0-9:=_-]|AKIA|ASIA|AIza|eyJ"

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in SECRET_PATTERNS.items()
}
_PROVIDER_KEY_RE = re.compile(_PROVIDER_KEY_PATTERN, re.ASCII)
_DIGIT_RE = re.compile("[0-9]")
_LETTERS_RE = re.compile(rf"[a-z]{{{MIN_WORD_LETTERS},}}")
_ASSIGNMENT_RE = re.compile(r"""[:=]\s*["']?$""")
# Context keywords that indicate a credential or a non-secret identifier, respectively.
_CREDENTIAL_CONTEXT_RE = re.compile(
    rf"{_CREDENTIAL_NAME_PATTERN}|private key|authorization|://[^\s:/@]+:$",
    re.IGNORECASE,
)
_NON_SECRET_CONTEXT_RE = re.compile(
    r"commit|revision|sha-?\d|md5|checksum|digest|hash|etag|integrity|uuid|(?<![a-z])id\b|base64|example",
    re.IGNORECASE,
)
# Paths of tests, docs and examples, and paths of live configuration.
_SAMPLE_PATH_RE = re.compile(
    r"test|spec|example|sample|fixture|mock|docs?\b|readme|tutorial", re.IGNORECASE
)
_CONFIG_PATH_RE = re.compile(
    r"\.env|config|settings|credential|secret|deploy|\.(?:ya?ml|ini|tf)$", re.IGNORECASE
)
_MAX_WORD_LETTERS = 16

FEATURE_NAMES = (
    "length",
    "entropy",
    "digit_share",
    "upper_share",
    "symbol_share",
    "has_issued_shape",
    "has_code_syntax",
    "class_transitions",
    "repeat_transitions",
    "counting_transitions",
    "dictionary_coverage",
    "in_sample_path",
    "in_config_path",
    "is_assigned",
    "credential_word_before",
    "credential_word_near",
    "harmless_word_before",
    "harmless_word_near",
)


def find_candidates(text: str) -> Iterator[tuple[int, int, str]]:
    """Return `(start, end, kind)` for each candidate in `text`, in order, merging overlapping matches."""
    matches = sorted(
        (*match.span(1), priority, kind)
        for priority, (kind, pattern) in enumerate(_COMPILED_PATTERNS.items())
        for match in pattern.finditer(text)
        if kind != "opaque_string" or _DIGIT_RE.search(match[1])
    )
    merged: list[tuple[int, int, int, str]] = []
    for start, end, priority, kind in matches:
        if merged and start < merged[-1][1]:
            start, prev_end, *prev_priority_and_kind = merged.pop()
            end, (priority, kind) = max(end, prev_end), min(
                [priority, kind], prev_priority_and_kind
            )
        merged.append((start, end, priority, kind))
    return ((start, end, kind) for start, end, _, kind in merged)


def extract_features(
    value: str, before: str, after: str, path: str, dictionary: Set[str]
) -> list[float]:
    """Compute features from a candidate `value`, its context and its document path, in FEATURE_NAMES order."""
    n_chars = max(len(value), 1)
    n_pairs = max(len(value) - 1, 1)
    char_classes = [_character_class(character) for character in value]
    delta_counts = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    left_context = " ".join(before.split()[-3:])
    nearby_context = " ".join([*before.split()[-6:], *after.split()[:3]])
    return [
        len(value),
        -sum(n / n_chars * math.log2(n / n_chars) for n in Counter(value).values()),
        *(char_classes.count(name) / n_chars for name in ("digit", "upper", "symbol")),
        bool(_PROVIDER_KEY_RE.match(value)),
        any(
            opening in value and closing in value
            for opening, closing in ("()", "[]", "{}", "<>")
        ),
        sum(first != second for first, second in pairwise(char_classes)) / n_pairs,
        delta_counts[0] / n_pairs,
        delta_counts[1] / n_pairs,
        _count_dictionary_letters(value, dictionary) / n_chars,
        bool(_SAMPLE_PATH_RE.search(path)),
        bool(_CONFIG_PATH_RE.search(path)),
        bool(_ASSIGNMENT_RE.search(before)),
        *(
            bool(pattern.search(context))
            for pattern in (_CREDENTIAL_CONTEXT_RE, _NON_SECRET_CONTEXT_RE)
            for context in (left_context, nearby_context)
        ),
    ]


def _character_class(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "symbol"


def _count_dictionary_letters(value: str, dictionary: Set[str]) -> int:
    """Count the letters covered by dictionary words, using greedy longest-match search."""
    total = 0
    for letters in _LETTERS_RE.findall(value.lower()):
        pos = 0
        while pos < len(letters):
            lengths = range(
                min(_MAX_WORD_LETTERS, len(letters) - pos), MIN_WORD_LETTERS - 1, -1
            )
            match_length = next(
                (n for n in lengths if letters[pos : pos + n] in dictionary), 0
            )
            total, pos = total + match_length, pos + max(match_length, 1)
    return total
