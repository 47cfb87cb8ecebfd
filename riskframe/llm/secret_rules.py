"""Secret detection rules and batch scanning of texts."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.ragged import to_python_list

_ALPHANUMERIC_PATTERN = re.compile(r"[A-Za-z0-9]+")
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]+")
_HEX_PATTERN = re.compile(r"(?:0x)?[0-9A-Fa-f]+")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{3,}|(?<![A-Za-z0-9])[A-Z]{3,}(?![A-Za-z0-9])")
# Longer keys reuse the entropy threshold for this length, which is a lower bound on their own.
_MAX_MODELLED_LENGTH = 256


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports each captured ``group`` meeting the minimum length and entropy.

    Matches of ``pattern`` are leftmost and non-overlapping. The pattern must be valid in both RE2 and Python, so it
    cannot use lookaround. Character classes and case folding are ASCII-only. ``min_entropy`` is in bits per character.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """The rule's kind and a hash of its fields, so any edit invalidates previous scans of a blob."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, start, end)`` for each finding. Offsets are in code points and ``end`` is exclusive.

        RE2 cheaply filters out most texts, but does not report capture groups or matches after the first.
        """
        match_mask = pc.match_substring_regex(texts, self.pattern)
        find_matches = re.compile(self.pattern, re.ASCII).finditer
        for row, text in zip(
            np.flatnonzero(match_mask).tolist(),
            to_python_list(texts.filter(match_mask)),
            strict=True,
        ):
            for match in find_matches(text):
                secret = match[self.group] or ""
                if len(secret) >= self.min_length and self.is_random(secret):
                    yield row, *self.span(match)

    def span(self, match: re.Match) -> tuple[int, int]:
        return match.span(self.group)

    def is_random(self, secret: str) -> bool:
        return entropy(secret) >= self.min_entropy


@dataclass(frozen=True)
class ContextRule(Rule):
    """A rule that validates ``group`` but reports the span of the ``context`` group (the whole match by default)."""

    context: int = 0

    def span(self, match: re.Match) -> tuple[int, int]:
        return match.span(self.context)


@dataclass(frozen=True)
class RandomKeyRule(Rule):
    """A rule that also accepts matches below ``min_entropy`` if they contain a random-looking key.

    Short keys rarely reach an entropy threshold tuned for long ones. A key is a substring of at least ``min_length``
    characters whose entropy is at most ``deviations`` standard deviations below the mean for random strings of the
    same length and alphabet. Entropy cannot distinguish keys from words, so a single-case candidate must contain a
    digit, and words may make up at most ``max_word_share`` of the letters in a mixed-case candidate. Hexadecimal
    strings are handled by a separate rule.
    """

    deviations: float = 4.0
    max_word_share: float = 0.75

    def is_random(self, secret: str) -> bool:
        tokens = {
            *_ALPHANUMERIC_PATTERN.findall(secret),
            *_BASE64_PATTERN.findall(secret),
        }
        return super().is_random(secret) or any(
            self._is_key(token) for token in tokens if len(token) >= self.min_length
        )

    def _is_key(self, token: str) -> bool:
        if token in (token.lower(), token.upper()):
            alphabet_size = 36
            is_plausible = token.isalnum() and not token.isalpha()
        else:
            alphabet_size = 62 if token.isalnum() else 64
            is_plausible = sum(
                map(len, _WORD_PATTERN.findall(token))
            ) <= self.max_word_share * sum(map(str.isalpha, token))
        mean, stddev = random_entropy(
            min(len(token), _MAX_MODELLED_LENGTH), alphabet_size
        )
        return (
            is_plausible
            and not _HEX_PATTERN.fullmatch(token)
            and entropy(token) >= mean - self.deviations * stddev
        )


def entropy(text: str) -> float:
    """Return the Shannon entropy of ``text`` in bits per character."""
    return sum(
        count / len(text) * math.log2(len(text) / count)
        for count in Counter(text).values()
    )


@cache
def random_entropy(length: int, alphabet: int) -> tuple[float, float]:
    """Return the mean and approximate standard deviation of the ``entropy`` of a random string.

    The string consists of ``length`` uniform draws from ``alphabet`` symbols.
    """
    prob, counts = 1 / alphabet, np.arange(length + 1)
    weights = np.array(
        [
            math.comb(length, n) * prob**n * (1 - prob) ** (length - n)
            for n in range(length + 1)
        ]
    )
    bits = counts / length * np.log2(length / np.maximum(counts, 1))
    (bits_var, covariance), (_, counts_var) = np.cov(
        bits, counts, aweights=weights, ddof=0
    )
    # Symbol counts sum to the fixed length, so the variance explained by the counts cancels out.
    return float(alphabet * weights @ bits), math.sqrt(
        alphabet * max(bits_var - covariance**2 / counts_var, 0)
    )


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of common credentials.
CREDENTIAL_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,8}-----((?:-?[\w\s+/=:,\\])+)",
        1,
        min_length=32,
    ),
    Rule("web_token", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})", group=1),
    Rule("bearer", r"(?i)\bbearer ([\w+/.~=-]{20,})", group=1, min_entropy=3.5),
    Rule("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{4,128})@", group=1),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    RandomKeyRule("random", r"[\w+/=-]{32,}", min_length=32, min_entropy=4.6),
)

DEFAULT_RULES = BASE_RULES + CREDENTIAL_RULES

# Reports cover the whole assignment, starting at the keyword, whereas redaction removes only the value.
REPORT_RULES = (
    *(ContextRule(*astuple(rule)) if rule.group else rule for rule in BASE_RULES),
    *CREDENTIAL_RULES,
)
