"""Synthetic labelled findings to bootstrap the classifier when no reviewed findings are available yet.

Real credentials cannot be distributed, so every value is randomly generated to resemble either a
credential or a common scanner false positive.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession

from wearline.llm.secret_features import CONTEXT_CHARS
from wearline.session import create_small_df

LABELLED_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
# Prefix, alphabet and length of the keys issued by well-known providers.
_PROVIDER_KEY_FORMATS = [
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("xoxb-", _BASE62 + "-", 48),
    ("sk_live_", _BASE62, 24),
    ("AIza", _BASE62 + "_-", 35),
]
# Variable names for credentials and non-secret identifiers, and the assignment syntax used with both.
_SECRET_NAMES = [
    "password",
    "db_password",
    "pwd",
    "secret",
    "client_secret",
    "token",
    "api_key",
    "ACCESS_KEY",
]
_NON_SECRET_NAMES = [
    "commit",
    "revision",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "uuid",
    "integrity",
]
_ASSIGNMENTS = ["=", " = ", '="', ' = "', ": ", '": "', " = '"]
_CREDENTIAL_PREFIXES = [
    "Authorization: Bearer ",
    "postgres://admin:",
    "https://deploy:",
]
# Abbreviations and numeric suffixes that are common in source code identifiers.
_TECH_TERMS = [
    "b",
    "utf",
    "int",
    "x",
    "ipv",
    "v",
    "sha",
    "iso",
    "rfc",
    "ssl",
    "tls",
    "crc",
    "py",
    "cp",
    "af",
    "win",
    "idx",
]
_TECH_TERM_NUMBERS = [
    "1",
    "2",
    "3",
    "4",
    "6",
    "8",
    "16",
    "32",
    "64",
    "86",
    "128",
    "256",
    "509",
    "1252",
    "8859",
]
_SAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "README.md",
]
_PATHS = [
    "",
    "",
    "web",
    "forum",
    "src/main.py",
    ".env",
    "config/production.yaml",
    "deploy/run.sh",
    *_SAMPLE_PATHS,
]


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Set[str], n_findings: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `n_findings` LABELLED_SCHEMA rows, about half of them secrets, using `dictionary` words as context."""
    generator = _FindingGenerator(sorted(dictionary), seed)
    return create_small_df(
        spark, (generator.finding() for _ in range(n_findings)), LABELLED_SCHEMA
    )


class _FindingGenerator:
    def __init__(self, words: list[str], seed: int):
        self._words = words
        self._random = random.Random(seed)

    def finding(self) -> tuple[str, str, str, str, bool]:
        choice = self._random.choice
        path = choice(_PATHS)
        is_secret = self._random.random() < 0.5
        left_context, value = (
            self._secret()
            if is_secret
            else choice([self._lookalike, self._source_code])()
        )
        if self._random.random() < 0.1:
            # A weak password counts as a leak, except in tests, docs and examples, where it is a placeholder.
            left_context = self._secret_lead()
            is_secret = path not in _SAMPLE_PATHS
            value = choice([str.lower, str.title])(self._phrase("", 1, 2)) + self._draw(
                string.digits, 1, 4
            )
        before = f"{self._phrase(' ', 0, 6)} {left_context}"[-CONTEXT_CHARS:]
        return value, before, f" {self._phrase(' ', 0, 4)}", path, is_secret

    def _secret(self) -> tuple[str, str]:
        choice = self._random.choice
        prefix, alphabet, length = choice(_PROVIDER_KEY_FORMATS)
        provider_key = prefix + self._draw(alphabet, length, length)
        hex_key = choice([str.lower, str.upper])(self._draw(_HEX, 12, 64))
        return choice(
            [
                ("", provider_key),
                (choice([self._secret_lead(), self._harmless_lead()]), provider_key),
                (self._secret_lead(), hex_key + choice(["", "", "", ".", "!!", "###"])),
                (self._secret_lead(), choice([self._draw(_HEX, 8, 20), self._uuid()])),
                (
                    self._secret_lead(),
                    self._draw(choice([_BASE62, _BASE64, _BASE62 + "!#$%&*@"]), 8, 48),
                ),
                ("", self._draw(choice([_BASE62, _BASE64]), 32, 64)),
                ("-----BEGIN RSA PRIVATE KEY-----\n", self._draw(_BASE64, 64, 400)),
            ]
        )

    def _lookalike(self) -> tuple[str, str]:
        choice = self._random.choice
        name = self._phrase("_", 2, 4)
        digest = choice([str.lower, str.upper])(self._draw(_HEX, 16, 64))
        placeholders = [
            name,
            name.upper(),
            f"your_{name}_here",
            f"<{name}>",
            f"${{{name.upper()}}}",
            f"{name}()",
        ]
        dummy_values = [
            choice("xX*0") * self._random.randint(6, 40),
            "1234567890",
            "abcdefgh",
            self._phrase("", 1, 1),
        ]
        identifiers = [
            self._phrase(choice("_-/"), 3, 6),
            self._phrase(" ", 3, 5).title().replace(" ", ""),
        ]
        return choice(
            [
                (
                    self._harmless_lead(),
                    choice([digest, self._uuid(), self._draw(_BASE64, 16, 400)]),
                ),
                ("", choice([digest, self._uuid()])),
                ("", self._draw(choice([string.digits, string.digits + "-"]), 16, 24)),
                (self._secret_lead(), choice(placeholders)),
                (self._secret_lead(), choice(dummy_values)),
                (
                    choice(["", self._secret_lead()]),
                    choice(_PROVIDER_KEY_FORMATS)[0]
                    + choice("X0") * self._random.randint(16, 36),
                ),
                (
                    choice(["", "name = "]),
                    choice(identifiers) + self._draw(string.digits, 1, 4),
                ),
            ]
        )

    def _source_code(self) -> tuple[str, str]:
        choice = self._random.choice
        name = choice([str.lower, str.upper, str.title])(
            self._code_name(choice(["_", "_", "-", ""]), 3, 6)
        )
        path = choice(["", "/", "//"]) + "/".join(
            self._code_name(choice("_-"), 1, 3) for _ in range(choice([2, 3, 5]))
        )
        charsets = [
            string.ascii_uppercase,
            string.ascii_lowercase,
            string.digits,
            choice(["+/", "-_", "_", "abcdef"]),
        ]
        bitmask = "0x" + self._draw(choice([_HEX, "0f", "0F7"]), 14, 32)
        number = choice([bitmask, self._draw(string.digits, 12, 20) + "e-08"])
        attribute = f"{choice(['self', self._code_name('', 1, 1)])}.{self._code_name('_', 1, 3)}"
        expression = choice([attribute, self._code_name("_", 1, 3)]) + choice(
            ["", ")", "):", "(", f"({attribute}", "[0]"]
        )
        return choice(
            [
                (
                    choice(["", "def ", "self.", self._code_name("_", 1, 2) + " = "]),
                    name,
                ),
                (choice(["", '"', "https://example."]), choice([path, path.upper()])),
                (
                    choice(["", "alphabet = '"]),
                    "".join(self._random.sample(charsets, choice([2, 3, 4]))),
                ),
                (choice(["", "limit = "]), number),
                (choice(_SECRET_NAMES) + choice(["=", " = ", ": "]), expression),
            ]
        )

    def _code_name(self, separator: str, min_parts: int, max_parts: int) -> str:
        choice = self._random.choice
        stems = (
            choice([choice(self._words), choice(_TECH_TERMS)])
            for _ in range(self._random.randint(min_parts - 1, max_parts - 1))
        )
        parts = [
            choice(self._words),
            *(stem + choice(["", choice(_TECH_TERM_NUMBERS)]) for stem in stems),
        ]
        return separator.join(self._random.sample(parts, len(parts)))

    def _secret_lead(self) -> str:
        choice = self._random.choice
        return (
            choice(_CREDENTIAL_PREFIXES)
            if self._random.random() < 0.15
            else choice(_SECRET_NAMES) + choice(_ASSIGNMENTS)
        )

    def _harmless_lead(self) -> str:
        return self._random.choice(_NON_SECRET_NAMES) + self._random.choice(
            [" ", " ", *_ASSIGNMENTS]
        )

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _phrase(self, separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self._random.getrandbits(128), version=4))
