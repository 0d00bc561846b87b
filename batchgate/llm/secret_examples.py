"""Synthetic labelled findings for bootstrapping the secret classifier before real ones are reviewed.

All values come from a seeded random generator; none is a real credential.
"""

from __future__ import annotations

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from batchgate.llm.secret_features import DICTIONARY, BENIGN_KEYWORDS, SECRET_KEYWORDS

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
# Publicly known token formats as (prefix, suffix alphabet, suffix length).
_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("xoxb-", _BASE62 + "-", 48),
    ("sk_live_", _BASE62, 24),
    ("sk-", _BASE62, 48),
    ("AIza", _BASE62 + "-_", 35),
    ("eyJ", _BASE62 + "-_.", 150),
)
_PRODUCTION_PATHS = (
    None,
    None,
    None,
    ".env",
    "config/settings.yaml",
    "deploy/secrets.json",
    "src/client.py",
)
_BENIGN_PATHS = (
    "tests/fixtures/login.json",
    "docs/examples/setup.md",
    "package-lock.json",
    "go.sum",
)


class _ExampleGenerator(random.Random):
    def drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def words(self, min_words: int, max_words: int) -> list[str]:
        return self.choices(DICTIONARY, k=self.randint(min_words, max_words))

    def prose(self) -> str:
        return " ".join(
            self.drawn("etaoinshrdlu", 2, 9) for _ in range(self.randint(0, 6))
        )

    def random_value(self) -> str:
        alphabet = self.choice(
            [
                _HEX,
                _HEX.upper(),
                _BASE62,
                _BASE62 + "+/",
                _BASE62.lower(),
                _BASE62.upper(),
            ]
        )
        return self.drawn(alphabet, 16, 88)

    def placeholder(self) -> str:
        words = self.words(2, 4)
        return self.choice(
            [
                "_".join(words).upper(),
                "-".join(words),
                f"<{'-'.join(words)}>",
                f"${{{'_'.join(words).upper()}}}",
                f"{'.'.join(words)}(",
                "".join(word.title() for word in words),
                self.choice(["", *(prefix for prefix, _, _ in _TOKEN_FORMATS)])
                + self.drawn(self.choice("xX0*"), 8, 40),
                self.drawn("etaoinshrdlu", 8, 16),
            ]
        )

    def long_name(self) -> str:
        identifier = self.choice(["", "_", "-", "/"]).join(self.words(5, 9))
        word = self.drawn("eeettaaoinnshrdlucgb", 24, 60)
        return self.choice(
            [
                identifier,
                identifier.upper(),
                word,
                word.title(),
                word.upper(),
                self.drawn(string.digits, 24, 40),
            ]
        )

    def finding(
        self,
        value: str,
        keywords: tuple[str, ...],
        is_secret: bool,
        paths: tuple = _PRODUCTION_PATHS,
    ) -> dict:
        """Build a finding with ``value`` assigned to one of ``keywords``, or in prose if there are none."""
        assignment_prefix = quote = ""
        if keywords:
            quote = self.choice(['"', '"', "'", ""])
            name = self.choice(["", "", "api_", "db_"]) + self.choice(keywords)
            assignment_prefix = (
                self.choice([name, name.upper()])
                + self.choice([" = ", " = ", "=", ": ", " "])
                + quote
            )
        return {
            "value": value,
            "before": f"{self.prose()} {assignment_prefix}",
            "after": f"{quote} {self.prose()}",
            "path": self.choice(paths),
            "is_secret": is_secret,
        }

    def one_of_each_kind(self) -> list[dict]:
        prefix, alphabet, length = self.choice(_TOKEN_FORMATS)
        token = prefix + self.drawn(alphabet, length, length)
        # A short token may happen to contain only letters, which makes it resemble a long word.
        alphabetic_token = prefix + self.drawn(
            "".join(filter(str.isalpha, alphabet)), length, length
        )
        password = self.drawn(_BASE62 + "0123456789!#%&", 8, 20)
        url_context = {
            "before": f"{self.prose()} postgres://{self.choice(DICTIONARY)}:",
            "after": "@db.example.com/app",
        }
        pem_context = {
            "before": "-----BEGIN RSA PRIVATE KEY-----\n",
            "after": "\n-----END RSA PRIVATE KEY-----",
        }
        all_paths = _PRODUCTION_PATHS + _BENIGN_PATHS
        return [
            self.finding(self.random_value(), SECRET_KEYWORDS, True),
            self.finding(self.random_value(), SECRET_KEYWORDS, True),
            self.finding(password, SECRET_KEYWORDS, True),
            self.finding(token, self.choice([SECRET_KEYWORDS, ()]), True, all_paths),
            self.finding(alphabetic_token, (), True, all_paths),
            self.finding(password, (), True) | url_context,
            self.finding(self.drawn(_BASE62 + "+/\n", 100, 1600), (), True)
            | pem_context,
            self.finding(self.placeholder(), SECRET_KEYWORDS, False, all_paths),
            self.finding(self.placeholder(), (), False)
            | self.choice([url_context, {}]),
            self.finding(self.random_value(), BENIGN_KEYWORDS, False, all_paths),
            self.finding(self.random_value(), (), False, all_paths),
            self.finding(self.random_value(), SECRET_KEYWORDS, False, _BENIGN_PATHS),
            self.finding(
                self.choice(
                    [self.long_name(), str(uuid.UUID(int=self.getrandbits(128)))]
                ),
                (),
                False,
            ),
            self.finding(self.long_name(), (), False, all_paths),
        ]


def generate_synthetic_findings(
    spark: SparkSession, samples_per_kind: int = 300, seed: int = 0
) -> DataFrame:
    """Generate fake keys, tokens and passwords, plus similar-looking placeholders, digests and identifiers."""
    generator = _ExampleGenerator(seed)
    findings = [
        finding
        for _ in range(samples_per_kind)
        for finding in generator.one_of_each_kind()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(findings))
