"""Secret classifier features, derived from a finding's ``value``, ``path``, ``before`` and ``after``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Context keywords that indicate a credential or a benign random string, respectively.
SECRET_KEYWORDS = (
    "key",
    "token",
    "secret",
    "password",
    "passwd",
    "pwd",
    "credential",
    "auth",
    "bearer",
)
BENIGN_KEYWORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "md5",
    "revision",
    "sha1",
    "sha256",
    "uuid",
)

# Words commonly found in placeholders and identifiers.
DICTIONARY = tuple("""
    access account admin api app application auth bar base build cache change changeme client code config
    connection content context data database default demo dev dummy enter env environ environment error
    example factory fake field file foo from get handler header here host index input insert item key list
    local login main manager message method model name none null number object option param pass password
    path placeholder private project property provider public put read redacted replace request required
    resource response result sample secret self server service session set setting settings source string
    system test text the this todo token type undefined update user username value variable version with your
    """.split())

# Documented prefixes of tokens issued by well-known services.
TOKEN_PREFIX = (
    r"(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ)"
)


def feature_columns() -> dict[str, Column]:
    """Return numeric feature columns by name. Null inputs are treated as empty strings."""
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def matches_per_char(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    word_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    secret_pattern, benign_pattern = (
        f"(?i)(?:{'|'.join(words)})" for words in (SECRET_KEYWORDS, BENIGN_KEYWORDS)
    )
    features = {
        "length": length,
        "class_transitions": matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
        - 1 / length,
        "letter_digit_transitions": matches_per_char(
            "[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"
        ),
        "repeats": matches_per_char(r"(.)(?=\1)"),
        "digits": matches_per_char("[0-9]"),
        "punctuation": matches_per_char("[^a-zA-Z0-9]"),
        "alphabet": F.size(F.array_distinct(F.split(value, ""))),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(value), word_pattern, "")) / length,
        "token_prefix": value.rlike(f"^{TOKEN_PREFIX}"),
        "harmless_path": path.rlike(
            r"(?i)(\b|_)(tests?|specs?|fixtures?|examples?|docs?|lock|sum)(\b|_)"
        ),
        "settings_path": path.rlike(
            r"(?i)\.env|config|secret|credential|\.(ya?ml|ini|properties|pem)$"
        ),
        "secret_name": before.rlike(secret_pattern + r"\w{0,20}\W{0,12}$"),
        "harmless_name": before.rlike(benign_pattern + r"\w{0,20}\W{0,12}$"),
        "secret_word_after": after.rlike(secret_pattern),
        "harmless_word_after": after.rlike(benign_pattern),
        "url_password": before.rlike(r":$") & after.startswith("@"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
