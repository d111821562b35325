"""Synthetic training data for the secret scanner, for use until reviewed findings are available.

Values are randomly generated to resemble common secrets and false positives. None is real.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydown.functions.constants import constant_array
from paydown.llm.secret_features import DICTIONARY

HEX = "0123456789abcdef"
BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits
BASE64 = BASE62 + "+/"

SECRET_NAMES = (
    "token api_key secret password auth_token client_secret accessKey pwd".split()
)
HARMLESS_NAMES = (
    "commit sha256 md5 checksum request_id etag uuid integrity public_key".split()
)
PLAIN_NAMES = "note class name title file url status value".split()
ASSIGNMENTS = (
    ('{} = "', '"'),
    ("{}='", "'"),
    ('"{}": "', '",'),
    ("{}=", ""),
    ("{}: ", ""),
)

SETTINGS_FILES = (".env", "config/settings.py", "deploy/values.yaml", "app.properties")
EXAMPLE_FILES = (
    "tests/test_login.py",
    "docs/readme.md",
    "package-lock.json",
    "examples/demo.js",
)
OTHER_FILES = ("", "src/main.py", "forum", "notes.txt")


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    rng = random.Random(seed)
    schema = "value string, before string, after string, path string, is_secret boolean"
    findings = constant_array(
        (_random_finding(rng) for _ in range(n_findings)), f"struct<{schema}>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(findings))


def _random_finding(draw: random.Random) -> dict:
    # Each case is (value generator, key names or None for a bare value, label).
    generate_value, key_names, is_secret = draw.choice(
        [
            (_random_provider_key, SECRET_NAMES + PLAIN_NAMES, True),
            (_random_provider_key, None, True),
            (_random_token, SECRET_NAMES, True),
            (_random_digest, SECRET_NAMES, True),
            (_random_password, SECRET_NAMES, True),
            (_random_token, HARMLESS_NAMES, False),
            (_random_digest, HARMLESS_NAMES + PLAIN_NAMES, False),
            (_random_digest, None, False),
            (_random_placeholder, SECRET_NAMES, False),
            (_random_benign_value, HARMLESS_NAMES + PLAIN_NAMES, False),
            (_random_benign_value, None, False),
            (_random_key_name, None, False),
        ]
    )
    prefix, suffix = draw.choice(ASSIGNMENTS) if key_names else ("", "")
    prefix = prefix.format(draw.choice(key_names or [""]))
    correlated_paths = (
        SETTINGS_FILES if is_secret == (draw.random() < 0.8) else EXAMPLE_FILES
    )
    return {
        "value": generate_value(draw),
        "before": " ".join([*draw.sample(DICTIONARY, draw.randrange(5)), prefix]),
        "after": " ".join([suffix, *draw.sample(DICTIONARY, draw.randrange(5))]),
        "path": draw.choice(correlated_paths + OTHER_FILES),
        "is_secret": is_secret,
    }


def _random_provider_key(draw: random.Random) -> str:
    pem_body = "\n".join(
        _random_string(draw, BASE64, 64) for _ in range(draw.randint(1, 4))
    )
    return draw.choice(
        [
            "AKIA" + _random_string(draw, BASE32, 16),
            "AKIA" + _random_string(draw, string.ascii_uppercase + string.digits, 16),
            "AIza" + _random_string(draw, BASE62 + "-_", 35),
            "ghp_" + _random_string(draw, BASE62, 36),
            "sk_live_" + _random_string(draw, BASE62, 24),
            f"xoxb-{_random_string(draw, string.digits, 12)}-{_random_string(draw, BASE62, 24)}",
            ".".join(
                "eyJ" + _random_string(draw, BASE62 + "-_", n) for n in (33, 60, 40)
            ),
            f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
        ]
    )


def _random_token(draw: random.Random) -> str:
    return _random_string(draw, draw.choice([BASE62, BASE64]), draw.randint(20, 64))


def _random_digest(draw: random.Random) -> str:
    lengths = draw.choice([[32], [40], [40], [64], [8, 4, 4, 4, 12]])
    digest = "-".join(_random_string(draw, HEX, length) for length in lengths)
    return digest.upper() if draw.random() < 0.25 else digest


def _random_password(draw: random.Random) -> str:
    word, suffix = _random_string(draw, string.ascii_lowercase, 6), _random_string(
        draw, string.digits + "!#", 3
    )
    return draw.choice(
        [
            word.title() + suffix,
            _random_string(draw, BASE62 + "!#$%*", draw.randint(8, 20)),
        ]
    )


def _random_placeholder(draw: random.Random) -> str:
    name = "_".join(draw.sample(DICTIONARY, draw.randint(2, 4)))
    masked = draw.choice("xX*0") * draw.randint(8, 40)
    env_var = f"${{{name.upper()}}}"
    return draw.choice([name, name.upper(), name.replace("_", "."), env_var, masked])


def _random_benign_value(draw: random.Random) -> str:
    words = draw.sample(DICTIONARY, draw.randint(3, 5))
    consonants = _random_string(draw, "bcdfghlmnprst", draw.randint(4, 12))
    pseudoword = "".join(consonant + draw.choice("aeiou") for consonant in consonants)
    digits = _random_string(draw, string.digits, draw.randint(8, 22))
    return draw.choice(
        [
            words[0] + "".join(word.title() for word in words[1:]),
            draw.choice("-_/").join([*words, digits[:4]]),
            "-".join([pseudoword[:5], pseudoword[5:], digits[:4]]),
            draw.choice(
                [
                    pseudoword,
                    pseudoword.title(),
                    pseudoword.upper(),
                    pseudoword[:6] + pseudoword.title(),
                ]
            ),
            f"20{digits[:2]}-0{digits[2]}-1{digits[3]}T1{digits[4]}",
            digits,
        ]
    )


def _random_key_name(draw: random.Random) -> str:
    """Generate a long key name with a digit and optional "=", which can itself be a candidate."""
    words = draw.sample(DICTIONARY, draw.randint(1, 3))
    product = _random_string(draw, string.ascii_lowercase, draw.randint(1, 5))
    words.insert(
        draw.randrange(4),
        product + _random_string(draw, string.digits, draw.randint(1, 3)),
    )
    words.append(draw.choice(SECRET_NAMES + HARMLESS_NAMES + PLAIN_NAMES))
    snake_case = "_".join(words)
    camel_case = words[0] + "".join(word.title() for word in words[1:])
    return draw.choice([snake_case, snake_case.upper(), camel_case]) + draw.choice(
        ["", "="]
    )


def _random_string(draw: random.Random, alphabet: str, length: int) -> str:
    return "".join(draw.choices(alphabet, k=length))
