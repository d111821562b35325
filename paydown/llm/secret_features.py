"""The pattern for candidate secrets, and features that separate them from false positives."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48

CANDIDATE_PATTERN = "|".join(
    [
        # A PEM private key block.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]*+(?:-----END [A-Z ]{0,20}KEY-----)?",
        # A quoted or unquoted value after an equals sign or a colon.
        r"""(?<=[=:] ?["'])[^\s"']{6,}+(?=["'])""",
        r"""(?<=[=:] ?)(?!//)[^\s"'@,;&<>]{8,}+""",
        # A long token that is not a plain word, including any further JWT segments.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|A[KS]IA))"
        r"[\w+/-]++(?:\.[\w-]{16,}+){0,2}={0,2}",
    ]
)

# Common words in identifiers, placeholders and prose.
DICTIONARY = """
    access account add admin all and api app application array auth base body buffer build cache
    change check class client code column com config connection content context controller count
    create data database date default delete dev document dummy element enter env error event
    example factory false field file filter find for form format from function get group handler
    header here host image index info input insert instance item java json key language lib line
    list load local log main manager map message method model module name new node none not null
    number object option order org output page parser password path placeholder post process
    project property provider public query read redacted release replace report request resource
    response result sample script search secret server service session set settings size source
    src start state static status store stream string system table task template test text the
    this time todo token true type undefined update url user util value version view web with
    write xxx your
""".split()

# Context keywords that indicate a secret or a harmless random value, respectively.
SECRET_WORDS = (
    "secret token password passwd pwd passphrase key apikey credentials auth bearer"
)
HARMLESS_WORDS = (
    "sha md hash checksum digest commit revision id uuid guid etag integrity public"
)

# Path keywords for example or generated files, and for config files that tend to hold secrets.
EXAMPLE_PATHS = (
    "test tests spec example examples sample fixtures mock docs readme lock changelog"
)
SETTINGS_PATHS = (
    "env config conf settings credentials secrets properties deploy ini pem"
)


def features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build numeric features from a candidate, its surrounding text and its document path."""
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    before = F.substring_index(before, "\n", -1)
    words_before, words_after, path_words = map(
        _normalize_words, (before, F.substring_index(after, "\n", 1), path)
    )
    is_url_password = before.rlike(r"://[^\s/:]+:$") & after.startswith("@")

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    feature_cols = {
        "length": length,
        "transitions": F.regexp_count(value, F.lit(r"[a-z]+|[A-Z]+|\d+|[^a-zA-Z\d]+"))
        / length,
        "doubled": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        "digits": match_ratio(r"\d+"),
        "capitals": match_ratio("[A-Z]+"),
        "separators": match_ratio("[-_./]+"),
        "hexadecimal": match_ratio("[0-9a-fA-F-]+"),
        "dictionary_coverage": match_ratio(dictionary_pattern, F.lower(value)),
        "example_path": path_words.rlike(_keyword_pattern(EXAMPLE_PATHS)),
        "settings_path": path_words.rlike(_keyword_pattern(SETTINGS_PATHS)),
        "assigned": before.rlike(r"""[=:] ?["']?$"""),
        "named_secret": words_before.rlike(_keyword_pattern(SECRET_WORDS) + "$")
        | is_url_password,
        "secret_word_before": words_before.rlike(_keyword_pattern(SECRET_WORDS)),
        "harmless_word_before": words_before.rlike(
            _keyword_pattern(HARMLESS_WORDS) + "(?:[a-z]+ )?$"
        ),
        "secret_word_after": words_after.rlike(_keyword_pattern(SECRET_WORDS)),
    }
    return {name: feature.cast("double") for name, feature in feature_cols.items()}


def _normalize_words(text: Column) -> Column:
    """Normalize to lowercase ASCII words with one space on each side, splitting camelCase."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.lower(F.regexp_replace(padded, "(?<=[a-z])(?=[A-Z])|[^a-zA-Z]+", " "))


def _keyword_pattern(keywords: str) -> str:
    return f" (?:{'|'.join(keywords.split())}) "
