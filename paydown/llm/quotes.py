"""Parse nested quote levels in email and forum replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paydown.llm.tables import let

QUOTE_MARKS = r"^[ \t]*>[> \t]*"
ATTRIBUTION = r"(?iu)(?:wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$"


def parse_quoted_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` (0 if unquoted) and ``body`` without quote markers.

    Attribution lines such as "Ann wrote:" are dropped when they introduce a deeper quote.
    """

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, QUOTE_MARKS, 0), F.lit(">"))
        return F.struct(
            level.alias("level"), F.regexp_replace(line, QUOTE_MARKS, "").alias("body")
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            after_next = F.get(lines, index + 2)
            next_level = F.when(next_line.body == "", after_next.level).otherwise(
                next_line.level
            )
            return ~(
                (F.zeroifnull(next_level) > line.level) & line.body.rlike(ATTRIBUTION)
            )

        return F.filter(lines, should_keep)

    return let(F.transform(F.split(text, r"\r?\n"), parse_line), drop_attributions)


def text_at_quote_level(lines: Column, level: Column | int) -> Column:
    """Concatenate the lines at the given quote level and trim surrounding whitespace."""
    bodies = F.filter(lines, lambda line: line.level == level)["body"]
    return F.btrim(F.array_join(bodies, "\n"), F.lit(" \t\r\n"))


def extract_passages(text: Column) -> Column:
    """Return the ``passage`` hash and ``n_chars`` of each distinct sentence and line in a text.

    Case, punctuation and whitespace are normalized. Sentences still match when a quote is
    rewrapped, and lines still match when only part of a list or unpunctuated text is quoted.
    """

    def normalize(passage: Column) -> Column:
        return F.trim(F.regexp_replace(passage, r"[^\p{L}\p{M}\p{N}]+", " "))

    def hash_passage(passage: Column) -> Column:
        return F.struct(
            F.xxhash64(passage).alias("passage"), F.length(passage).alias("n_chars")
        )

    def split_passages(text: Column) -> Column:
        return F.concat(F.split(text, r"[.!?]\s|[。！？]"), F.split(text, "\n"))

    passages = F.transform(let(F.lower(text), split_passages), normalize)
    return F.transform(F.array_distinct(F.array_remove(passages, "")), hash_passage)
