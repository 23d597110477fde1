"""Column expressions for parsing nested '>' quotes in email and forum replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.llm.corpus import let

_QUOTE_PREFIX_PATTERN = r"\A[ \t]*>[ \t>]*"
# Matches the end of an attribution line ("... wrote:") in English, German, French, Spanish and Portuguese.
_ATTRIBUTION_PATTERN = (
    r"(?:wrote|writes|schrieb.{0,80}|a écrit|escribió|escreveu)\h?:\s*\z"
)


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines and their attribution lines. A '>' inside a fenced code block is not treated as a quote."""
    unquoted_lines = F.filter(_parse_lines(text), lambda line: line["level"] == 0)
    unquoted_text = F.array_join(
        F.transform(unquoted_lines, lambda line: line["body"]), "\n"
    )
    return F.btrim(F.regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), F.lit("\n"))


def extract_passages(text: Column) -> Column:
    """Return the distinct sentences as structs of quote `level` (0 if unquoted), `passage` hash and length in `chars`.

    Case, whitespace and line breaks within a paragraph are normalised before hashing.
    """

    def parse_paragraph(paragraph: Column) -> Column:
        level = F.substring_index(paragraph, ":", 1).cast("int")
        body = F.substring(paragraph, F.instr(paragraph, ":") + 1, F.length(paragraph))
        normalised = F.trim(F.regexp_replace(F.lower(body), r"\s+", " "))
        return let(
            level,
            lambda level: F.transform(
                _split_sentences(normalised), lambda s: _build_passage(level, s)
            ),
        )

    return F.array_distinct(
        F.flatten(
            F.transform(let(_parse_lines(text), _group_paragraphs), parse_paragraph)
        )
    )


def _split_sentences(paragraph: Column) -> Column:
    return F.array_remove(F.split(paragraph, " (?<=[.!?] )"), "")


def _build_passage(level: Column, sentence: Column) -> Column:
    return F.struct(
        level.alias("level"),
        F.xxhash64(sentence).alias("passage"),
        F.length(sentence).alias("chars"),
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote `level` and `body`, dropping attribution lines."""

    def parse_section(section: Column, index: Column) -> Column:
        return F.transform(
            F.split(section, "\n"),
            lambda line: _parse_line(line, fenced=index % 2 == 1),
        )

    unix_text = F.concat(F.lit("\n"), F.replace(text, F.lit("\r\n"), F.lit("\n")))
    return let(
        F.flatten(F.transform(F.split(unix_text, "\n(?=```)"), parse_section)),
        _drop_attributions,
    )


def _parse_line(line: Column, fenced: Column) -> Column:
    def to_struct(level: Column, body: Column) -> Column:
        return F.struct(level.alias("level"), body.alias("body"))

    level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">"))
    quoted_line = to_struct(level, F.ltrim(line, F.lit(" \t>")))
    return F.when(~fenced & line.rlike(_QUOTE_PREFIX_PATTERN), quoted_line).otherwise(
        to_struct(F.lit(0), line)
    )


def _drop_attributions(lines: Column) -> Column:
    def is_attribution(line: Column, index: Column) -> Column:
        next_line = F.get(
            lines, index + F.when(_is_blank(F.get(lines, index + 1)), 2).otherwise(1)
        )
        return (next_line["level"] > line["level"]).eqNullSafe(True) & line[
            "body"
        ].rlike(_ATTRIBUTION_PATTERN)

    return F.filter(lines, lambda line, index: ~is_attribution(line, index))


def _group_paragraphs(lines: Column) -> Column:
    """Merge consecutive lines at the same quote level into 'level:body' strings, splitting on blank lines."""

    def prefix_line(line: Column, index: Column) -> Column:
        previous_line = F.get(lines, index - 1)
        is_continuation = (previous_line["level"] == line["level"]) & ~_is_blank(
            previous_line
        )
        paragraph_prefix = F.concat(
            F.lit("\n"), line["level"].cast("string"), F.lit(":")
        )
        return F.concat(
            F.when(is_continuation, " ").otherwise(paragraph_prefix), line["body"]
        )

    return F.array_remove(
        F.split(F.array_join(F.transform(lines, prefix_line), ""), "\n"), ""
    )


def _is_blank(line: Column) -> Column:
    return ~line["body"].rlike(r"\S")
