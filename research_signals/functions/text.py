"""Text expressions: trimming, the two matching texts, and keyword predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Unicode defines it (plus the four information separators
# U+001C..U+001F that Python's str.strip also removes).
_OUTER_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and newlines survive."""
    return F.trim(col)


def blank_to_null(col: Column) -> Column:
    """Trim spaces, then turn '' into NULL (the document cleaning rule)."""
    return F.nullif(trim_spaces(col), F.lit(""))


def _part(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def searchable_text(title: Column | str = "title", body: Column | str = "body_text",
                    tags: Column | str = "tags") -> Column:
    """Lower-cased title, body and space-joined tags, joined by one space each.

    A NULL part counts as '', so both separating spaces are always present.
    Keyword filters match against this text.
    """
    tags_text = F.concat_ws(" ", F.col(tags) if isinstance(tags, str) else tags)
    return F.lower(F.concat_ws(" ", _part(_c(title)), _part(_c(body)), _part(tags_text)))


def analysis_text(title: Column | str = "title", body: Column | str = "body_text",
                  source: Column | str = "source") -> Column:
    """Lower-cased title, body and source joined by one space each; topic
    tagging reads this text."""
    return F.lower(F.concat_ws(" ", _part(_c(title)), _part(_c(body)), _part(_c(source))))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def balanced_or(conds: list[Column]) -> Column:
    """OR a list of predicates as a balanced tree, keeping the expression shallow."""
    if not conds:
        raise ValueError("no predicates to combine")
    while len(conds) > 1:
        paired = [conds[i] | conds[i + 1] for i in range(0, len(conds) - 1, 2)]
        if len(conds) % 2:
            paired.append(conds[-1])
        conds = paired
    return conds[0]


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when any lower-cased keyword is a literal substring of `text`.

    The text expression is evaluated once per row (bound to a lambda variable)
    instead of once per keyword, which matters for long keyword lists on long
    texts. An empty keyword matches every row; an empty list is an error.
    """
    if not keywords:
        raise ValueError("keyword list is empty; give at least one keyword")
    lowered = [k.lower() for k in keywords]
    return F.exists(F.array(text), lambda t: balanced_or([t.contains(k) for k in lowered]))


def contains_each(text: Column, keywords: list[str]) -> Column:
    """Array of booleans, one per keyword, computed over a single evaluation of `text`."""
    lowered = [k.lower() for k in keywords]
    return F.transform(F.array(text), lambda t: F.array(*[t.contains(k) for k in lowered]))[0]


# Java regex metacharacters that must be escaped to match literally.
_REGEX_META = set("\\.^$|?*+()[]{}")


def regex_literal(text: str) -> str:
    """Escape `text` so a Java regex matches it literally."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in text)


# A word character for whole-word matching: a Unicode letter, a decimal digit or '_'.
_WORD = r"\p{L}\p{Nd}_"


def whole_word_pattern(keywords: list[str]) -> str:
    """Regex that finds any keyword with no letter, digit or underscore right
    before or after it; the start and end of the text count as boundaries.

    Word boundaries are spelled out rather than written as \\b so that accented
    letters count as letters (a keyword inside 'éagent' does not match).
    """
    if not keywords:
        raise ValueError("keyword list is empty")
    alternation = "|".join(regex_literal(k.lower()) for k in keywords)
    return rf"(?:^|[^{_WORD}])(?:{alternation})(?:[^{_WORD}]|\z)"


def matches_whole_word(text: Column, keywords: list[str]) -> Column:
    """True when any keyword occurs in `text` as a whole word or phrase."""
    return text.rlike(whole_word_pattern(keywords))


def without_whole_words(text: Column, keywords: list[str]) -> Column:
    """`text` with a space in place of each keyword that occurs as a whole word or phrase."""
    longest_first = "|".join(regex_literal(k.lower()) for k in sorted(keywords, key=len, reverse=True))
    return F.regexp_replace(text, rf"(?<![{_WORD}])(?:{longest_first})(?![{_WORD}])", " ")
