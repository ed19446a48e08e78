"""Column expressions for XML serialization."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, when

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="no"?>'

# Trailer for each part of an exported document. In a multipart document it also identifies the edition.
PART_MARKER = "<!-- part %d of %d, after %d records%s -->"
EDITION_NOTE = ", edition "

# Ampersands must be escaped first. Carriage returns are escaped because parsers normalize them to line feeds.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# Characters that are invalid in XML 1.0, even when escaped.
FORBIDDEN_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

# Fast path: matching text has no forbidden characters. This check takes a third of the time of searching for them.
PLAIN_TEXT_PATTERN = r"\A[ -\x{D7FF}]*+\z"


def sanitize_xml_text(text: Column) -> Column:
    """Replace forbidden XML characters with U+FFFD, and null with the empty string."""
    replaced = regexp_replace(
        text, FORBIDDEN_CHARS_PATTERN, "\N{REPLACEMENT CHARACTER}"
    )
    return (
        when(text.isNull(), "")
        .when(text.rlike(PLAIN_TEXT_PATTERN), text)
        .otherwise(replaced)
    )


def escape(text: Column) -> Column:
    for character, entity in ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def element(tag: str, *content: Column) -> Column:
    """Wrap `content` in an XML element. The content must already be escaped."""
    return concat(lit(f"<{tag}>"), *content, lit(f"</{tag}>"))
