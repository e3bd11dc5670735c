"""Meta tags of stored HTML pages.

A single left-to-right scan of the document finds comments, ``<script>`` and
``<style>`` elements and ``<meta>`` tags; because the scan always takes the
construct that starts first, a tag inside a comment or a script is consumed
with it and never reported. Attribute values may be quoted either way or
unquoted and may contain '>' inside quotes. Possessive quantifiers keep the
patterns linear on truncated tags. This is a tokenizer for meta tags, not a
full HTML parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linklytics.functions.values import col

_NAME = r"""[^\s"'>/=]++"""
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>]*+)"""
_ATTR = rf"{_NAME}(?:\s*+=\s*+{_VALUE})?+"

TOKEN_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script\b[^>]*+>.*?(?:</script\s*+>|\z)"
    r"|<style\b[^>]*+>.*?(?:</style\s*+>|\z)"
    rf"|<meta(?:[\s/]++{_ATTR}(?:[\s/]*+{_ATTR})*+)?+[\s/]*+>"
)

ATTRIBUTE_PATTERN = rf"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]*+))?+"""

REPLACEMENT_CHARACTER = "�"


def meta_tag_texts(html: str | Column) -> Column:
    """Array of the ``<meta ...>`` tag texts of a document, in document order."""
    tokens = F.regexp_extract_all(col(html), F.lit(TOKEN_PATTERN), 0)
    return F.filter(tokens, lambda t: F.lower(F.substring(t, 1, 5)) == F.lit("<meta"))


def _unquote(value: Column) -> Column:
    quoted = value.startswith('"') | value.startswith("'")
    return F.when(quoted, F.substring(value, 2, F.greatest(F.length(value) - 2, F.lit(0))
                                      ).cast("string")).otherwise(value)


def _attribute(names: Column, values: Column, wanted: str) -> Column:
    pos = F.array_position(F.transform(names, lambda n: F.lower(n)), F.lit(wanted))
    return F.when(pos > 0, _unquote(F.element_at(values, pos.cast("int"))))


def parse_meta_tag(tag: Column) -> Column:
    """struct(property, content) of one tag text; property NULL when absent.

    Attribute names are matched case-insensitively and the first occurrence
    wins; content is '' when absent and has its character references decoded.
    """
    attrs = F.substring(tag, 6, 1 << 30)
    names = F.regexp_extract_all(attrs, F.lit(ATTRIBUTE_PATTERN), 1)
    values = F.regexp_extract_all(attrs, F.lit(ATTRIBUTE_PATTERN), 2)
    prop = _attribute(names, values, "property")
    content = F.coalesce(_attribute(names, values, "content"), F.lit(""))
    return F.struct(prop.alias("property"), decode_entities(content).alias("content"))


def _codepoint_text(hex_digits: Column) -> Column:
    value = F.conv(hex_digits, 16, 10).cast("decimal(38,0)")
    bad = ((value == 0) | (value > F.lit(0x10FFFF))
           | ((value >= F.lit(0xD800)) & (value <= F.lit(0xDFFF))))
    char = F.decode(F.unhex(F.lpad(F.conv(hex_digits, 16, 16), 8, "0")), "UTF-32")
    return F.when(bad, F.lit(REPLACEMENT_CHARACTER)).otherwise(char)


# Named references decoded besides numeric ones, with their characters.
NAMED_REFERENCES = [("&amp;", "&"), ("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">")]


def decode_entities(text: str | Column) -> Column:
    """Decode &amp; &quot; &lt; &gt; and &#N; / &#xH; in one pass.

    The text is cut before every '&', and each piece decodes at most the one
    reference it starts with, so '&amp;lt;' becomes '&lt;' and not '<'.
    """
    pieces = F.split(col(text), "(?=&)")

    def piece(p: Column) -> Column:
        dec = F.regexp_extract(p, r"^&#([0-9]+);", 1)
        hexa = F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]+);", 1)
        out = (F.when(dec != "", F.concat(_codepoint_text(F.conv(dec, 10, 16)),
                                           F.regexp_replace(p, r"^&#[0-9]+;", "")))
                .when(hexa != "", F.concat(_codepoint_text(hexa),
                                            F.regexp_replace(p, r"^&#[xX][0-9a-fA-F]+;", ""))))
        for ref, char in NAMED_REFERENCES:
            out = out.when(p.startswith(ref),
                           F.concat(F.lit(char), F.substring(p, len(ref) + 1, 1 << 30)))
        return out.otherwise(p)

    return F.array_join(F.transform(pieces, piece), "")
