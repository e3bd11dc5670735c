"""Query-string parameters of destination URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campaign fields and the parameter names that carry them, in priority order:
# the tagged name, the plain name, then common misspellings.
CAMPAIGN_KEYS = {
    "campaign": ["utm_campaign", "campaign", "camapgin"],
    "source": ["utm_source", "source"],
    "medium": ["utm_medium", "medium", "meidum"],
}


def form_decode(value: Column) -> Column:
    """'+' to space and %XX escapes as UTF-8; the raw text if decoding fails."""
    return F.coalesce(F.when(_decodes(value), F.try_url_decode(value)), value)


def _decodes(value: Column) -> Column:
    """Whether the escapes are UTF-8: each replacement character in the result must be in the text as such."""
    return (F.regexp_count(F.try_url_decode(value), F.lit("\uFFFD"))
            == F.regexp_count(value, F.lit("\uFFFD|(?i)%EF%BF%BD")))


def _parameter(url: str, key: str) -> str:
    """Raw value of the first pair called ``key`` (case-sensitive) between the first '?' and '#', else NULL."""
    pairs = f"split(regexp_extract(`{url}`, r'^[^?]*\\?([^#]*)', 1), '&')"
    value = "CASE WHEN instr(p, '=') > 0 THEN substring(p, instr(p, '=') + 1) ELSE '' END"
    return (f"try_element_at(transform(filter({pairs}, p -> substring_index(p, '=', 1) = '{key}'), "
            f"p -> {value}), 1)")


def campaign_field(url: str, field: str) -> Column:
    """The first value of the first present key for ``field`` in column ``url``,
    decoded; '' when no key is present."""
    raw = F.expr("coalesce(" + ", ".join(_parameter(url, k) for k in CAMPAIGN_KEYS[field]) + ")")
    return F.coalesce(form_decode(raw), F.lit(""))
