"""Client addresses: validation, header parsing and IPv4 numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

_H = "[0-9a-fA-F]{1,4}"
# Standard IPv6 text forms: eight groups, or fewer with a single '::'.
IPV6_PATTERN = "^(" + "|".join([
    rf"({_H}:){{7}}{_H}",
    rf"({_H}:){{1,7}}:",
    rf"({_H}:){{1,6}}:{_H}",
    rf"({_H}:){{1,5}}(:{_H}){{1,2}}",
    rf"({_H}:){{1,4}}(:{_H}){{1,3}}",
    rf"({_H}:){{1,3}}(:{_H}){{1,4}}",
    rf"({_H}:){{1,2}}(:{_H}){{1,5}}",
    rf"{_H}:(:{_H}){{1,6}}",
    rf":(:{_H}){{1,7}}",
    "::",
]) + ")$"


def _valid(text: str) -> str:
    return f"coalesce(({text}) RLIKE r'{IPV4_PATTERN}' OR ({text}) RLIKE r'{IPV6_PATTERN}', false)"


def client_address(x_forwarded_for: str, remote_addr: str, x_real_ip: str) -> Column:
    """First valid address among the first forwarded entry, the host of the remote
    address ('[v6]:port', 'a.b.c.d:port' or bare) and the real-IP header, given
    the names of their columns; NULL when none is valid."""
    trim = "regexp_replace({}, r'^\\s+|\\s+$', '')"
    first = trim.format(f"substring_index(`{x_forwarded_for}`, ',', 1)")
    r = f"`{remote_addr}`"
    host = (f"CASE WHEN startswith({r}, '[') THEN regexp_extract({r}, r'^\\[([^\\]]*)\\]', 1) "
            f"WHEN contains({r}, ':') THEN substring_index({r}, ':', 1) ELSE {r} END")
    real = trim.format(f"`{x_real_ip}`")
    picks = " ".join(f"WHEN {_valid(c)} THEN {c}" for c in (first, host, real))
    return F.expr(f"CASE {picks} END")


def ipv4_number(c: str) -> Column:
    """a.b.c.d in column ``c`` as a*2^24 + b*2^16 + c*2^8 + d; NULL unless a valid IPv4 address."""
    part = [f"CAST(split_part(`{c}`, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    value = f"((({part[0]} * 256 + {part[1]}) * 256 + {part[2]}) * 256 + {part[3]})"
    return F.expr(f"CASE WHEN coalesce(`{c}` RLIKE r'{IPV4_PATTERN}', false) THEN {value} END")
