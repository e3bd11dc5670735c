"""User-agent labels and mobile detection by ordered substring rules.

Every test is a case-insensitive substring test on the agent text; the first
rule that matches wins. The rule lists are plain data so that a change of
labels is a change of one list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser label and the agent fragments that select it, in priority order.
BROWSER_RULES = [
    ("Edge", ["edg/"]),
    ("Samsung Internet", ["samsungbrowser"]),
    ("Opera", ["opera mini", "opera/", "opr/"]),
    ("Firefox", ["firefox/"]),
    ("Chrome", ["chrome/"]),
    ("Safari", ["safari/"]),
]

# Platform label and its fragments, in priority order.
OS_RULES = [
    ("Android", ["android"]),
    ("iPhone", ["iphone"]),
    ("iPad", ["ipad"]),
    ("Windows", ["windows"]),
    ("Macintosh", ["macintosh"]),
    ("Linux", ["linux", "x11"]),
]

IOS_FRAGMENTS = ["iphone", "ipad", "ipod"]
MOBILE_FRAGMENTS = ["mobile", "opera mini"]


def _any(text: str, fragments: list[str]) -> str:
    return "(" + " OR ".join(f"contains({text}, '{f}')" for f in fragments) + ")"


def _rules(text: str, rules) -> str:
    return "CASE " + " ".join(f"WHEN {_any(text, fragments)} THEN '{label}'" for label, fragments in rules) + " END"


# The functions below take the name of the agent column. ``lowered`` says that it is in lower case already.

def _text(user_agent: str, lowered: bool) -> str:
    return f"`{user_agent}`" if lowered else f"lower(`{user_agent}`)"


def browser_label(user_agent: str, lowered: bool = False) -> Column:
    return F.expr(_rules(_text(user_agent, lowered), BROWSER_RULES))


def os_label(user_agent: str, lowered: bool = False) -> Column:
    return F.expr(_rules(_text(user_agent, lowered), OS_RULES))


def device_label(user_agent: str, lowered: bool = False) -> Column:
    text = _text(user_agent, lowered)
    tablet = f"({_any(text, ['ipad'])} OR ({_any(text, ['android'])} AND NOT {_any(text, ['mobile'])}))"
    return F.expr(f"CASE WHEN {tablet} THEN 'Tablet' WHEN {_any(text, ['iphone', *MOBILE_FRAGMENTS])} THEN 'Phone' "
                  f"WHEN ({_rules(text, OS_RULES)}) IS NOT NULL THEN 'Computer' END")


def mobile_type(user_agent: str, lowered: bool = False) -> Column:
    text = _text(user_agent, lowered)
    return F.expr(f"CASE WHEN coalesce({_any(text, ['android'])}, false) THEN 'android' "
                  f"WHEN coalesce({_any(text, IOS_FRAGMENTS)}, false) THEN 'ios' ELSE 'unknown' END")


def is_mobile(user_agent: str, lowered: bool = False) -> Column:
    return F.expr(f"coalesce({_any(_text(user_agent, lowered), ['android', *IOS_FRAGMENTS, *MOBILE_FRAGMENTS])}, false)")
