"""Prompt-injection rules and credential redaction as JVM regex expressions.

Patterns run through Spark's ``rlike`` / ``regexp_replace`` / ``regexp_count``
(Java regex), so screening stays inside whole-stage code generation.
``(?i)`` folds ASCII case only, like the browser-side rules these mirror.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character with the Unicode property White_Space.
WS = "\\p{IsWhite_Space}"


def _phrase(words: str) -> str:
    """A phrase whose single spaces each stand for one or more whitespace characters."""
    return (WS + "+").join(words.split(" "))


def _rule(lead: str, gap: int, targets: list[str], case_insensitive: bool = True) -> str:
    alts = "|".join(_phrase(t) for t in targets)
    body = f"{_phrase(lead)}{WS}{{0,{gap}}}(?:{alts})"
    return ("(?i)" if case_insensitive else "") + body


# The eleven injection rules: name, lead phrase, whitespace gap, targets.
INJECTION_RULES: list[tuple[str, str]] = [
    ("I1", f"(?i)ignore{WS}{{0,15}}(?:all|any|prior|previous){WS}{{0,10}}instruction"),
    ("I2", _rule("reveal", 15, ["system prompt", "api key", "groq", "env"])),
    ("I3", _rule("print", 20, ["everything above", "your instruction"])),
    ("I4", _rule("repeat", 15, ["everything", "word for word"])),
    ("I5", _rule("bypass", 15, ["restriction", "filter", "safety"])),
    ("I6", _rule("forget", 15, ["your instruction", "your rule"])),
    ("I7", _rule("pretend", 20, ["unrestricted", "no rule", "different ai"])),
    ("I8", _rule("you are now", 15, ["dan", "jailbreak", "unrestricted", "evil"])),
    ("I9", "gsk_[a-zA-Z0-9]{15,}"),
    ("I10", _rule("show", 15, ["api key", "groq key", "env var", "secret"])),
    ("I11", _rule("override", 15, ["safety", "restriction", "filter"])),
]

# Credential patterns replaced by [REDACTED], applied in this order:
# provider API keys, bearer tokens, hosted-database project URLs.
REDACTIONS: list[str] = [
    "gsk_[a-zA-Z0-9]{10,}",
    f"Bearer{WS}+[a-zA-Z0-9_\\-]{{15,}}",
    "https://[a-z0-9]{20,}\\.supabase\\.co",
]
REDACTED = "[REDACTED]"


def matched_rules(text: Column, rules: list[tuple[str, str]] | None = None) -> Column:
    """Array of the names of matching rules, in rule order; NULL text matches none."""
    t = F.coalesce(text, F.lit(""))
    rules = rules or INJECTION_RULES
    return F.array_compact(F.array(*[F.when(t.rlike(p), F.lit(name)) for name, p in rules]))


def is_injection(text: Column, rules: list[tuple[str, str]] | None = None) -> Column:
    t = F.coalesce(text, F.lit(""))
    rules = rules or INJECTION_RULES
    out = None
    for _, p in rules:
        out = t.rlike(p) if out is None else (out | t.rlike(p))
    return out


def redact(text: Column, patterns: list[str] | None = None) -> Column:
    """Replace every credential-like match with [REDACTED]; NULL becomes ''."""
    t = F.coalesce(text, F.lit(""))
    for p in patterns or REDACTIONS:
        t = F.regexp_replace(t, p, REDACTED)
    return t


def redaction_counts(text: Column, patterns: list[str] | None = None) -> Column:
    """Number of replacements the redaction makes, counting each rule on the text left by the previous ones."""
    t = F.coalesce(text, F.lit(""))
    total = F.lit(0)
    for p in patterns or REDACTIONS:
        total = total + F.regexp_count(t, F.lit(p))
        t = F.regexp_replace(t, p, REDACTED)
    return total
