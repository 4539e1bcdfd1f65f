"""Labelled training examples for the PII tagger: synthetic values inserted into corpus text.

All values are randomly generated from templates. None comes from real personal data.
"""

import random
import re
import string
from collections.abc import Sequence

from locuslake.llm.span_tagger import Span

# In a template, {d3} expands to three characters from alphabet d, and {l2-9} to two to nine from l.
ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}
PLACEHOLDER = re.compile(r"\{([a-z])(\d+)(?:-(\d+))?\}")

# If a template has angle brackets, they enclose the PII value and the rest is typical context.
PII_TEMPLATES = {
    "email": (
        "{l3-9}@{l3-9}.com",
        "{l2-8}.{l2-8}@{l3-9}.{l2-3}",
        "{l2-8}.{d1-3}@{l3-6}{d1}.{l4-8}.{l2-3}",
        "{u1}{l2-7}_{l2-6}{d0-2}@{l3-6}-{l2-6}.org",
        "{l3-9} [at] {l3-9} [dot] {l2-3}",
    ),
    "ip": (
        "{d1-3}.{d1-3}.{d1-3}.{d1-3}",
        "1{d1-2}.{d2-3}.{d1-3}.{d1-3}",
        "{h4}:{h1-4}:{h1-4}:{h4}:{h1-4}:{h4}:{h1-4}:{h4}",
        "2{d3}:{h3-4}::{h1-4}:{h4}",
    ),
    "card": (
        "{d15-16}",
        "4{d15}",
        "{d4} {d4} {d4} {d4}",
        "{d4}-{d4}-{d4}-{d4}",
        "3{d3} {d6} {d5}",
    ),
    "phone": (
        "+{d1} ({d3}) {d3}-{d4}",
        "+{d2} {d2-3} {d3-4} {d4}",
        "+{d11-12}",
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
    ),
    "account": ("{d3}-{d2}-{d4}", "{u2}{d18-22}", "{u2}{d2} {d4} {d4} {d4} {d4} {d2}"),
    "secret": (
        "password=<{h12-24}>",
        "password: <{m10-20}>",
        "api_key=<{m20-36}>",
        'token = "<{h32-40}>"',
        "AKIA{k16}",
        "{l2-3}_{m24-36}",
    ),
}
# Hard negatives: values that resemble PII but are not.
NON_PII_TEMPLATES = (
    "{d1-4}",
    "{d1-7}",
    "{d1-2}.",
    "{d1-2}.{d1-2}",
    "Version {d1}.{d1-2}.",
    "v{d1}.{d1-2}.{d1-2}",
    "20{d2}-{d2}-{d2}",
    "{d1-2}/{d1-2}/{d4}",
    "{d2}.{d2}.{d4}",
    "{d2}:{d2}:{d2}",
    "19{d2}-20{d2}",
    "({d1-4})",
    "${d1-3},{d3}.{d2}",
    "+{d1-2}%",
    "{u2-14} {u2-14}",
    "A{u6-20}!!",
    "{u2} {u2}-{u2} {d1}.{d1}.",
    "{l12-24}",
    "{l3-8}.{l2-6}",
    "{l2-6}_{l2-8} = {d1-3}",
    "@{l3-9}",
    "https://www.{l3-9}.com/{l2-8}",
)
# Probability that a value is directly followed by another, as in a list or an email signature.
NEIGHBOUR_CHANCE = 0.25


def _value(rng: random.Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(ALPHABETS[match[1]], k=length))

    return PLACEHOLDER.sub(expand_placeholder, template)


def _sample_prose(rng: random.Random, excerpts: Sequence[str], length: int) -> str:
    """Sample a substring of an excerpt or, occasionally, of randomly generated words."""
    if excerpts and rng.random() < 0.9:
        text = rng.choice(excerpts)
    else:
        text = _value(rng, "{u1}{l1-8} {l1-9} {l1-5}, {l1-9} {l2-7}. " * 6)
    start = rng.randint(0, max(0, len(text) - length))
    return text[start : start + length]


def _generate_example(
    rng: random.Random, excerpts: Sequence[str]
) -> tuple[str, list[Span]]:
    kind = rng.choice(
        [*PII_TEMPLATES, "secret", "harmless", "harmless", "harmless", "plain", "plain"]
    )
    if kind == "plain":
        return _sample_prose(rng, excerpts, rng.choice((15, 50, 90, 90))), []
    text, spans = "", []
    if rng.random() < 0.9:
        text = _sample_prose(rng, excerpts, 40) + rng.choice(
            (" ", " ", " ", "\n", ": ")
        )
    while True:
        value = _value(rng, rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)))
        prefix, value, suffix = (
            re.split("[<>]", value) if "<" in value else ("", value, "")
        )
        text += prefix
        if kind in PII_TEMPLATES:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + suffix
        if rng.random() >= NEIGHBOUR_CHANCE:
            break
        text += rng.choice((" ", " ", " ", "\n", ", ", " | "))
        kind = rng.choice((kind, rng.choice([*PII_TEMPLATES, "harmless"])))
    if rng.random() < 0.9:
        text += rng.choice((" ", " ", " ", "\n", ". ", ", ")) + _sample_prose(
            rng, excerpts, 40
        )
    return text, spans


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short texts with labelled spans: a mix of PII, hard negatives and plain prose."""
    rng = random.Random(seed)
    return [_generate_example(rng, excerpts) for _ in range(count)]
