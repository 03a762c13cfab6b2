"""Synthetic training data for the PII tagger, for teams that have no annotations of their own.

Every value is randomly generated from a template, so none is taken from a real person. The tagger only uses word
shapes and a few context keywords, so random letters are sufficient as the surrounding text.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import create_small_df

# Template syntax: {d4} is four digits, {l3-8} is three to eight lowercase letters, and {a|b} is one of the alternatives.
ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "h": string.digits + "abcdef",
    "k": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}
_NAME_TEMPLATE = "{u1}{l2-9}"

# Templates by PII kind. The markers « and » delimit the PII span.
PII_TEMPLATES = {
    "email": (
        "«{l2-9}{.|_|}{l0-7}{d0-3}@{l3-8}{d0-1}.{l2-3}»",
        "{email:|contact|} «{l2-9}.{d1-3}@{l3-8}{d0-1}.{l4-8}.{l2-3}»",
        "«{l3-9} {[at]|(at)} {l3-8} {[dot]|(dot)} {l2-3}»",
        "«{l3-9}{[at]|(at)}{l3-8}.{l2-3}»",
    ),
    "ip": (
        "«{d1-3}.{d1-3}.{d1-3}.{d1-3}»",
        "«{h4}:{h3-4}:{h1-4}:{h1-4}:{h4}:{h1-4}:{h4}:{h4}»",
        "«{h4}:{h3-4}::{h2-4}»",
    ),
    "card": (
        "{card|} «{d13-16}»",
        "{card|} «{d4} {d4} {d4} {d4}»",
        "«{d4}-{d4}-{d4}-{d4}»",
        "«{d4}.{d4}.{d4}.{d4}»",
    ),
    "phone": (
        "«+{d1-2} ({d3}) {d3}-{d4}»",
        "«({d3}) {d3}-{d4}»",
        "{call|} «{d3}-{d3}-{d4}»",
        "«{d3}.{d3}.{d4}»",
        "«+{d1-3} {d2-4} {d3-4} {d3-4}»",
        "«+{d10-13}»",
        "{phone|Phone:|Tel.|tel:|fax|mobile} «{d3-5} {d3-7}»",
        "{phone|Phone:|Tel.|tel:|call} «{d9-11}»",
    ),
    "id_number": (
        "{SSN|} «{d3}-{d2}-{d4}»",
        "{IBAN|} «{u2}{d18-22}»",
        "{passport|Passport:} «{u1-2}{d7-8}»",
    ),
    "name": (
        f"{{Mr.|Mrs.|Ms|Dr.|Prof.|Herr|Frau|Mme|Sra.}} «{_NAME_TEMPLATE}»",
        f"{{Mr.|Mrs|Ms.|Dr|Name:|Dear}} «{_NAME_TEMPLATE} {_NAME_TEMPLATE}»",
        f"name is «{_NAME_TEMPLATE} {_NAME_TEMPLATE}»",
    ),
    "secret": (
        "«{password|passwd|pwd|secret|api_key|token}={h12-32}»",
        "«{password|passwd|pwd|secret|api_key|token}={m8-24}»",
        '{token|secret|api_key|password} = "«{h24-48}»"',
        "{password:|Password:|Bearer} «{m6-30}{d1}»",
        "«{u4}{k7}{d1}{k8}»",
        "«{AKIA|ASIA}{k16}»",
        "«{AKIA|ASIA}{u16}»",
        "«{l2-4}{_|-}{m30-40}»",
    ),
}
# Hard negatives: values that resemble PII but are not.
NON_PII_TEMPLATES = (
    "{d1-9}",
    "{d1-4} {d1-4} {d1-4}",
    "{d10-12}",
    "{d4}-{d2}-{d2}",
    "{d1-2}{/|.}{d1-2}{/|.}{d4}",
    "{d2}:{d2}:{d2}",
    "{d2-4}-{d2-4}",
    "({d1-4})",
    "{Version|version|v} {d1}.{d1-2}",
    "{d1}.{d1-2}.{d1-2}",
    "{$|+|-|#}{d1-3}{,|.}{d2-3}",
    "+{d1-3}",
    "{d1-2}%",
    "ISBN {d3}-{d1}-{d4}-{d4}-{d1}",
    "{u2} {u2}-{u2} {d1}.{d1}",
    "{u1-3}{d1-4}",
    "{l2-8}{d1-3}",
    "https://{l4-9}.{l2-3}/{l2-8}/{d1-6}",
    "@{l4-9}",
    "{l1-8} = {l3-8}",
    "{l1-8}={d1-4}",
    '"{l3-14}"',
    "",
    "{l12-40}",
    "{u1}{l12-40}",
    "{u1-19}",
    "{u20}",
    "{u21-32}",
    "{u2-24}{!!|.!!|,!!|?!} {u18-22}{!!|.!!|,!!|?!} {u2-12}!!",
    "{u0-1}{l1-24}{,|.||}{###|***|%%%|$$$|&&&} {u0-1}{l1-9}{,|.||}{###|***|%%%|$$$|&&&}",
    "| {u0-1}{l2-16} | {u0-1}{l2-16} |",
    "{u0-1}{l1-9}{-|'|/}{u0-1}{l1-9}",
    "{u1-2}{l1-12}{u1}{l1-12}",
    f"{_NAME_TEMPLATE} {_NAME_TEMPLATE} {_NAME_TEMPLATE}",
    "{password|token|secret|phone|call|card|name|contact|email|passport|mobile|dear} {l2-9} {l2-9}",
)
# Most capitalised words are not names, so oversample those that have no context keyword.
NO_KEYWORD_TEMPLATES = 5 * (
    f"{{u0-1}}{{l1-4}}{{.|:|}} {_NAME_TEMPLATE}",
    f"{{u0-1}}{{l1-4}}{{.|:|}} {_NAME_TEMPLATE}{{.|}} {_NAME_TEMPLATE}",
    f"{{l2-8}} {{l2-3}} {_NAME_TEMPLATE} {_NAME_TEMPLATE}",
    f"{{l2-8}}{{.|}}{{###|***|$$$|!!| -}} {_NAME_TEMPLATE}{{.|}} {_NAME_TEMPLATE}",
)

_PLACEHOLDER_PATTERN = re.compile(r"\{(?:([a-z])(\d+)(?:-(\d+))?|([^}]*))\}")


def generate_labelled_examples(
    spark: SparkSession, examples_per_template: int = 12, seed: int = 1
) -> DataFrame:
    """Generate synthetic sentences as ``text``, with their PII labelled in ``spans`` (``kind, start, end``)."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, kind_templates in PII_TEMPLATES.items()
        for template in kind_templates
    ]
    templates += [
        (None, template) for template in (*NON_PII_TEMPLATES, *NO_KEYWORD_TEMPLATES)
    ]
    rows = [
        _generate_example(kind, template, rng)
        for kind, template in templates
        for _ in range(examples_per_template)
    ]
    return create_small_df(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )


def _generate_example(
    kind: str | None, template: str, rng: random.Random
) -> tuple[str, list[dict]]:
    def fill_placeholder(match: re.Match) -> str:
        alphabet, min_length, max_length, alternatives = match.groups()
        if not alphabet:
            return rng.choice(alternatives.split("|"))
        return "".join(
            rng.choices(
                ALPHABETS[alphabet],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    filler_templates = ["{l1-4}", "{l2-16}", "{u1}{l0-3}", "{u1}{l2-16}"]
    words = [
        rng.choice(filler_templates[1:]),
        *rng.choices(filler_templates, [5, 5, 1, 1], k=rng.randint(0, 5)),
    ]
    words.insert(rng.randint(0, len(words)), template)
    marked_text = " ".join(
        _PLACEHOLDER_PATTERN.sub(
            fill_placeholder, " ".join(word + "{,|.||||||}" for word in words)
        ).split()
    )
    spans = (
        [
            {
                "kind": kind,
                "start": marked_text.index("«"),
                "end": marked_text.index("»") - 1,
            }
        ]
        if kind
        else []
    )
    return marked_text.replace("«", "").replace("»", ""), spans
