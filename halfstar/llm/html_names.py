"""Boilerplate detection from an element's class, id and role. Each such *name* is tokenised into a set of words."""

import re
from enum import IntEnum

NameTokens = frozenset[str]

# Words that identify adverts and other boilerplate.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    """breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer header masthead
    modal nav navbar newsletter pagination popup promo replies sidebar subscribe widget""".split()
)
# Words that indicate boilerplate on their own, but are just as often part of a topic.
AMBIGUOUS_WORDS = frozenset(
    "banner dialog menu navigation notice related reply share social".split()
)
# Words that only describe position or layout.
GENERIC_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container inner item left link links list main page
    panel post posts primary reader right section site slot top unit user wrap wrapper""".split()
)
HIDDEN: NameTokens = frozenset({"hidden"})

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-sidebar", "tag-cookies" or "comments-open" describe an element's state, not its purpose.
_MODIFIER_PATTERN = re.compile(
    r"^(?:has|with|no|tag|category)[-_]|[-_](?:has|with|no|and)[-_]|[-_](?:open|closed|free)$"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateLevel(IntEnum):
    """How strongly a name indicates boilerplate. Examples, in order: "story", "market-share", "cookie-law", "top-nav"."""

    NONE = 0
    FAINT = 1
    PARTIAL = 2
    OUTRIGHT = 3


def parse_element_names(attributes: str) -> frozenset[NameTokens]:
    """Return an element's tokenised names, including ``HIDDEN`` if it is not displayed."""
    names = []
    for attribute, raw_value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute, value = attribute.lower(), raw_value.strip("\"'")
        if attribute in ("class", "id", "role"):
            non_modifiers = (
                name for name in value.split() if not _MODIFIER_PATTERN.search(name)
            )
            names += [
                frozenset(map(str.lower, _WORD_PATTERN.findall(name)))
                for name in non_modifiers
            ]
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            names.append(HIDDEN)
    return frozenset(names)


def is_advert(name: NameTokens) -> bool:
    """Return whether a name unambiguously identifies an advert."""
    return (
        bool(name & ADVERT_WORDS) and classify_name(name) == BoilerplateLevel.OUTRIGHT
    )


def classify_name(name: NameTokens) -> BoilerplateLevel:
    """Return how strongly a name indicates boilerplate."""
    matched_words = name & BOILERPLATE_WORDS | name & AMBIGUOUS_WORDS
    if not matched_words:
        return BoilerplateLevel.NONE
    if matched_words == name - GENERIC_WORDS:
        return BoilerplateLevel.OUTRIGHT
    return (
        BoilerplateLevel.PARTIAL
        if matched_words & BOILERPLATE_WORDS
        else BoilerplateLevel.FAINT
    )
