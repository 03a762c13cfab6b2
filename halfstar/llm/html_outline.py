"""Structural hints about where a page's content is. They only weight the tag-path ratios and do not select text."""

from collections.abc import Iterable

from halfstar.llm.html_blocks import Element, ParsedPage
from halfstar.llm.html_names import BoilerplateLevel, classify_name

# Tags whose standard HTML semantics indicate boilerplate, content and headings.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
CONTENT_TAGS = ("article", "main")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that divide a page into regions.
REGION_TAGS = frozenset({"div", "section", "table"})

BOILERPLATE_TAG_WEIGHT = 0.001
NAME_WEIGHTS = {
    BoilerplateLevel.NONE: 1.0,
    BoilerplateLevel.FAINT: 0.9,
    BoilerplateLevel.PARTIAL: 0.15,
    BoilerplateLevel.OUTRIGHT: 0.01,
}
# Weights for text under a title, and for text outside a content tag that the page uses.
TITLED_WEIGHT = 5.0
OUTSIDE_CONTENT_WEIGHT = 0.05
# A title belongs to its nearest ancestor with this many non-link characters, so a byline is not taken for the article.
MIN_ARTICLE_CHARS = 200


class PageOutline:
    """The titles, semantic content elements and element weights of a non-empty page.

    ``stories`` are the article containers that titles belong to, and ``title_parts`` the elements between the two.
    ``menus`` are mostly links and precede any prose in their region; links that follow prose count as part of it.
    ``step_weights`` holds the weight of an element's own tag and names, and ``weights`` the product of all factors
    along its path. If all of a page's text is marked as boilerplate, ``weights`` is zero throughout.
    """

    def __init__(self, page: ParsedPage) -> None:
        self._page, self._body = page, page.elements[0]
        self._declared = {tag: self._below(self._tagged(tag)) for tag in CONTENT_TAGS}
        self.in_article = self._declared["article"]
        self.title_parts: set[Element] = set()
        self.stories, self.menus = self._find_stories(), self._find_menus()
        self._layouts, self._headed = self._find_layouts(), self._find_headed()
        self.step_weights = {
            element: self._step_weight(element) for element in page.elements
        }
        self.weights = self._path_weights()

    def _find_stories(self) -> set[Element]:
        """Return each title's container. Titles are all ``h1``s, plus the first ``h2`` with a story if no ``h1`` has one."""
        containers = {self._body: self._body}
        for element in self._page.elements[1:]:
            is_fallback = (
                element.parent is self._body and element.tag not in HEADING_TAGS
            )
            containers[element] = (
                element
                if element.plain_chars >= MIN_ARTICLE_CHARS or is_fallback
                else containers[element.parent]
            )

        def get_story(title: Element) -> Element:
            story = containers[title.parent]
            if title.tag == "h2" and story.tag == "section":
                return story.parent
            return story if story.chars > title.chars else self._body

        def has_story(title: Element) -> bool:
            return (
                get_story(title) is not self._body
                and get_story(title).plain_chars >= MIN_ARTICLE_CHARS
            )

        titles = self._tagged("h1")
        if not any(map(has_story, titles)):
            titles += list(filter(has_story, self._tagged("h2")))[:1]
        stories = set(map(get_story, titles))
        self.title_parts = _with_ancestors(titles, up_to=stories)
        return stories

    def _find_menus(self) -> set[Element]:
        menus, after_prose = set(), set()
        for element in self._page.elements[1:]:
            if element.parent in after_prose and element.tag not in REGION_TAGS:
                after_prose.add(element)
            if element.plain_share > 0.5:
                after_prose.add(element.parent)
            elif element not in after_prose:
                menus.add(element)
        return menus

    def _find_layouts(self) -> set[Element]:
        """Return the layout wrappers: ``main``, stories in an article or covering most of the page, and their ancestors."""
        half_page_chars = self._body.plain_chars / 2
        main_stories = [
            story
            for story in self.stories
            if story in self.in_article
            or story.plain_chars > max(half_page_chars, MIN_ARTICLE_CHARS)
        ]
        return _with_ancestors([*main_stories, *self._tagged("main")])

    def _find_headed(self) -> set[Element]:
        """Return the headings and the elements that begin with one."""
        with_heading = set()
        elements = self._page.elements
        for element, next_element in zip(
            reversed(elements), [None, *reversed(elements)]
        ):
            if (
                element.tag in HEADING_TAGS
                or next_element in with_heading
                and next_element.parent is element
            ):
                with_heading.add(element)
        return with_heading

    def _step_weight(self, element: Element) -> float:
        """Return the weight of an element's own tag and names.

        Layout wrappers are exempt from name penalties, and a header inside content counts as content. An article
        section that begins with a heading is penalised less, since its name probably describes its topic.
        """
        exempt = (
            {"header"}
            if any(
                element in content_elements
                for content_elements in self._declared.values()
            )
            else set()
        )
        if element in self._layouts:
            exempt.add("form")
        if element.tag in BOILERPLATE_TAGS - exempt:
            return BOILERPLATE_TAG_WEIGHT
        if element in self._layouts:
            return 1.0
        level = max(
            (classify_name(name - exempt) for name in element.names),
            default=BoilerplateLevel.NONE,
        )
        if (
            level == BoilerplateLevel.PARTIAL
            and element in self.in_article
            and element in self._headed
        ):
            level = BoilerplateLevel.FAINT
        if element.tag == "article" and element.parent in self.in_article:
            level = max(level, BoilerplateLevel.PARTIAL)
        penalise_links = (
            level == BoilerplateLevel.FAINT and element.tag not in HEADING_TAGS
        )
        return NAME_WEIGHTS[level] * (element.plain_share if penalise_links else 1)

    def _path_weights(self) -> dict[Element, float]:
        weights = {self._body: 1.0}
        for element in self._page.elements[1:]:
            weights[element] = weights[element.parent] * self.step_weights[element]
        text_elements = {block.element for block in self._page.blocks}
        non_boilerplate = {
            element
            for element in text_elements
            if weights[element] > NAME_WEIGHTS[BoilerplateLevel.OUTRIGHT]
        }
        for element in self._below(self.stories):
            weights[element] *= TITLED_WEIGHT
        for content_elements in self._declared.values():
            for element in (
                weights.keys() - content_elements
                if non_boilerplate & content_elements
                else ()
            ):
                weights[element] *= OUTSIDE_CONTENT_WEIGHT
        return weights if non_boilerplate else dict.fromkeys(weights, 0.0)

    def _tagged(self, tag: str) -> list[Element]:
        return [element for element in self._page.elements if element.tag == tag]

    def _below(self, elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and all of their descendants."""
        found = set(elements)
        for element in self._page.elements if found else ():
            if element.parent in found:
                found.add(element)
        return found


def _with_ancestors(
    elements: Iterable[Element], up_to: Iterable[Element] = ()
) -> set[Element]:
    """Return the given elements and their ancestors, stopping before any element in ``up_to``."""
    found, stop_elements = set(), {None, *up_to}
    for element in elements:
        while element not in stop_elements and element not in found:
            found.add(element)
            element = element.parent
    return found
