"""Main-text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu 2013).

1. *Aggregate.* Non-link text length and punctuation are summed per root-to-leaf tag path and normalised by the number
   of elements they are spread over. Both ratios are weighted by structural hints in the markup (``html_outline``).
2. *Smooth.* An element inherits the ratios of higher-scoring elements nearby in the tree, so the headings, lists, links
   and quotes of an article are kept with its paragraphs.
3. *Fuse.* A path's score is the geometric mean of the two smoothed ratios, averaged over its text.
4. *Threshold.* Each page's scores are split into two classes (Otsu 1979). Blocks in the upper class are kept.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.html_blocks import Element, ParsedPage, parse_page
from halfstar.llm.html_outline import (
    CONTENT_TAGS,
    HEADING_TAGS,
    REGION_TAGS,
    PageOutline,
)
from halfstar.llm.steps import Columns, add_columns

# Punctuation that ends a clause or a sentence in Latin, Arabic, Devanagari and East Asian scripts.
PUNCTUATION = ".,;:!?،।。，、！？"

# Path totals are divided by their container count to this power, so one article outweighs a long comment thread.
DISPERSION_EXPONENT = 0.75
# Decay applied to a ratio when it enters or leaves a region within content, and when it crosses to another region.
INTRA_REGION_DECAY = 0.85
CROSS_REGION_DECAY = 0.1

Ratios = dict[Element, float]


def extract_main_text(pages: DataFrame, threshold: float | None = None) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's ``html``, space-separated in document order.

    The text is empty if ``html`` is null, empty or only boilerplate. Each page is held in memory in full and processed
    in linear time. Paths with tied scores are all kept. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. Other columns pass through, nulls included; an existing ``text`` is replaced.
    """

    def extract_batch(sources: pa.Array) -> Columns:
        return {
            "text": [
                extract_page_text(source, threshold) for source in sources.to_pylist()
            ]
        }

    return add_columns(pages, lambda: extract_batch, "text string", "html")


def extract_page_text(source: str, threshold: float | None = None) -> str:
    """Return the main text of one page. ``threshold``, a fraction of the top path score, overrides the Otsu cutoff."""
    page = parse_page(source)
    scores = _score_blocks(page) if page.blocks else []
    if not any(scores):
        return ""
    cutoff = otsu_threshold(scores) if threshold is None else threshold * max(scores)
    return " ".join(
        block.text for block, score in zip(page.blocks, scores) if score >= cutoff
    )


def otsu_threshold(scores: Iterable[float]) -> float:
    """Split the distinct scores and zero to maximise between-class variance, and return the upper class's minimum."""
    levels = sorted({0.0, *scores})
    prefix_sums = list(accumulate(levels))

    def between_class_variance(n_lower: int) -> float:
        n_upper = len(levels) - n_lower
        lower_sum = prefix_sums[n_lower - 1]
        return (
            n_lower
            * n_upper
            * ((prefix_sums[-1] - lower_sum) / n_upper - lower_sum / n_lower) ** 2
        )

    return levels[max(range(1, len(levels)), key=between_class_variance)]


def _score_blocks(page: ParsedPage) -> list[float]:
    """Return the score of each block's tag path, relative to the highest-scoring path."""
    outline = PageOutline(page)
    path_ids = _assign_path_ids(page, outline)
    text_ratios, punct_ratios = (
        _smooth_ratios(page, outline, ratios)
        for ratios in _compute_path_ratios(page, path_ids)
    )
    score_sums, char_counts = Counter(), Counter()
    for block in page.blocks:
        score_sums[path_ids[block.element]] += len(block.text) * math.sqrt(
            text_ratios[block.element] * punct_ratios[block.element]
        )
        char_counts[path_ids[block.element]] += len(block.text)
    max_score = max(score_sums[path] / char_counts[path] for path in score_sums) or 1
    scores = {
        path: round(score_sums[path] / char_counts[path] / max_score, 6)
        for path in score_sums
    }
    return [scores[path_ids[block.element]] for block in page.blocks]


def _assign_path_ids(page: ParsedPage, outline: PageOutline) -> dict[Element, int]:
    """Give elements the same path id if they and their ancestors match in tag, names, and story and menu status."""
    ids_by_key, path_ids = {}, {None: -1}
    for element in page.elements:
        key = (
            path_ids[element.parent],
            element.tag,
            element.names,
            element in outline.stories,
            element in outline.menus,
        )
        path_ids[element] = ids_by_key.setdefault(key, len(ids_by_key))
    return path_ids


def _compute_path_ratios(
    page: ParsedPage, path_ids: dict[Element, int]
) -> list[Ratios]:
    """Return the text ratio and punctuation ratio of the path of each element that directly contains text."""
    char_counts = defaultdict(lambda: 1)
    punct_counts = defaultdict(lambda: 1)
    containers = defaultdict(set)
    for block in page.blocks:
        element, path = block.element, path_ids[block.element]
        char_counts[path] += block.plain_chars
        punct_counts[path] += (
            sum(map(block.text.count, PUNCTUATION))
            * block.plain_chars
            / len(block.text)
        )
        containers[path].add(element if element.tag in REGION_TAGS else element.parent)
    text_paths = {block.element: path_ids[block.element] for block in page.blocks}
    return [
        {
            element: counts[path] / len(containers[path]) ** DISPERSION_EXPONENT
            for element, path in text_paths.items()
        }
        for counts in (char_counts, punct_counts)
    ]


def _smooth_ratios(page: ParsedPage, outline: PageOutline, ratios: Ratios) -> Ratios:
    """Return the highest weighted ratio propagated to each element from its own region (``near``) or another (``far``)."""
    near = {
        element: outline.weights[element] * ratios.get(element, 0.0)
        for element in page.elements
    }
    far = dict.fromkeys(page.elements, 0.0)
    for element in reversed(page.elements[1:]):
        from_near, from_far = _propagate_up(
            element, near[element], far[element], outline
        )
        near[element.parent] = max(near[element.parent], from_near)
        far[element.parent] = max(far[element.parent], from_far)
    for element in page.elements[1:]:
        parent = element.parent
        weight = outline.step_weights[element]
        from_near, from_far = _propagate_down(
            element, near[parent], far[parent], outline
        )
        near[element], far[element] = max(near[element], weight * from_near), max(
            far[element], weight * from_far
        )
    return {element: max(near[element], far[element]) for element in ratios}


def _propagate_up(
    element: Element, near: float, far: float, outline: PageOutline
) -> tuple[float, float]:
    if element.parent in outline.in_article:
        return max(near, far), 0.0
    if element.tag in CONTENT_TAGS or element in outline.stories:
        return 0.0, CROSS_REGION_DECAY * max(near, far)
    if element.tag in REGION_TAGS:
        return 0.0, max(near, far) * (
            INTRA_REGION_DECAY if element.chars < element.parent.chars else 1
        )
    return near, far


def _propagate_down(
    element: Element, near: float, far: float, outline: PageOutline
) -> tuple[float, float]:
    if (
        element.parent in outline.in_article
        or element in outline.title_parts
        or element.tag in HEADING_TAGS
    ):
        return near, far
    plain_share = element.plain_share
    is_nested = element.parent.parent is not None
    if element.tag not in REGION_TAGS or element.tag == "section" and is_nested:
        return (
            plain_share * near if element in outline.menus else near
        ), plain_share * far
    return (
        plain_share
        * max(
            near * (INTRA_REGION_DECAY if is_nested else CROSS_REGION_DECAY),
            far * CROSS_REGION_DECAY,
        ),
        0.0,
    )
