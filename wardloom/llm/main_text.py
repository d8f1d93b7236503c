"""Extract the main content of a web page using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio. Per-line ratios are smoothed with a Gaussian kernel, and a threshold
splits the lines into two clusters. The text-dense lines select regions of the page, which are kept
in full so that headings and one-word paragraphs are not lost. Teasers and comments are often marked
as `<article>` too, so that tag is only used to rank the text-dense regions.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import compress

import numpy as np
from pyspark.sql import Column

from wardloom.llm.columns import map_values, to_valid_utf8
from wardloom.llm.html_lines import HEADINGS, Element, Line, read_lines

_SECTION_CHARS = 80


def main_text(html: Column | str, smoothing_lines: float = 1.0) -> Column:
    """Extract the article's text blocks in page order, joined by blank lines, with whitespace collapsed in each.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed, and character references are decoded. `smoothing_lines` is the Gaussian's standard deviation.

    Returns an empty string for a page that is null, empty or has no article. The whole page is parsed regardless of
    length or nesting depth. Rows are independent, so duplicates, other columns and empty input need no special handling.
    """
    return map_values(
        to_valid_utf8(html),
        lambda page: extract_article(page, smoothing_lines),
        "string",
    )


def extract_article(html: str, smoothing_lines: float = 1.0) -> str:
    """Extract the article text from a single HTML page. See `main_text` for details."""
    lines = read_lines(html)
    is_candidate = np.array([_may_be_content(line) for line in lines], bool)
    if not is_candidate.any():
        return ""
    ratios = is_candidate * np.log1p(
        [max(line.n_plain_chars, 1) / max(line.n_tags, 1) for line in lines]
    )
    smoothed = smooth(ratios, smoothing_lines)
    # A very short article may fall entirely in the lower cluster, so cap the threshold at its peak ratio.
    in_titled_article = is_candidate & [
        _is_titled_article(_get_region(line)) for line in lines
    ]
    peak_ratio = smoothed[
        in_titled_article if in_titled_article.any() else is_candidate
    ].max()
    is_dense = is_candidate & (smoothed >= min(cluster_threshold(smoothed), peak_ratio))
    selection_cache = dict.fromkeys(_find_content_regions(lines, is_dense), True)
    candidate_lines = (lines[i] for i in np.flatnonzero(is_candidate))
    return "\n\n".join(
        line.text
        for line in candidate_lines
        if _is_in_selected_region(_get_region(line), selection_cache)
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Split `values` into two clusters with minimal within-cluster variance and return the upper one's minimum."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    n_below = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_below * n_below[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def _may_be_content(line: Line) -> bool:
    """Return whether a line is neither boilerplate nor part of a link list."""
    block = line.block
    is_article_prose = block.article is not None and (
        block.tag == "p" or block.tag in HEADINGS
    )
    return not block.is_furniture and (
        3 * line.n_plain_chars >= len(line.text) or is_article_prose
    )


def _find_content_regions(lines: Sequence[Line], is_dense: np.ndarray) -> list[Element]:
    """Return the region with the most dense text and those with the same markup, such as an article's other sections.

    Comments can outweigh a short article, so a region that contains the page title or is marked as an article
    takes priority if it has a fifth of the maximum weight. An `<article>` containing the title has no minimum.
    Smoothing also boosts fragments next to an article, so a low-weight region is kept only between high-weight ones.
    """
    weights = Counter()
    for line in compress(lines, is_dense):
        weights[_get_region(line)] += (
            0 if line.block.tag in HEADINGS else line.n_plain_chars
        )
    max_weight = max(weights.values())

    def score_region(region: Element) -> tuple[bool, bool, int]:
        has_content_hint = region.holds_title or region.article is not None
        return (
            _is_titled_article(region),
            has_content_hint and 5 * weights[region] >= max_weight,
            weights[region],
        )

    best_region = max(weights, key=score_region)
    similar_regions = [
        region
        for region in dict.fromkeys(map(_get_region, lines))
        if _region_signature(region) == _region_signature(best_region)
    ]
    min_weight = min(weights[best_region] / 5, _SECTION_CHARS)
    section_indices = [
        i
        for i, region in enumerate(similar_regions)
        if region in weights and weights[region] >= min_weight
    ]
    return similar_regions[section_indices[0] : section_indices[-1] + 1]


def _is_titled_article(region: Element) -> bool:
    return region.tag == "article" and region.holds_title


def _region_signature(region: Element) -> tuple[str, ...]:
    return region.tag, region.names, region.parent.tag, region.parent.names


def _get_region(line: Line) -> Element:
    return line.block.article or line.block.parent.container


def _is_in_selected_region(
    region: Element, selection_cache: dict[Element, bool]
) -> bool:
    """Return whether a region or an ancestor is selected. The search stops at an article or just below the page body."""
    path = []
    while region not in selection_cache:
        path.append(region)
        parent_container = region.parent.container
        if region.article or parent_container.tag in ("body", "html"):
            selection_cache[region] = False
        else:
            region = parent_container
    selection_cache.update(dict.fromkeys(path, selection_cache[region]))
    return selection_cache[region]
