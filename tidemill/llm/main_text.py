"""Extract the main text of web pages using the line-block text density distribution.

After stripping markup, a page is a sequence of text lines, with blank lines where containers open and close.
Text density is the sum of line lengths over a sliding window. An article appears as a density peak and ends where
the density drops to zero. The whole segment around a peak is kept, which preserves short lines inside an article,
while isolated captions and labels never reach the density threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, dropwhile, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemill.llm.frames import column
from tidemill.llm.html_lines import CONTENT_TAG_RANKS, Element, Line, extract_lines
from tidemill.llm.texts import map_texts, to_python_strings


@dataclass(frozen=True)
class LineSegment:
    """Consecutive lines between two zero-density blocks, with their peak density."""

    peak: int
    lines: Sequence[Line]

    @property
    def length(self) -> int:
        return sum(line.plain_length for line in self.lines)

    @property
    def has_title(self) -> bool:
        return any(line.element.in_title for line in self.lines)

    @property
    def is_listing(self) -> bool:
        """Whether all text is in repeated divs outside a marked article, as is typical of comments and teasers."""
        containers = {line.element.container for line in self.lines}
        if self.has_title or not all(
            node and node.name == "div" and not node.in_story for node in containers
        ):
            return False
        return min(Counter(node.attributes for node in containers).values()) > 1

    @property
    def home(self) -> tuple[Element | None, Element | None]:
        """The content and container elements of the segment's longest line."""
        element = max(self.lines, key=lambda line: line.plain_length).element
        return element.content, element.container


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for main text extraction.

    A block is ``window`` consecutive lines. ``surge`` is the density threshold in characters per block; if no block
    reaches it, the page's peak density is used instead. The article is the dense segment in which text follows the
    page title. If that segment is short or missing, later dense segments with at least ``min_share`` of the longest
    one's text are selected too. Segments that continue the article in the same container are included. Lines whose
    link density exceeds ``max_link_share`` are treated as blank, unless they are headings or isolated links between
    two lines of the same container.
    """

    window: int = 2
    surge: int = 120
    min_share: float = 0.5
    max_link_share: float = 0.75

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a block needs at least one line")

    def _is_link(self, line: Line) -> bool:
        return (
            line.plain_length < (1 - self.max_link_share) * len(line.text)
            and not line.element.in_heading
        )

    def _is_menu_entry(self, lines: Sequence[Line], index: int) -> bool:
        if not self._is_link(lines[index]):
            return False
        container = lines[index].element.container, lines[index].element.content
        neighbours = (
            (lines[index - 1], lines[index + 1])
            if 0 < index < len(lines) - 1 and any(container)
            else ()
        )
        return not neighbours or any(
            self._is_link(line)
            or (line.element.container, line.element.content) != container
            for line in neighbours
        )

    def _laid_out(self, lines: Sequence[Line]) -> list[Line | None]:
        """Return lines with ``None`` for blanks. Articles have a fully blank block at each boundary and none inside."""
        layout: list[Line | None] = []
        content, distance = None, 0
        for index, line in enumerate(lines):
            distance += line.distance
            if self._is_menu_entry(lines, index):
                distance = max(distance, 1)
                continue
            if line.element.content is not content:
                distance = self.window
            elif content is not None and content.name == "article":
                distance = min(distance, self.window - 1)
            layout += [None] * min(distance, self.window) + [line]
            content, distance = line.element.content, 0
        return layout

    def _stretches(self, layout: Sequence[Line | None]) -> Iterator[LineSegment]:
        padded = [*[None] * self.window, *layout, *[None] * self.window]
        prefix_sums = list(
            accumulate(
                (max(line.plain_length, 1) if line else 0 for line in padded), initial=0
            )
        )
        densities = [
            end - start
            for start, end in zip(prefix_sums, prefix_sums[self.window :], strict=False)
        ]
        for has_text, blocks in groupby(
            zip(densities, padded, strict=False), key=lambda block: block[0] > 0
        ):
            if has_text:
                segment_densities, lines = zip(*blocks, strict=True)
                yield LineSegment(
                    max(segment_densities), [line for line in lines if line]
                )

    def _is_whole_article(self, segment: LineSegment) -> bool:
        """Check for a title and enough text, since a short titled segment may only introduce a separate body."""
        return segment.has_title and segment.length >= 3 * self.surge

    def _standing(self, segment: LineSegment) -> int:
        """Rank a segment. Those marked up as content rank highest, provided they are dense or contain the title."""
        if self._is_whole_article(segment):
            return max(CONTENT_TAG_RANKS.values())
        return (
            segment.lines[0].element.prominence
            if segment.peak >= self.surge or segment.has_title
            else 0
        )

    def _leading(self, segments: Sequence[LineSegment]) -> list[LineSegment]:
        max_rank = max(map(self._standing, segments))
        top_ranked = [
            segment for segment in segments if self._standing(segment) == max_rank
        ]
        threshold = min(self.surge, max(segment.peak for segment in top_ranked))
        dense_segments = [
            segment for segment in top_ranked if segment.peak >= threshold
        ]
        if full_articles := [
            segment for segment in dense_segments if self._is_whole_article(segment)
        ]:
            return self._largest(full_articles)
        if from_title := list(
            dropwhile(lambda segment: not segment.has_title, dense_segments)
        ):
            return [
                from_title[0],
                *self._largest(
                    [segment for segment in from_title if not segment.is_listing]
                ),
            ]
        return self._largest(dense_segments)

    def _largest(self, segments: Sequence[LineSegment]) -> list[LineSegment]:
        min_length = self.min_share * max(segment.length for segment in segments)
        return [segment for segment in segments if segment.length >= min_length]

    def main_text(self, html: str) -> str:
        """Extract the article text from one page, with one text block per line."""
        segments = list(self._stretches(self._laid_out(extract_lines(html))))
        containers = (
            {segment.home for segment in self._leading(segments)} if segments else ()
        )
        return "\n".join(
            line.text
            for segment in segments
            if segment.home in containers
            for line in segment.lines
        )

    def main_texts(self, pages: pa.Array) -> pa.Array:
        return pa.array(map(self.main_text, to_python_strings(pages)), pa.string())


def extract_main_text(
    pages: DataFrame,
    settings: ExtractionSettings | None = None,
    *,
    html_col: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add an ``output`` column containing each page's article text with boilerplate removed.

    Boilerplate covers menus, headers, footers, sidebars, adverts, forms and comments. Character references are
    decoded, whitespace within a block is collapsed to one space, and blocks are joined with a newline. Each page is
    parsed in full, in linear time and without a shuffle. Null pages, empty pages and pages without an article produce
    an empty string. Rows are processed independently, including duplicates. An existing ``output`` column is
    overwritten and all other columns are preserved.
    """
    return pages.withColumn(
        output,
        map_texts(
            column(html_col), (settings or ExtractionSettings()).main_texts, "string"
        ),
    )
