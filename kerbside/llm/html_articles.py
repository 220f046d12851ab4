"""Select a page's article blocks based on the amount of prose the site template predicts for each block."""

from collections.abc import Container
from itertools import accumulate

from kerbside.llm.html_tokens import (
    ARTICLE,
    HEADING,
    HEADLINE,
    MAIN,
    TextBlock,
    Element,
    Page,
)

# Elements that represent the whole page, and all elements that can contain an article.
_ROOT_ELEMENTS = frozenset(["", "html", "body"])
_CONTAINERS = _ROOT_ELEMENTS | frozenset(
    "article center div form main section table tbody td tr".split()
)

# Weight multipliers for prose in repeated template records (e.g. comments) and in a marked article with a headline.
_RECORD_WEIGHT = 0.2
_MARKED_WEIGHT = 4
_MINOR_SHARE = 0.25


class ArticleExtractor:
    """Finds the element of ``page`` that contains most of the ``expected_prose`` and extracts all of its text.

    ``template_tokens`` holds the template's tokens, and ``repeated_tokens`` those that can occur more than once.
    """

    def __init__(
        self,
        page: Page,
        expected_prose: list[float],
        template_tokens: Container[int],
        repeated_tokens: Container[int],
    ):
        self._page, self._blocks = page, page.blocks
        self._standing = {
            block
            for block in page.blocks
            if page.tokens[block.position] in template_tokens
        }
        content_blocks = (
            block
            for block in page.blocks
            if block.prose and block not in self._standing
        )
        self._headline = next(
            (block.element for block in content_blocks if block.marks & HEADLINE), None
        )

        weights, reweighted_end = list(expected_prose), 0
        for element in page.elements:
            if (
                element.first >= reweighted_end
                and (factor := self._factor(element, repeated_tokens)) != 1
            ):
                weights[element.first : element.end] = [
                    factor * weight for weight in weights[element.first : element.end]
                ]
                reweighted_end = element.end
        self._weight_before = [0, *accumulate(weights)]

    def blocks(self) -> list[TextBlock]:
        """Return the article's blocks in page order, or an empty list if no prose is expected on the page."""
        container = self._page.elements[0]
        if not self._weight(container):
            return []
        while child := self._narrower(container):
            container = child
        excluded = self._standing_boxes(container) | self._teasers(container)
        blocks = [
            block
            for block in self._in(container)
            if not (block.is_furniture or block in excluded)
        ]
        if not container.marks & (ARTICLE | MAIN):
            blocks = self._trimmed(blocks, container)
        return self._lead(container) + blocks

    def _factor(self, element: Element, repeated_tokens: Container[int]) -> float:
        if self._holds_headline(element):
            return _MARKED_WEIGHT if element.marks & ARTICLE else 1
        is_record = (
            element.name in ("article", "div", "li") and element.end - element.first > 1
        )
        is_headline_sibling = self._headline and self._headline.parent is element.parent
        return (
            _RECORD_WEIGHT
            if is_record
            and element.token in repeated_tokens
            and not is_headline_sibling
            else 1
        )

    def _narrower(self, container: Element) -> Element | None:
        """Return the child that contains the whole article, or None if there is no such child."""
        candidates = [
            child
            for child in container.children
            if child.name in _CONTAINERS and self._weight(child)
        ]
        if container.marks & ARTICLE or not candidates:
            return None
        best = max(candidates, key=self._weight)
        if best.marks & (ARTICLE | MAIN):
            return best if 2 * self._weight(best) > self._weight(container) else None
        has_direct_text = any(
            child.name == "p" or child is self._headline for child in container.children
        )
        if (
            has_direct_text
            and container.name not in _ROOT_ELEMENTS
            and not self._holds_headline(best)
        ):
            return None
        if (
            best.label != "div"
            and sum(child.token == best.token for child in candidates) > 1
        ):
            return None
        unmarked_weight = self._weight(container) - sum(
            self._weight(child) for child in candidates if child.marks & ARTICLE
        )
        return (
            best if self._weight(best) > (1 - _MINOR_SHARE) * unmarked_weight else None
        )

    def _standing_boxes(self, container: Element) -> set[TextBlock]:
        """Return the blocks of child sections that contain only static template text and no heading.

        Long sections are exempt because, on a site of duplicate pages, the article itself is static text.
        """
        content_prose = sum(
            block.prose for block in self._in(container) if block not in self._standing
        )
        is_root = container.name in _ROOT_ELEMENTS
        sections = (
            self._in(child)
            for child in container.children
            if is_root or child.name == "div"
        )
        static_sections = (
            section
            for section in sections
            if all(
                block in self._standing and not block.marks & HEADING
                for block in section
            )
        )
        return {
            block
            for section in static_sections
            if sum(block.prose for block in section) < content_prose
            for block in section
        }

    def _teasers(self, container: Element) -> set[TextBlock]:
        """Return the blocks marked as articles if they account for less than half of the container's weight."""
        article_indices = [
            i
            for i in range(container.first, container.end)
            if self._blocks[i].marks & ARTICLE
        ]
        article_weight = sum(
            self._weight_before[i + 1] - self._weight_before[i] for i in article_indices
        )
        return (
            {self._blocks[i] for i in article_indices}
            if 2 * article_weight < self._weight(container)
            else set()
        )

    def _trimmed(self, blocks: list[TextBlock], container: Element) -> list[TextBlock]:
        """Trim leading and trailing links. For a root container, also trim low-weight sections at either end."""
        min_weight = _MINOR_SHARE * max(
            map(self._weight, container.children), default=0
        )
        sections = (
            child
            for child in container.children
            if child.name in _CONTAINERS and not self._holds_headline(child)
        )
        minor_blocks = {
            block
            for section in sections
            if self._weight(section) < min_weight
            for block in self._in(section)
        }
        minor_blocks = minor_blocks if container.name in _ROOT_ELEMENTS else set()
        content_indices = [
            i
            for i, block in enumerate(blocks)
            if block.prose and block not in minor_blocks
        ]
        paragraphs = {child for child in container.children if child.name == "p"}
        paragraph_indices = [
            i for i, block in enumerate(blocks) if block.element in paragraphs
        ]
        return (
            blocks[content_indices[0] : max(content_indices + paragraph_indices) + 1]
            if content_indices
            else []
        )

    def _lead(self, container: Element) -> list[TextBlock]:
        """Return a headline that precedes the container, plus the sibling paragraphs and headings between the two."""
        if not self._headline or any(
            block.marks & HEADLINE for block in self._in(container)
        ):
            return []
        preceding = (
            block
            for block in self._blocks[self._headline.first : container.first]
            if block.prose
        )
        siblings = (
            block
            for block in preceding
            if block.element.parent is self._headline.parent
        )
        return [block for block in siblings if block.element.name not in _CONTAINERS]

    def _holds_headline(self, element: Element) -> bool:
        return (
            self._headline is not None
            and element.first <= self._headline.first < element.end
        )

    def _in(self, element: Element) -> list[TextBlock]:
        return self._blocks[element.first : element.end]

    def _weight(self, element: Element) -> float:
        return self._weight_before[element.end] - self._weight_before[element.first]
