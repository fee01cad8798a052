"""Main content extraction for a single page, given its host's template."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from chalkline.llm.dom import APART, DOUBTFUL, FRAME, HEADING_TAGS, INSERT, TEXT_TAG
from chalkline.llm.wrappers import SiblingRun

# Body text tags. Lists, tables and headings within non-template text are kept intact, even if
# parts of them match the template.
_PARAGRAPH_TAGS = HEADING_TAGS | {TEXT_TAG, "blockquote", "p", "pre"}
_ATOMIC_TAGS = HEADING_TAGS | {"dl", "figure", "ol", "pre", "table", "ul"}
_PROSE_TAGS = _PARAGRAPH_TAGS | _ATOMIC_TAGS
_MAIN_CONTENT_RATIO = 2 / 3
# Text shorter than this may be just a dateline and a byline.
_MIN_BODY_LENGTH = 100
# Bit flags for the semantic tags that suggest a region contains the article.
_TITLE, _ARTICLE, _MAIN = 1, 2, 4
_CONTENT_TAG_HINTS = {"h1": _TITLE, "article": _ARTICLE, "main": _MAIN}


class ArticleExtractor:
    """Extract the article from a page's ``runs``. ``constant`` lists the template unit numbers."""

    def __init__(self, runs: list[SiblingRun], constant: Iterable[int] = ()) -> None:
        self._runs, self._constant = runs, set(constant)
        self._furniture = {run for run in runs if run.mark}
        self._varying: dict[SiblingRun, int] = {}
        self._claims: dict[SiblingRun, int] = {}
        self._measure(lambda run: run.mark < INSERT, with_headings=False)
        self._clear_way_to_article()

    def possible_content(self) -> list[SiblingRun]:
        """Return the runs outside any definite boilerplate, in document order."""
        return list(
            _walk_preorder(
                self._runs[0], lambda run: run.mark <= DOUBTFUL or self._is_open(run)
            )
        )

    def main_text(self) -> str:
        self._measure(self._is_open, with_headings=True)
        return "\n".join(self._texts(self._main_region()))

    def _is_open(self, run: SiblingRun) -> bool:
        return run not in self._furniture

    def _measure(
        self, include_child: Callable[[SiblingRun], bool], with_headings: bool
    ) -> None:
        """Compute each run's content hints and its text length excluding template and link text."""
        for run in reversed(self._runs):
            text_length = 0
            hints = _CONTENT_TAG_HINTS.get(run.tag, 0)
            for unit_number, block in enumerate(run.blocks, run.number):
                text_length += (
                    0
                    if unit_number in self._constant
                    else len(block.text) - block.linked
                )
            for child in filter(include_child, run.children):
                text_length += self._varying[child]
                hints |= self._claims[child]
            is_excluded = self._is_template(run) or (
                run.tag in HEADING_TAGS and not with_headings
            )
            self._varying[run], self._claims[run] = (
                0 if is_excluded else text_length
            ), hints

    def _is_template(self, run: SiblingRun) -> bool:
        return run.number in self._constant and not run.blocks

    def _clear_way_to_article(self) -> None:
        """Working top-down, reclassify boilerplate containing the article or title as content."""
        root, prose_length, hints, article_runs = self._runs[0], 0, 0, set()
        while True:
            boilerplate_runs, stack = [], [root]
            while stack:
                run = stack.pop()
                if run in article_runs and self._is_titled_header(run):
                    self._furniture.discard(run)
                if not self._is_open(run):
                    boilerplate_runs.append(run)
                    continue
                hints |= _CONTENT_TAG_HINTS.get(run.tag, 0)
                prose_length += self._varying[run] if run.blocks else 0
                if run in article_runs or run.tag in ("article", "main"):
                    article_runs.update(run.children)
                if run.tag not in HEADING_TAGS and not self._is_template(run):
                    stack += reversed(run.children)
            candidates = [
                run
                for run in boilerplate_runs
                if self._holds_article(run, prose_length, hints)
            ]
            if not candidates:
                return
            root = max(
                candidates, key=lambda run: (self._claims[run], self._varying[run])
            )
            self._furniture.remove(root)

    def _is_titled_header(self, run: SiblingRun) -> bool:
        return (
            "header" in run.label
            and run.mark <= FRAME
            and self._claims[run] & _TITLE > 0
        )

    def _holds_article(
        self, run: SiblingRun, outer_length: int, outer_hints: int
    ) -> bool:
        """Check whether a run marked as boilerplate is likely to contain the article.

        Compares its text length and content hints with those of the content outside it.
        """
        if run.mark == APART:
            return False
        new_hints = self._claims[run] & ~outer_hints
        is_thin_content = outer_length < _MIN_BODY_LENGTH or not outer_hints
        if new_hints & _MAIN or (new_hints == _ARTICLE | _TITLE and run.mark < INSERT):
            return True
        if self._varying[run] <= outer_length:
            return False
        if run.mark == DOUBTFUL:
            return is_thin_content or new_hints > 0
        is_frame_or_titled = run.mark == FRAME or self._claims[run] & _TITLE > 0
        return (
            is_thin_content
            and is_frame_or_titled
            and new_hints > 0
            and not outer_hints & _ARTICLE
        )

    def _content(self, run: SiblingRun) -> list[SiblingRun]:
        return list(filter(self._is_open, run.children))

    def _has_any(self, runs: Iterable[SiblingRun], tags: frozenset[str]) -> bool:
        return any(run.tag in tags and self._varying[run] for run in runs)

    def _has_title(self, top: SiblingRun) -> bool:
        def may_contain_title(run: SiblingRun) -> bool:
            return (
                self._is_open(run)
                and self._varying[run] > 0
                and self._claims[run] & _TITLE > 0
            )

        return any(run.tag == "h1" for run in _walk_preorder(top, may_contain_title))

    def _main_region(self) -> SiblingRun:
        """Find the main content by descending to the article or the dominant container.

        A container is dominant if it has most of its parent's non-template text. The descent stops
        early if it would drop a title or body text next to the container.
        """
        run = self._runs[0]
        while run.tag != "article" and (children := self._content(run)):
            hinted_children = [
                child for child in children if self._claims[child] > _TITLE
            ]
            largest = max(hinted_children or children, key=self._varying.get)
            siblings = [child for child in children if child is not largest]
            has_prose = self._has_any(siblings, _PROSE_TAGS) or self._has_any(
                children, _PARAGRAPH_TAGS
            )
            is_dominant = (
                self._varying[largest] > _MAIN_CONTENT_RATIO * self._varying[run]
            )
            if len(hinted_children) != 1 and (has_prose or not is_dominant):
                break
            if any(map(self._has_title, siblings)) and not self._has_title(largest):
                break
            run = largest
        return run

    def _texts(self, region: SiblingRun) -> Iterator[str]:
        stack = [(region, False, False)]
        while stack:
            run, in_prose, is_atomic = stack.pop()
            for unit_number, block in enumerate(run.blocks, run.number):
                if is_atomic or unit_number not in self._constant:
                    yield block.text
            children = self._content(run)
            has_prose = run.tag == "article" or self._has_any(children, _PARAGRAPH_TAGS)
            for child in reversed(children):
                is_prose = in_prose or (has_prose and child.label in _PROSE_TAGS)
                is_menu = (
                    child.tag not in _PARAGRAPH_TAGS and 2 * child.linked > child.size
                )
                if is_prose or not (is_menu or self._is_template(child)):
                    is_child_atomic = is_atomic or (
                        is_prose and child.tag in _ATOMIC_TAGS
                    )
                    stack.append((child, is_prose, is_child_atomic))


def _walk_preorder(
    top: SiblingRun, should_visit: Callable[[SiblingRun], bool]
) -> Iterator[SiblingRun]:
    stack = [top]
    while stack:
        if should_visit(run := stack.pop()):
            yield run
            stack.extend(reversed(run.children))
