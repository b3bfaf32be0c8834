"""Wrapper induction: learn the template tree shared by a site's pages, with content statistics per node.

Trees are aligned by simple tree matching (Yang, 1991). A single page's outline is itself a wrapper,
and merging two wrappers gives another, so a site's pages support partial aggregation.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from callaudit.llm.html_tree import PROSE_TAGS, Element, Page

# A text is part of the template if it occurs on at least this fraction of the pages that have its slot.
_CONSTANT_SHARE = 0.8
# Slots found on less than this fraction of a wrapper's pages are pruned, and scored per page instead.
_RARE_SHARE = 0.02
# Up to this many unnamed sibling containers are treated as distinct regions; more are treated as a list.
_MAX_REGIONS = 8
# Above this many distinct sibling names, the names are assumed to be serial ids and are ignored.
_MAX_NAMES = 48


@dataclass(slots=True, eq=False)
class Slot:
    """A node in a layout tree. Siblings of the same kind, such as an article's paragraphs, share a slot.

    Counts are summed over `pages`. `texts` maps the checksum of each directly contained text to its
    page count. `blocks` is populated only in a single page's outline.
    """

    tag: str
    name: str
    is_furniture: bool
    pages: int
    elements: int
    chars: int
    link_chars: int
    texts: dict[int, int]
    children: list[Slot]
    blocks: list[int] = field(default_factory=list)

    def walk(self) -> Iterator[Slot]:
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += reversed(slot.children)

    def dump(self) -> str:
        def to_fields(slot: Slot) -> list:
            counts = slot.pages, slot.elements, slot.chars, slot.link_chars
            children = [to_fields(child) for child in slot.children]
            return [
                slot.tag,
                slot.name,
                slot.is_furniture,
                *counts,
                list(slot.texts.items()),
                children,
            ]

        return json.dumps(to_fields(self), separators=",:")

    @staticmethod
    def load(serialized: str) -> Slot:
        def from_fields(fields: list) -> Slot:
            return Slot(
                *fields[:-2], dict(fields[-2]), list(map(from_fields, fields[-1]))
            )

        return from_fields(json.loads(serialized))


def checksum(text: str) -> int:
    """Pack the text's length into the high bits and its CRC-32 into the low 32 bits."""
    return len(text) << 32 | zlib.crc32(text.encode())


def build_outline(page: Page) -> Slot:
    def build_slot(elements: list[Element], name: str) -> Slot:
        use_names = (
            len({child.name for element in elements for child in element.children})
            <= _MAX_NAMES
        )
        child_groups = {}
        for element in elements:
            regions = [
                child
                for child in element.children
                if child.tag in ("div", "td", "tr", "table") and not child.name
            ]
            positions = (
                {id(child): index for index, child in enumerate(regions)}
                if len(regions) <= _MAX_REGIONS
                else {}
            )
            for child in element.children:
                group_key = (
                    child.name if use_names else "",
                    child.tag,
                    child.is_furniture,
                    positions.get(id(child), 0),
                )
                child_groups.setdefault(group_key, []).append(child)
        blocks = [block for element in elements for block in element.blocks]
        return Slot(
            elements[0].tag,
            name,
            elements[0].is_furniture,
            1,
            len(elements),
            sum(len(page.blocks[block]) for block in blocks),
            sum(page.link_chars[block] for block in blocks),
            {checksum(page.blocks[block]): 1 for block in blocks},
            [
                build_slot(members, group_key[0])
                for group_key, members in child_groups.items()
            ],
            blocks,
        )

    return build_slot([page.root], "")


def match_trees(target: Slot, source: Slot) -> dict[Slot, Slot]:
    """Return the largest mapping from `source` slots to `target` slots that preserves kind, parent and order."""
    mapping = {source: target}
    if not target.children or not source.children:
        return mapping
    # Each DP cell holds the size of the best mapping between two child prefixes and a linked list of its subtree mappings.
    row = [(0, None)] * (len(source.children) + 1)
    for target_child in target.children:
        prev_row, row = row, [(0, None)]
        for index, source_child in enumerate(source.children):
            best = (
                prev_row[index + 1]
                if prev_row[index + 1][0] >= row[index][0]
                else row[index]
            )
            if (
                target_child.tag == source_child.tag
                and target_child.name == source_child.name
                and target_child.is_furniture == source_child.is_furniture
            ):
                subtree_mapping = match_trees(target_child, source_child)
                if prev_row[index][0] + len(subtree_mapping) > best[0]:
                    best = prev_row[index][0] + len(subtree_mapping), (
                        subtree_mapping,
                        prev_row[index][1],
                    )
            row.append(best)
    backpointer = row[-1][1]
    while backpointer:
        subtree_mapping, backpointer = backpointer
        mapping |= subtree_mapping
    return mapping


def merge_wrappers(wrappers: Iterator[Slot]) -> Slot:
    """Sum the counts of matching slots, insert unmatched slots as optional, and prune rare slots and texts."""
    merged = next(wrappers)
    for wrapper in wrappers:
        mapping = match_trees(merged, wrapper)
        for source, target in mapping.items():
            target.pages += source.pages
            target.elements += source.elements
            target.chars += source.chars
            target.link_chars += source.link_chars
            for text_checksum, n_pages in source.texts.items():
                target.texts[text_checksum] = (
                    target.texts.get(text_checksum, 0) + n_pages
                )
            index = 0
            for child in source.children:
                if child in mapping:
                    index = target.children.index(mapping[child], index)
                else:
                    target.children.insert(index, child)
                index += 1
    for slot in merged.walk():
        slot.texts = {
            text_checksum: n_pages
            for text_checksum, n_pages in slot.texts.items()
            if 2 * n_pages > slot.pages
        }
        slot.children = [
            child
            for child in slot.children
            if child.pages >= _RARE_SHARE * merged.pages
        ]
    return merged


def extract_article_text(page: Page, wrapper: Slot | None) -> str:
    """Return the page's article text, scoring blocks with the site's wrapper where it has a matching slot."""
    root = build_outline(page)
    outline = _WeightedOutline(
        page, root, match_trees(wrapper, root) if wrapper else {}
    )
    # If no text varies, the site's pages are duplicates of one article and the template cannot be inferred.
    if outline.is_all_template():
        outline = _WeightedOutline(page, root, {})
    return "\n\n".join(page.blocks[block] for block in outline.article())


class _WeightedOutline:
    """A page outline whose slots are weighted by their average amount of non-template text across the site."""

    def __init__(self, page: Page, root: Slot, wrapper_slots: dict[Slot, Slot]):
        self._page = page
        self._root = root
        self._known = wrapper_slots
        self._weight = {}
        self._gross = {}
        self._links = {}
        self._holds = {}
        slots = list(root.walk())
        for slot in reversed(slots):
            self._gross[slot] = self._varying(slot) + sum(
                self._gross[child] for child in slot.children
            )
            site_slot = self._site(slot)
            self._links[slot] = site_slot.link_chars / site_slot.pages + sum(
                self._links[child] for child in slot.children
            )
            self._holds[slot] = {slot.tag}.union(
                *(self._holds[child] for child in slot.children)
            )
        for slot in reversed(slots):
            self._weight[slot] = self._varying(slot) + sum(
                self._worth(slot, child) for child in self._parts(slot)
            )

    def is_all_template(self) -> bool:
        return not self._weight[self._root]

    def article(self) -> list[int]:
        region = self._region()
        blocks = sorted(self._content(region))
        if not blocks:
            return []
        return sorted({*blocks, *self._headline(region, blocks[0])})

    def _site(self, slot: Slot) -> Slot:
        return self._known.get(slot, slot)

    def _constants(self, slot: Slot, min_pages: int) -> dict[int, int]:
        site_slot = self._site(slot)
        return {
            text_checksum: n_pages
            for text_checksum, n_pages in site_slot.texts.items()
            if n_pages >= max(min_pages, _CONSTANT_SHARE * site_slot.pages)
        }

    def _varying(self, slot: Slot) -> float:
        site_slot = self._site(slot)
        template_chars = sum(
            (text_checksum >> 32) * n_pages
            for text_checksum, n_pages in self._constants(slot, 2).items()
        )
        return (
            max(0, site_slot.chars - max(template_chars, site_slot.link_chars))
            / site_slot.pages
        )

    def _is_furniture(self, slot: Slot) -> bool:
        """Return whether the slot is boilerplate. Elements wrapping the article, such as a page-wide form, are exempt."""
        wraps_article = "main" in self._holds[slot] or (
            {"h1", "p"} <= self._holds[slot]
            and 2 * self._gross[slot] > self._gross[self._root]
        )
        is_link_list = (
            slot.tag not in ("p", "h1", "h2", "h3", "li")
            and self._links[slot] > 2 * self._gross[slot]
        )
        return not wraps_article and (
            slot.is_furniture
            or is_link_list
            and not self._holds[slot] & {"h1", "article"}
        )

    def _parts(self, slot: Slot) -> list[Slot]:
        return [child for child in slot.children if not self._is_furniture(child)]

    def _is_record_list(self, parent: Slot, slot: Slot) -> bool:
        """Return whether the slot holds repeated multi-field records, such as comments or teasers. Excludes sections."""
        repeats = self._site(slot).elements / self._site(slot).pages
        repeats /= self._site(parent).elements / self._site(parent).pages
        has_fields = len(slot.children) + bool(slot.blocks) > 1
        is_section = (
            bool(self._holds[slot] & {"h2", "h3"})
            and 20 * self._links[slot] <= self._gross[slot]
        )
        return (
            slot.tag in ("div", "li", "article")
            and repeats >= 1.5
            and has_fields
            and not is_section
        )

    def _worth(self, parent: Slot, slot: Slot) -> float:
        return self._weight[slot] / (8 if self._is_record_list(parent, slot) else 1)

    def _declares_article(self, parent: Slot, slot: Slot) -> bool:
        tags = self._holds[slot]
        return (
            "main" in tags
            or {"article", "h1"} <= tags
            and not self._is_record_list(parent, slot)
        )

    def _region(self) -> Slot:
        """Find the main content region, descending by semantic tags or else by score until reaching prose."""
        slot = self._root
        while slot.tag != "article" and (
            candidates := [child for child in self._parts(slot) if self._weight[child]]
        ):
            scores = Counter({child: self._worth(slot, child) for child in candidates})
            if article_slots := [
                child for child in candidates if self._declares_article(slot, child)
            ]:
                slot = max(article_slots, key=scores.get)
                continue
            (best_child, best_score), (_, second_score), *_ = *scores.most_common(2), (
                None,
                0,
            )
            prose_score = self._varying(slot) + sum(
                scores[child] for child in candidates if child.tag in PROSE_TAGS
            )
            has_headline = slot is not self._root and any(
                child.tag == "h1" for child in candidates
            )
            if (
                has_headline
                or best_child.tag in PROSE_TAGS
                or 4 * prose_score > best_score
            ):
                break
            if headline_slots := [
                child
                for child in candidates
                if {"h1", "p"} <= self._holds[child] and 4 * scores[child] > best_score
            ]:
                slot = max(headline_slots, key=scores.get)
            elif 2 * best_score >= 3 * second_score:
                slot = best_child
            else:
                break
        return slot

    def _content(self, slot: Slot) -> Iterator[int]:
        """Yield the indices of the content blocks under `slot`.

        Two articles may legitimately share a line, so inside the content region a text must occur
        on at least three pages to count as template.
        """
        template_checksums = self._constants(slot, 3)
        yield from (
            block
            for block in slot.blocks
            if not template_checksums
            or checksum(self._page.blocks[block]) not in template_checksums
        )
        children = self._parts(slot)
        for child in children:
            is_dominant = 2 * self._worth(slot, child) > self._weight[slot]
            if (
                is_dominant
                or child.tag == "li"
                or not self._is_record_list(slot, child)
            ):
                yield from self._content(child)

    def _headline(self, region: Slot, first_block: int) -> list[int]:
        """Return the last non-template `h1` at or before the article's first block, even if it is in a header."""
        region_slots = set(region.walk())
        headlines = [
            block
            for slot in self._root.walk()
            if slot.tag == "h1" and (slot in region_slots or self._site(slot).pages > 1)
            for block in slot.blocks
            if block <= first_block
            and checksum(self._page.blocks[block]) not in self._constants(slot, 2)
        ]
        return sorted(headlines)[-1:]
