"""Flat array representation of a batch of DOM trees, with per-node feature extraction."""

import zlib
from collections.abc import Sequence
from itertools import chain

import numpy as np

from carbontally.llm.arrays import splitmix64
from carbontally.llm.dom import ParsedPage
from carbontally.llm.element_hints import (
    CLUTTER_HINT,
    CONTENT_HINT,
    MIXED_HINT,
    classify_element,
)

FEATURE_BUCKETS = 1 << 14


def _log2_bucket(counts: np.ndarray, max_bucket: int) -> np.ndarray:
    return np.minimum(np.log2(counts + 1).astype(np.int64), max_bucket)


def _ratio_bucket(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Bin a ratio into seven buckets, with dedicated buckets for 0 and 1."""
    return np.digitize(
        numerator / np.maximum(denominator, 1), (1e-9, 0.1, 0.3, 0.6, 0.85, 1.0)
    )


class DomForest:
    """DOM nodes of several pages in one index space. ``levels`` lists the nodes at each depth below the ``roots``."""

    def __init__(self, pages: Sequence[ParsedPage]):
        def concat_attribute(attribute: str) -> list:
            return list(chain.from_iterable(getattr(page, attribute) for page in pages))

        node_counts = np.array([len(page.tags) for page in pages])
        self.roots = np.cumsum(node_counts) - node_counts
        self.root = np.repeat(self.roots, node_counts)
        self.parent = np.maximum(concat_attribute("parents"), 0) + self.root
        self.tags = concat_attribute("tags")
        self.names = concat_attribute("names")
        self.texts = concat_attribute("texts")
        self.lengths = np.array([len(text) for text in self.texts])
        self.linked = np.array(concat_attribute("linked"))
        depths = np.array(concat_attribute("depths"))
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )[1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree, including the node itself."""
        totals = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def any_above(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parent[level]]
        return flags

    def features(self) -> np.ndarray:
        """Return one row of hashed, language-independent features per node."""
        elements = list(zip(self.tags, self.names))
        element_codes = {
            element: (zlib.crc32(element[0].encode()), classify_element(*element))
            for element in set(elements)
        }
        tag_hash, hint = np.array([element_codes[element] for element in elements]).T
        is_text = self.lengths > 0
        is_title = np.array([name == "h1" for name in self.tags])
        ends_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in self.texts]
        )
        # A node with a title and much of the page's text may contain the article, even if it is hinted as clutter.
        non_link_length = self.sum_below(self.lengths - self.linked)
        is_article_candidate = (self.sum_below(is_title) > 0) & (
            3 * non_link_length > non_link_length[self.root]
        )
        hint[is_article_candidate & (hint == CLUTTER_HINT)] = MIXED_HINT

        in_clutter = self.any_above(hint == CLUTTER_HINT)
        in_content = self.any_above(hint == CONTENT_HINT)
        node_prose_length = (self.lengths - self.linked) * ~in_clutter
        has_content_hint = (hint == CONTENT_HINT) & ~in_clutter
        (
            text_length,
            link_length,
            prose_length,
            n_blocks,
            n_sentences,
            n_titles,
            n_content_hints,
        ) = map(
            self.sum_below,
            (
                self.lengths,
                self.linked,
                node_prose_length,
                is_text,
                ends_sentence,
                is_title & ~in_clutter,
                has_content_hint,
            ),
        )
        # Prose in direct child paragraphs, rather than deeper descendants, identifies the article container.
        direct_prose = np.bincount(
            self.parent, prose_length * (n_blocks == 1), len(prose_length)
        )
        max_direct_prose = np.maximum.reduceat(direct_prose, self.roots)[
            np.searchsorted(self.roots, self.root)
        ]
        contains_densest_node = (
            self.sum_below((direct_prose == max_direct_prose) & (direct_prose > 0)) > 0
        )
        cumulative_titles = np.cumsum(is_title)
        preceding_prose = np.cumsum(node_prose_length) - node_prose_length
        link_density = _ratio_bucket(link_length, text_length)

        raw_features = [
            tag_hash,
            tag_hash * 4 + hint,
            tag_hash * 31 + tag_hash[self.parent],
            hint,
            hint * 4 + in_content * 2 + (n_content_hints[self.root] > 0),
            in_clutter * 2 + (prose_length[self.root] > 0),
            _log2_bucket(text_length, 10),
            _log2_bucket(text_length // np.maximum(n_blocks, 1), 8),
            _log2_bucket(n_blocks, 4),
            link_density,
            link_density * 2 + (n_sentences > 0),
            _ratio_bucket(n_sentences, n_blocks),
            _ratio_bucket(prose_length, prose_length[self.root]),
            _ratio_bucket(prose_length, prose_length[self.parent]),
            _ratio_bucket(direct_prose, max_direct_prose),
            (n_titles > 0) * 4 + contains_densest_node * 2 + (n_titles[self.root] > 0),
            (n_content_hints > 0) * 4
            + in_content * 2
            + (n_content_hints[self.root] > 0),
            (cumulative_titles > cumulative_titles[self.root]) * 4
            + (n_titles > 0) * 2
            + (n_titles[self.root] > 0),
            _ratio_bucket(
                preceding_prose - preceding_prose[self.root], prose_length[self.root]
            ),
            _ratio_bucket(
                self.sum_below(np.array(["©" in text for text in self.texts])), n_blocks
            ),
        ]
        feature_ids = (
            np.stack(raw_features, axis=1) * 2 + is_text[:, None]
        ) * 64 + np.arange(len(raw_features))
        return (splitmix64(feature_ids.astype(np.uint64)) % FEATURE_BUCKETS).astype(
            np.int64
        )
