"""Extract the main text of a web page with a conditional random field over its tree of block elements.

Each node is in one of three states: *boilerplate*, with no main text in its subtree; *content*, the smallest
elements that contain the main text, and their parts; or *wrapper*, an ancestor of those. Node potentials come
from tags, class names, text and link density, and position. Parent-child potentials propagate that evidence
through the tree, so a one-word paragraph is kept with its article and a long comment is dropped with its section.
Upward and downward sum-product passes compute each text block's probability of being content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8

from reelsmith.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_starts,
    sum_rows_by_group,
)
from reelsmith.llm.batches import Columns, cast_to_string, with_arrow_columns
from reelsmith.llm.dom import (
    BOILERPLATE_HINT,
    CONTENT_HINT,
    KIND_IDS,
    NO_HINT,
    Nodes,
    parse_pages,
)
from reelsmith.llm.sampling import SampleLimits, sample_texts, text_fingerprint
from reelsmith.llm.tree_model import Trees

BOILERPLATE, WRAPPER, CONTENT = _STATES = range(3)

_NO_LANDMARK, _BESIDE, _ABOVE, _BELOW, _AT = range(5)
_PLAIN_EDGE, _TO_FURNITURE, _TO_LINKS = _EDGE_TYPES = range(3)

# Each feature crosses two properties with up to this many values each, plus one extra value for "not applicable".
_VALUES_PER_PROPERTY = 6
_VALUES_PER_FEATURE = _VALUES_PER_PROPERTY**2 + 1
_RATIO_BIN_EDGES = (0.02, 0.15, 0.4, 0.7, 0.95)
_LENGTH_BIN_EDGES = (15, 40, 100, 300, 1000)

_N_STEPS = 100
_LEARNING_RATE = 0.3
_MOMENTUM = 0.9
_L2_PENALTY = 1.5


class LabelledPage(NamedTuple):
    """A page's HTML and its ground-truth main text, with one block per line."""

    html: str
    text: str


def _prune_redundant_elements(nodes: Nodes) -> Nodes:
    """Drop elements without text, and hintless containers of a single element, which would double-count its features."""
    trees = Trees(nodes.parent, nodes.depth)
    is_root = nodes.parent < 0
    has_text = (trees.sum_below(nodes.n_chars) > 0) & ~is_root
    n_children = np.bincount(nodes.parent[has_text], minlength=len(has_text))
    n_text_children = np.bincount(
        nodes.parent[nodes.kind == KIND_IDS["text"]], minlength=len(has_text)
    )
    wraps_single_element = (
        np.isin(nodes.kind, [KIND_IDS["box"], KIND_IDS["page"]])
        & (n_children == 1)
        & (n_text_children == 0)
    )
    keep_mask = is_root | has_text & ~(wraps_single_element & (nodes.hint == NO_HINT))
    parent, depth = trees.contracted(keep_mask)
    return Nodes(
        parent, depth, *(column[keep_mask] for column in nodes[2:-1]), nodes.leaf_texts
    )


class _PageFeatures:
    """Parsed pages and the per-node features derived from their markup.

    "Furniture" means elements marked up as boilerplate, such as navigation, footers and ads.
    """

    def __init__(self, pages: Sequence[str | None]) -> None:
        self.nodes = nodes = _prune_redundant_elements(parse_pages(pages))
        self.trees = trees = Trees(nodes.parent, nodes.depth)
        self.is_leaf = self._is("text")
        self.n_blocks = np.bincount(trees.tree[self.is_leaf], minlength=len(pages))
        self._own_prose = (nodes.n_chars - 2 * nodes.n_link_chars).clip(min=0)

        # Don't flag a form or "has-sidebar" container that wraps the whole article, or the article's own header.
        has_title = trees.sum_below(self._is("title")) > 0
        wraps_main_content = (trees.sum_below(self._is("main")) > 0) | has_title & (
            self._share(self._own_prose) > 0.5
        )
        self._suspect = self._is("furniture", "header") | (
            nodes.hint == BOILERPLATE_HINT
        )
        has_content_markup = self._is("main", "article") | (
            nodes.hint == CONTENT_HINT
        ) & ~self._is("page")
        is_exempt = np.where(
            self._is("header"),
            has_title & trees.any_above(has_content_markup),
            wraps_main_content,
        )
        self._furniture = self._suspect & ~is_exempt & ~self._is("page")
        self.in_furniture = trees.any_above(self._furniture)
        self.articles = self._is("article") & ~self.in_furniture
        # Menus and ads can appear under any parent, so their edges get separate potentials.
        is_link_only = trees.sum_below(self._own_prose) == 0
        self.edge_types = np.select(
            [self._furniture, is_link_only], [_TO_FURNITURE, _TO_LINKS], _PLAIN_EDGE
        )
        self._named_content = has_content_markup & ~self.in_furniture

    def _is(self, *kinds: str) -> np.ndarray:
        return np.isin(self.nodes.kind, [KIND_IDS[kind] for kind in kinds])

    def _share(self, char_counts: np.ndarray) -> np.ndarray:
        subtree_chars = self.trees.sum_below(char_counts)
        return subtree_chars / np.maximum(self.trees.at_root(subtree_chars), 1)

    def _total(self, values: np.ndarray) -> np.ndarray:
        """Sum over each subtree. Furniture only counts towards furniture nodes, so ads don't skew an article's totals."""
        return np.where(
            self.in_furniture,
            *map(self.trees.sum_below, (values, values * ~self.in_furniture)),
        )

    def _container(self) -> np.ndarray:
        """Return each node's container, which is normally its parent.

        Use the grandparent if the parent is a paragraph, heading, header or one of a run of sibling sections.
        """
        parent = np.where(
            self.nodes.parent < 0, np.arange(len(self.is_leaf)), self.nodes.parent
        )
        n_non_section_children = np.bincount(
            parent, ~self._is("section") & ~self.in_furniture, len(parent)
        )
        in_section_run = self._is("section") & (n_non_section_children[parent] == 0)
        is_passthrough = (
            self._is("paragraph", "title", "heading", "subheading", "header")
            | in_section_run
        )
        return np.where(is_passthrough[parent], parent[parent], parent)

    def _headlines(self, prose_chars: np.ndarray, container: np.ndarray) -> np.ndarray:
        """Return a mask selecting at most one headline per page.

        Among non-link headings whose container has other prose, choose the first of the highest rank.
        """
        subtree_prose = self.trees.sum_below(prose_chars)
        is_mostly_prose = 2 * subtree_prose > self.trees.sum_below(self.nodes.n_chars)
        headings = np.flatnonzero(
            self._is("title", "heading")
            & is_mostly_prose
            & (subtree_prose[container] > 1.5 * subtree_prose)
        )
        ranked = headings[
            np.lexsort((self.nodes.kind[headings], self.trees.tree[headings]))
        ]
        return (
            np.bincount(
                ranked[run_starts(self.trees.tree[ranked])], minlength=len(prose_chars)
            )
            > 0
        )

    def _position(self, landmarks: np.ndarray) -> np.ndarray:
        """Classify each node's position relative to the landmark nodes of its page."""
        n_in_subtree = self.trees.sum_below(landmarks)
        is_innermost = landmarks & (n_in_subtree == 1)
        conditions = [
            is_innermost,
            n_in_subtree > 0,
            self.trees.any_above(landmarks),
            self.trees.at_root(n_in_subtree) > 0,
        ]
        return np.select(conditions, [_AT, _ABOVE, _BELOW, _BESIDE], _NO_LANDMARK)

    def features(self) -> np.ndarray:
        """Return each node's active features as row indices into the weight matrix."""
        nodes = self.nodes
        trees = self.trees
        container = self._container()
        n_chars, n_link_chars, n_blocks = map(
            self._total, (nodes.n_chars, nodes.n_link_chars, self.is_leaf)
        )
        link_density = np.digitize(
            n_link_chars / np.maximum(n_chars, 1), _RATIO_BIN_EDGES
        )
        subtree_type = np.select([self.is_leaf, n_blocks <= 1], [0, 1], 2)

        prose_chars = self._own_prose * ~self.in_furniture
        container_chars = np.bincount(container, prose_chars, len(prose_chars))
        is_densest = (container_chars > 0) & (
            container_chars
            == np.maximum.reduceat(container_chars, trees.roots)[trees.tree]
        )
        headlines = self._headlines(prose_chars, container)
        headline_pos = self._position(
            np.bincount(container, headlines, len(prose_chars)) > 0
        )
        # An <article> alongside the one containing the headline is a teaser or a comment.
        is_secondary = self._is("article") & (headline_pos == _BESIDE)
        markup_pos = self._position(self._named_content & ~is_secondary)
        article_pos = self._position(self.articles & ~is_secondary)
        density_pos = self._position(is_densest)
        headline_rank = trees.at_root(
            trees.sum_below(headlines * (nodes.kind - KIND_IDS["title"]))
        ).astype(np.int64)
        property_pairs = [
            np.divmod(
                np.where(is_secondary, KIND_IDS["box"], nodes.kind),
                _VALUES_PER_PROPERTY,
            ),
            (self._suspect + 2 * self._furniture, trees.any_above(headlines)),
            (link_density, subtree_type),
            (np.digitize(n_chars, _LENGTH_BIN_EDGES), subtree_type),
            (np.digitize(self._share(prose_chars), _RATIO_BIN_EDGES), subtree_type),
            (
                link_density // 2,
                np.where(markup_pos >= _BELOW, subtree_type + 3, subtree_type),
            ),
        ]
        position_pairs = [(article_pos, markup_pos), (density_pos, markup_pos)]
        position_pairs += [
            (other, headline_pos)
            for other in (markup_pos, article_pos, density_pos, headline_rank)
        ]
        features = [
            _VALUES_PER_PROPERTY * first + second
            for first, second in property_pairs + position_pairs
        ]
        for position_feature in features[len(property_pairs) :]:
            position_feature[self.in_furniture] = _VALUES_PER_FEATURE - 1
        return np.column_stack(features) + _VALUES_PER_FEATURE * np.arange(
            len(features)
        )

    def by_page(self, leaf_values: Sequence) -> list[Sequence]:
        offsets = lengths_to_offsets(self.n_blocks)
        return [leaf_values[start:end] for start, end in zip(offsets, offsets[1:])]

    def texts(self, leaf_mask: np.ndarray) -> list[str]:
        pages = zip(
            self.by_page(self.nodes.leaf_texts), self.by_page(leaf_mask.tolist())
        )
        return ["\n".join(compress(blocks, page_mask)) for blocks, page_mask in pages]

    def states(self, main_texts: Sequence[str]) -> np.ndarray:
        """Return each node's ground-truth state. Blocks are matched in order because a menu may repeat an article line."""
        is_main = np.zeros(self.is_leaf.sum(), dtype=bool)
        for blocks, page_mask, text in zip(
            self.by_page(self.nodes.leaf_texts), self.by_page(is_main), main_texts
        ):
            for start, _, size in SequenceMatcher(
                None, blocks, text.split("\n")
            ).get_matching_blocks():
                page_mask[start : start + size] = True
        main_leaves = np.zeros(len(self.is_leaf))
        main_leaves[self.is_leaf] = is_main
        n_main_blocks = self.trees.sum_below(main_leaves)
        has_all_main_text = n_main_blocks == self.trees.at_root(n_main_blocks)
        content_nodes = np.flatnonzero(self._named_content)
        only_groups_content = (
            np.bincount(
                self.nodes.parent[content_nodes],
                n_main_blocks[content_nodes],
                len(n_main_blocks),
            )
            == n_main_blocks
        )
        is_wrapper = has_all_main_text & (
            (self.trees.sum_below(has_all_main_text) > 1) | only_groups_content
        )
        return np.select(
            [n_main_blocks == 0, is_wrapper], [BOILERPLATE, WRAPPER], CONTENT
        )


@dataclass(frozen=True)
class ContentModel:
    """Log potentials, indexed by (feature value, state) for nodes and (edge type, parent state, child state) for edges."""

    weights: np.ndarray
    edge_weights: np.ndarray

    def _block_probabilities(self, html: pa.Array) -> tuple[_PageFeatures, np.ndarray]:
        pages = _PageFeatures(html.to_pylist())
        scores = self.weights[pages.features()].sum(axis=1)
        marginals, _ = pages.trees.infer(scores, self.edge_weights, pages.edge_types)
        return pages, marginals[pages.is_leaf, CONTENT]

    def extract(self, html: pa.Array) -> Columns:
        pages, probabilities = self._block_probabilities(html)
        return [pages.texts(probabilities >= 0.5)]

    def rate_blocks(self, html: pa.Array) -> Columns:
        pages, probabilities = self._block_probabilities(html)
        texts = pa.array(pages.nodes.leaf_texts, pa.string())
        return [
            list_array(
                pa.StructArray.from_arrays([texts, probabilities], ["text", "content"]),
                pages.n_blocks,
            )
        ]


def fit_content_model(labelled_pages: Sequence[LabelledPage]) -> ContentModel:
    """Fit the model with Adam, maximizing the L2-regularized conditional likelihood of the ground-truth states."""
    if not labelled_pages:
        raise ValueError("there are no labelled pages to learn from")
    pages = _PageFeatures([page.html for page in labelled_pages])
    targets = np.eye(len(_STATES))[pages.states([page.text for page in labelled_pages])]
    parent = pages.nodes.parent
    edge_targets = (targets[parent] * (parent >= 0)[:, None])[:, :, None] * targets[
        :, None, :
    ]
    edge_type_indicators = np.eye(len(_EDGE_TYPES))[pages.edge_types].T
    patterns, pattern_ids = np.unique(pages.features(), axis=0, return_inverse=True)
    indicators = np.zeros((len(patterns), patterns.shape[1] * _VALUES_PER_FEATURE))
    np.put_along_axis(indicators, patterns, 1, axis=1)

    weights = np.zeros((indicators.shape[1], len(_STATES)))
    edge_weights = np.zeros((len(_EDGE_TYPES), len(_STATES), len(_STATES)))
    moments = [np.zeros((2, *params.shape)) for params in (weights, edge_weights)]
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _N_STEPS, endpoint=False):
        marginals, edge_marginals = pages.trees.infer(
            (indicators @ weights)[pattern_ids], edge_weights, pages.edge_types
        )
        errors = sum_rows_by_group(targets - marginals, pattern_ids, len(patterns))
        gradients = indicators.T @ errors, np.tensordot(
            edge_type_indicators, edge_targets - edge_marginals, axes=1
        )
        for params, gradient, moment in zip(
            (weights, edge_weights), gradients, moments
        ):
            gradient -= _L2_PENALTY * params
            moment += (1 - _MOMENTUM) * (np.stack([gradient, gradient**2]) - moment)
            params += learning_rate * moment[0] / np.sqrt(moment[1] + 1e-8)
    return ContentModel(weights, edge_weights)


def label_pages_by_markup(
    pages: DataFrame,
    limits: SampleLimits = SampleLimits(100, 4 << 20),
    html_col: str = "html",
) -> list[LabelledPage]:
    """Sample pages up to ``limits`` and auto-label those that have exactly one ``<article>`` of plain prose."""
    html_df = pages.select(cast_to_string(html_col).alias("text"))
    sample = sample_texts(
        html_df,
        html_df.select(lit(0).alias("label"), *text_fingerprint(html_df.text)),
        limits,
    ).get(0)
    if not sample:
        return []
    parsed = _PageFeatures(sample)
    nodes, trees = parsed.nodes, parsed.trees
    in_article = trees.any_above(parsed.articles) & ~parsed.in_furniture
    is_ambiguous = in_article & (
        (2 * nodes.n_link_chars > nodes.n_chars)
        | np.isin(nodes.kind, [KIND_IDS["box"], KIND_IDS["section"]])
    )
    is_eligible = (
        (trees.sum_below(parsed.articles) == 1) & (trees.sum_below(is_ambiguous) == 0)
    )[trees.roots]
    return list(
        compress(
            map(LabelledPage, sample, parsed.texts(in_article[parsed.is_leaf])),
            is_eligible,
        )
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, html_col: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks with a content probability of at least 0.5, in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed; ``<br>`` ends a block.
    HTML that is null or has no content gives an empty string. Pages may have any length and depth and may be
    malformed. Rows are scored independently, empty input gives empty output, and an existing ``text`` column is
    replaced. No shuffle is required.
    """
    return with_arrow_columns(
        pages, model.extract, [make_valid_utf8(cast_to_string(html_col))], "text string"
    )


def rate_blocks(
    pages: DataFrame, model: ContentModel, html_col: str = "html"
) -> DataFrame:
    """Add ``blocks``: every visible text block with its content probability. Otherwise like :func:`extract_main_text`."""
    output_schema = "blocks array<struct<text: string, content: double>>"
    return with_arrow_columns(
        pages,
        model.rate_blocks,
        [make_valid_utf8(cast_to_string(html_col))],
        output_schema,
    )
