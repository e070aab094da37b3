"""Main text extraction from web pages using a conditional random field (CRF) over each page's DOM tree.

Each node is labelled clutter, content, or frame (a wrapper around the content). It has a unary potential for each
state, based on its own features, and a pairwise potential with its parent's state. Sum-product message passing, up
the tree and then down, gives exact marginals (Pearl, 1982). As a result, a short line among paragraphs is
classified as content, and a long paragraph among reader comments as clutter.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.llm.arrays import map_text_batches
from carbontally.llm.dom import ParsedPage
from carbontally.llm.fitting import minimise_lbfgs
from carbontally.llm.frames import sample_by_hash
from carbontally.llm.page_features import FEATURE_BUCKETS, DomForest

CLUTTER, CONTENT, FRAME = range(3)
NUM_STATES = 3


@dataclass(frozen=True)
class ContentModel:
    """CRF log potentials: ``weights[feature, state]`` and ``transitions[parent_state, child_state]``."""

    weights: np.ndarray
    transitions: np.ndarray


def sum_product(
    forest: DomForest, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return node marginals, expected counts of parent-child state pairs, and the log partition function."""
    edge_potentials = np.exp(transitions)
    subtree_scores = scores.copy()
    beliefs = np.empty_like(scores)
    messages = np.empty_like(scores)

    def normalise(nodes: np.ndarray) -> float:
        """Set the nodes' beliefs to the softmax of their subtree scores and return the summed log normaliser."""
        max_score = subtree_scores[nodes].max(axis=1, keepdims=True)
        exp_scores = np.exp(subtree_scores[nodes] - max_score)
        total = exp_scores.sum(axis=1, keepdims=True)
        beliefs[nodes] = exp_scores / total
        return float(np.sum(max_score + np.log(total)))

    log_partition = 0.0
    for level in reversed(forest.levels):
        log_partition += normalise(level)
        messages[level] = beliefs[level] @ edge_potentials.T
        np.add.at(subtree_scores, forest.parent[level], np.log(messages[level]))
    log_partition += normalise(forest.roots)

    pair_counts = np.zeros_like(transitions)
    for level in forest.levels:
        parent_messages = beliefs[forest.parent[level]] / messages[level]
        pair_counts += parent_messages.T @ beliefs[level] * edge_potentials
        beliefs[level] *= parent_messages @ edge_potentials
    return beliefs, pair_counts, log_partition


def _label_content_blocks(page: ParsedPage, main_text: str) -> np.ndarray:
    """Return a mask of the nodes in the known main text. Match longest first so menu items cannot take their words."""
    unmatched_text = f" {' '.join(main_text.split())} "
    is_content = np.zeros(len(page.texts), bool)
    for node in sorted(range(len(page.texts)), key=lambda node: -len(page.texts[node])):
        if page.texts[node]:
            before, found, after = unmatched_text.partition(f" {page.texts[node]} ")
            if found:
                unmatched_text, is_content[node] = f"{before} \n {after}", True
    return is_content


def _label_node_states(forest: DomForest, content_blocks: np.ndarray) -> np.ndarray:
    """Label the lowest node containing all content, and descendants with any, as content; its ancestors are frame."""
    content_counts = forest.sum_below(content_blocks)
    states = np.where(content_counts > 0, CONTENT, CLUTTER)
    has_all_content = (
        (content_counts > 0)
        & (content_counts == content_counts[forest.root])
        & ~content_blocks
    )
    has_all_content[forest.roots] = False
    states[forest.parent[has_all_content]] = FRAME
    return states


def _compute_node_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return sum(weights.take(column, axis=0) for column in features.T)


def fit_content_model(
    labelled_df: DataFrame, max_pages: int = 600, l2_penalty: float = 1.0
) -> ContentModel:
    """Fit the CRF by maximum likelihood on at most ``max_pages`` rows of page ``html`` and main ``text``.

    Rows where either column is null are ignored. Raises ValueError if no rows remain.
    """
    sample = sample_by_hash(
        labelled_df.select("html", "text").dropna(), max_pages, "html", "text"
    ).collect()
    if not sample:
        raise ValueError("At least one labelled page is needed.")
    pages = [ParsedPage(row.html) for row in sample]
    forest = DomForest(pages)
    states = _label_node_states(
        forest,
        np.concatenate(
            [_label_content_blocks(page, row.text) for page, row in zip(pages, sample)]
        ),
    )
    one_hot_labels = np.eye(NUM_STATES)[states]
    children = np.setdiff1d(np.arange(len(states)), forest.roots)
    observed_pairs = (
        one_hot_labels[forest.parent[children]].T @ one_hot_labels[children]
    )
    # Fit weights only for observed features, and score each distinct feature vector once.
    unique_vectors, vector_ids = np.unique(
        forest.features(), axis=0, return_inverse=True
    )
    active_features, unique_vectors = np.unique(unique_vectors, return_inverse=True)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = np.split(params.reshape(-1, NUM_STATES), [NUM_STATES])
        scores = _compute_node_scores(weights, unique_vectors)[vector_ids]
        marginals, expected_pairs, log_partition = sum_product(
            forest, scores, transitions
        )
        loss = (
            log_partition
            - np.sum(scores * one_hot_labels)
            - np.sum(transitions * observed_pairs)
        )
        vector_errors = [
            np.bincount(vector_ids, errors) for errors in (marginals - one_hot_labels).T
        ]
        weight_gradient = np.stack(
            [
                np.bincount(
                    unique_vectors.ravel(), errors.repeat(unique_vectors.shape[1])
                )
                for errors in vector_errors
            ],
            axis=1,
        )
        return (
            loss + l2_penalty / 2 * params @ params,
            np.vstack([expected_pairs - observed_pairs, weight_gradient]).ravel()
            + l2_penalty * params,
        )

    fitted_params = minimise_lbfgs(
        objective, np.zeros((NUM_STATES + len(active_features)) * NUM_STATES), 100
    ).reshape(-1, NUM_STATES)
    weights = np.zeros((FEATURE_BUCKETS, NUM_STATES))
    weights[active_features] = fitted_params[NUM_STATES:]
    return ContentModel(weights, fitted_params[:NUM_STATES])


def _predict_main_texts(
    pages: list[bytes], model: ContentModel, threshold: float
) -> pa.Array:
    forest = DomForest(
        [ParsedPage(html.decode("utf-8-sig", errors="replace")) for html in pages]
    )
    marginals, _, _ = sum_product(
        forest,
        _compute_node_scores(model.weights, forest.features()),
        model.transitions,
    )
    blocks = np.flatnonzero((marginals[:, CONTENT] > threshold) & (forest.lengths > 0))
    blocks_by_page = np.split(blocks, np.searchsorted(blocks, forest.roots[1:]))
    return pa.array(
        [
            " ".join(forest.texts[block] for block in page_blocks.tolist())
            for page_blocks in blocks_by_page
        ],
        pa.string(),
    )


def extract_main_text(
    pages_df: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``, and its length ``n_chars``.

    Blocks whose content marginal exceeds ``threshold`` are joined with single spaces in document order, with
    character references decoded and whitespace collapsed. A page that is null, empty or has no content yields
    an empty string. Malformed, very long and deeply nested pages are parsed in full. Rows are processed
    independently, without a shuffle, so ids may be null or duplicated. Existing output columns are replaced.
    """
    text = map_text_batches(
        F.col("html").cast("string"),
        "string",
        lambda batch: _predict_main_texts(batch, model, threshold),
    )
    return pages_df.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
