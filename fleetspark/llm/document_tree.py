"""An FP-tree of documents with branch-and-bound top-k search.

A document's path lists its terms in descending frequency order, so documents share path prefixes.
Each node stores the maximum count of each term and the minimum length norm in its subtree. Scores
increase with the counts and decrease with the norm, so these give an upper bound on all scores in
the subtree. At a leaf, the bound is the exact score.
"""

from typing import NamedTuple

import numpy as np

from fleetspark.llm.words import Ragged, counts_to_bounds, chunk_by_size, ranges

# Sentinel for null document ids, so that they sort last among tied scores.
NO_ID = np.iinfo(np.int64).max

_BRANCH_BATCH_SIZE = 1024
_TERM_BATCH_SIZE = 2**17


def tf_saturation(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return ``count / (count + norm / 1000)`` in millionths, rounded down; 0 for a zero count."""
    counts = counts.astype(np.int64)
    return 10**9 * counts // np.maximum(1000 * counts + norms, 1)


class QueryBatch(NamedTuple):
    """A batch of queries: the ``terms`` of each query and the weight of each term."""

    terms: Ragged
    weights: np.ndarray


class TopKResults:
    """The running top-k documents per query, best first. A score of 0 marks an empty slot."""

    def __init__(self, num_queries: int, k: int):
        self.scores, self.ids = np.zeros((2, num_queries, k), dtype=np.int64)
        self.nameless = np.zeros((num_queries, k), dtype=bool)

    def may_enter(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each score and id could still qualify for its query's top k."""
        cutoff = self.scores[query_idx, -1]
        return (scores > cutoff) | (
            (scores == cutoff) & (scores > 0) & (ids <= self.ids[query_idx, -1])
        )

    def enter(self, query_idx: np.ndarray, *candidates: np.ndarray) -> None:
        """Merge candidates, given as scores, ids and null-id flags, into each query's top k."""
        updated = np.unique(query_idx)
        k = self.scores.shape[1]
        tables = self.scores, self.ids, self.nameless
        query_idx = np.append(np.repeat(updated, k), query_idx)
        merged = [
            np.append(old[updated], new)
            for old, new in zip(tables, candidates, strict=True)
        ]
        order = np.lexsort((merged[2], merged[1], -merged[0], query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        for table, column in zip(tables, merged, strict=True):
            table[updated] = column[top_idx]


def _sort_by_path(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices sorted by path, and the common prefix lengths of adjacent paths."""
    paths = np.packbits(counts > 0, axis=1)
    order = np.argsort(paths.view(f"V{paths.shape[1]}").ravel(), kind="stable")
    paths = np.pad(paths[order], ((0, 0), (0, 1)))
    differences = paths[1:] ^ paths[:-1]
    differences[:, -1] = 1
    pairs = np.arange(len(differences))
    diff_byte = (differences > 0).argmax(axis=1)
    prefix_counts = np.where(
        np.arange(paths.shape[1]) < diff_byte[:, None], np.bitwise_count(paths[1:]), 0
    )
    suffix_bits = np.frexp(differences[pairs, diff_byte])[1]
    return order, prefix_counts.sum(axis=1) + np.bitwise_count(
        paths[pairs, diff_byte] >> suffix_bits
    )


def _build_branch_nodes(
    order: np.ndarray, prefix_lengths: np.ndarray
) -> list[list[int]]:
    """Return the children of each branch node in post-order, with the root last.

    Documents keep their indices, and branch nodes are numbered after them.
    """
    branches, stack = [], [(0, [])]
    for node, depth in zip(order.tolist(), [*prefix_lengths.tolist(), -1], strict=True):
        while stack and stack[-1][0] > depth:
            branches.append([*stack.pop()[1], node])
            node = len(order) + len(branches) - 1
        if not stack or stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return branches


class DocumentTree:
    """A path-compressed trie of documents.

    ``counts`` has one row per document and one column per term, most frequent term first.
    """

    def __init__(
        self,
        counts: np.ndarray,
        norms: np.ndarray,
        ids: np.ndarray,
        is_null_id: np.ndarray,
    ):
        branches = _build_branch_nodes(*_sort_by_path(counts))
        self.documents = len(counts)
        self.root = len(counts) + len(branches) - 1
        self.children = Ragged(
            np.concatenate(branches), counts_to_bounds(list(map(len, branches)))
        )
        self.max_counts = np.pad(counts, ((0, len(branches)), (0, 0)))
        self._nameless = is_null_id
        minimums = [norms.tolist(), ids.tolist()]
        for node, children in enumerate(branches, self.documents):
            self.max_counts[children].max(axis=0, out=self.max_counts[node])
            for values in minimums:
                values.append(min(values[child] for child in children))
        self.min_norms, self.min_ids = np.array(minimums, dtype=np.int64)

    def bounds(
        self, queries: QueryBatch, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the subtree's scores for each (query, node) pair."""
        flat_counts = self.max_counts.ravel()
        sizes = queries.terms.counts[query_idx]
        upper_bounds = np.empty(len(query_idx), dtype=np.int64)
        for chunk in chunk_by_size(sizes, _TERM_BATCH_SIZE):
            terms = queries.terms.values[
                ranges(queries.terms.bounds[query_idx[chunk]], sizes[chunk])
            ]
            term_nodes = np.repeat(nodes[chunk], sizes[chunk])
            counts = flat_counts[term_nodes * self.max_counts.shape[1] + terms]
            matched = np.flatnonzero(counts > 0)
            tf_scores = tf_saturation(
                counts[matched], self.min_norms[term_nodes[matched]]
            )
            prefix_sums = counts_to_bounds(tf_scores * queries.weights[terms[matched]])
            upper_bounds[chunk] = np.diff(
                prefix_sums[np.searchsorted(matched, counts_to_bounds(sizes[chunk]))]
            )
        return upper_bounds

    def search(self, queries: QueryBatch, top_k: TopKResults) -> int:
        """Update ``top_k`` in place and return the number of (query, node) bounds evaluated.

        Each query is searched depth first, highest bound first, pruning subtrees that cannot
        displace its k-th result. All queries share one stack, so that each iteration evaluates
        many branches at once.
        """
        query_idx = np.arange(len(queries.terms.counts))
        nodes = np.full_like(query_idx, self.root)
        stack = np.zeros((0, 3), np.int64)
        num_evaluated = 0
        while len(query_idx) or len(stack):
            bounds = self.bounds(queries, query_idx, nodes)
            num_evaluated = num_evaluated + len(query_idx)
            is_candidate = top_k.may_enter(query_idx, bounds, self.min_ids[nodes])
            is_leaf = nodes < self.documents
            if len(hits := np.flatnonzero(is_candidate & is_leaf)):
                id_columns = self.min_ids[nodes[hits]], self._nameless[nodes[hits]]
                top_k.enter(query_idx[hits], bounds[hits], *id_columns)
            branches = np.column_stack((query_idx, nodes, bounds))[
                is_candidate & ~is_leaf
            ]
            stack = np.concatenate((stack, branches[np.argsort(branches[:, 2])]))

            stack, (query_idx, nodes, bounds) = (
                stack[:-_BRANCH_BATCH_SIZE],
                stack[-_BRANCH_BATCH_SIZE:].T,
            )
            is_candidate = top_k.may_enter(query_idx, bounds, self.min_ids[nodes])
            branch_idx = nodes[is_candidate] - self.documents
            starts = self.children.bounds[branch_idx]
            ends = self.children.bounds[branch_idx + 1]
            query_idx = np.repeat(query_idx[is_candidate], ends - starts)
            nodes = self.children.values[ranges(starts, ends - starts)]
        return num_evaluated
