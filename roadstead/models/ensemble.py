"""Fitted trees as plain data, which can be saved as JSON or published as a table of nodes."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from roadstead.models.encoding import FeatureEncoding, to_feature_matrix
from roadstead.runtime import distribute_package
from roadstead.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, struct

ROOT = 1
LEAF = -1
NODE_SCHEMA = struct(
    tree=INT,
    node=INT,
    feature=STRING,
    threshold=DOUBLE,
    missing_left=BOOLEAN,
    visits=BIGINT,
    leaf_value=DOUBLE,
)

_NODES_PER_PART = 2000
_SPLIT_CACHE_BYTES = 32 * 1024**2


class Node(NamedTuple):
    """A leaf with its ``value``, or a split that sends values up to ``threshold`` to the left.

    With an infinite threshold, it splits on whether the feature is missing.
    """

    feature: int = LEAF
    threshold: float = math.inf
    missing_left: bool = False
    examples: int = 0
    value: float = 0.0


Tree = dict[int, Node]
"""Nodes by number. Node ``n`` has the children ``2n`` on the left and ``2n + 1`` on the right."""

_NODE_DTYPE = np.dtype(
    {"names": ["number", *Node._fields], "formats": ["i4", "i4", "f8", "?", "i8", "f8"]}
)


class PackedTree(Mapping[int, Node]):
    """A finished ``Tree`` as one array, which takes a fraction of the memory of its objects."""

    def __init__(self, tree: Tree) -> None:
        self.records = np.array(
            [(number, *tree[number]) for number in sorted(tree)], _NODE_DTYPE
        )

    def __getitem__(self, number: int) -> Node:
        for _, *node in self.records[self.records["number"] == number].tolist():
            return Node(*node)
        raise KeyError(number)

    def __iter__(self) -> Iterator[int]:
        return iter(self.records["number"].tolist())

    def __len__(self) -> int:
        return len(self.records)

    def unpack(self) -> Tree:
        """All nodes, in the order of their numbers."""
        return {number: Node(*node) for number, *node in self.records.tolist()}


def goes_right(
    values: np.ndarray, feature: int, threshold: float, missing_left: bool
) -> np.ndarray:
    """Which rows a split sends to the right. ``values`` has a line for each feature."""
    return (
        values[feature] > threshold if missing_left else ~(values[feature] <= threshold)
    )


def find_leaf_indices(
    splits: Sequence[Sequence], test: Callable[..., np.ndarray], n_rows: int
) -> np.ndarray:
    """For each row, the place of its leaf among a tree's nodes in the order of their numbers.

    ``splits`` are in that order too: each one's place, then its arguments to ``test``, which tells
    the rows that go right. Testing all rows at each split is quicker than picking out its own.
    """
    reached = list(
        np.arange(2 * len(splits) + 1, dtype=np.min_scalar_type(2 * len(splits)))
    )
    for place, *arguments in reversed(splits):
        right, left = reached.pop(), reached.pop()
        reached[place] = left ^ (test(*arguments).view(np.uint8) * (left ^ right))
    return np.broadcast_to(reached[0], n_rows).astype(np.intp)


def add_tree_outputs(
    outputs: np.ndarray, trees: Iterable[PackedTree], values: np.ndarray
) -> np.ndarray:
    """``outputs`` plus the leaf that each row reaches in each tree."""
    # Thresholds are few, so the trees of a model make the same tests again and again.
    test = lru_cache(_SPLIT_CACHE_BYTES // max(len(outputs), 1))(
        partial(goes_right, values)
    )
    for tree in trees:
        nodes = tree.records[["feature", "threshold", "missing_left"]].tolist()
        splits = [(place, *node) for place, node in enumerate(nodes) if node[0] != LEAF]
        places = find_leaf_indices(splits, test, len(outputs))
        outputs = outputs + tree.records["value"].take(places)
    return outputs


@dataclass(frozen=True)
class Ensemble:
    """A model whose output is ``base`` plus the value of one leaf in each tree."""

    encoding: FeatureEncoding
    trees: Sequence[Tree | PackedTree]
    base: float = 0.0

    def __post_init__(self) -> None:
        packed = [
            tree if isinstance(tree, PackedTree) else PackedTree(tree)
            for tree in self.trees
        ]
        object.__setattr__(self, "trees", packed)

    def output(self, visits: DataFrame) -> Column:
        """The model's output for each row of ``visits``.

        Thousands of trees are too many for generated code, so they are applied to Arrow batches.
        """

        def apply(encoded: pa.Array) -> pa.Array:
            start = np.full(len(encoded), self.base)
            return pa.array(
                add_tree_outputs(start, self.trees, to_feature_matrix(encoded))
            )

        distribute_package(visits.sparkSession)
        return arrow_udf(apply, "double")(self.encoding.apply(visits))

    def split_counts(self) -> dict[str, int]:
        """How many nodes split on each feature, from the most used; ties go by name."""
        used = Counter(
            index for tree in self.trees for index in tree.records["feature"].tolist()
        )
        counts = [
            (name, used[index]) for index, name in enumerate(self.encoding.features)
        ]
        return dict(sorted(counts, key=lambda count: (-count[1], count[0])))

    def to_nodes(self, fitted: int) -> Iterator[dict[str, Any]]:
        """The rows of a ``NODE_TABLE``. Tree 0 is the base, which all ``fitted`` examples reach."""
        base = PackedTree({ROOT: Node(examples=fitted, value=self.base)})
        for tree_no, tree in enumerate([base, *self.trees]):
            for number, node in tree.unpack().items():
                row = {"tree": tree_no, "node": number, "visits": node.examples}
                if node.feature == LEAF:
                    yield {**row, "leaf_value": node.value}
                else:
                    yield {
                        **row,
                        "feature": self.encoding.features[node.feature],
                        "threshold": (
                            node.threshold if node.threshold < math.inf else None
                        ),
                        "missing_left": node.missing_left,
                    }

    @classmethod
    def from_nodes(
        cls, encoding: FeatureEncoding, rows: Iterable[Mapping[str, Any]]
    ) -> Ensemble:
        """The inverse of ``to_nodes``, for rows in any order."""
        trees: dict[int, Tree] = defaultdict(dict)
        for row in rows:
            if row.get("feature") is None:
                node = Node(examples=row["visits"], value=row["leaf_value"])
            else:
                threshold = math.inf if row["threshold"] is None else row["threshold"]
                feature = encoding.features.index(row["feature"])
                node = Node(feature, threshold, row["missing_left"], row["visits"])
            trees[row["tree"]][row["node"]] = node
        base, *grown = (trees[number] for number in sorted(trees))
        return cls(encoding, grown, base[ROOT].value)

    def to_json(self) -> Iterator[str]:
        """The model as a JSON document, in parts, so that it is never spelled out all at once."""
        yield f'{{"encoding": {json.dumps(asdict(self.encoding))}, "nodes": ['
        nodes, separator = self.to_nodes(fitted=0), "\n"
        while some := list(islice(nodes, _NODES_PER_PART)):
            yield separator + ",\n".join(map(json.dumps, some))
            separator = ",\n"
        yield "\n]}"

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Ensemble:
        """The model in the parsed text of ``to_json``."""
        return cls.from_nodes(
            FeatureEncoding(**document["encoding"]), document["nodes"]
        )
