"""A Merkle manifest of a dataset, with one root hash and a short inclusion proof for every row.

Each group's rows form the leaves of one tree, and the roots of those trees (subroots) form the
leaves of a top-level tree. Instead of storing pointers, each node is labeled with the interval of
leaf ranks it covers: an ancestor's interval contains the node's, and its siblings cover the rest
of the parent's interval. Intervals at a given level have a fixed width, so containment becomes an
equi-join on buckets of that width. No join or grouping key has more than ``arity`` nodes,
regardless of group size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)

from fleetspark.llm.frames import with_prefix_sums, stored
from fleetspark.operators.keyed import lookup_join
from fleetspark.sources.tables import create_literal_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A group's tree id is "+" followed by its value, or "" for null, which preserves group sort order.
_TOP_TREE = "top"
_LABEL_COLUMNS = "tree", "first", "last"
_SETTINGS_SCHEMA = "fields array<string>, arity int, height int, top_height int"
_PROOF_TYPE = "array<struct<before: string, after: string>>"


def _digest(text: Column) -> Column:
    return sha2(text, 256)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row with SHA-256, encoding each field as ``<UTF-8 size>:<value>`` or ``-`` if null."""
    values = (col(name).cast("string") for name in fields)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _digest(concat(*(coalesce(value, lit("-")) for value in encoded)))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root by hashing a leaf with each step's ``before`` and ``after`` siblings."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: _digest(concat(step["before"], acc, step["after"])),
    )


def _bucket(width: int) -> Column:
    return call_function("div", "first", lit(width)).alias("bucket")


def _is_root() -> Column:
    return col("last") - col("first") + 1 == col("size")


def _build_leaves(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Label each row of a ``tree`` with its rank as an interval, and with the tree's ``size``."""
    ranked = with_prefix_sums(df, order_by, {"first": lit(1)}, within=["tree"])
    sizes = df.groupBy("tree").agg(count("*").alias("size"))
    return stored(lookup_join(ranked, sizes, "tree").withColumn("last", col("first")))


def _build_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """Build the levels bottom-up, starting with the leaves, until every tree has a single root."""
    levels = [leaves]
    max_tree_size = leaves.agg(F.max("size")).first()[0] or 0
    while arity ** (len(levels) - 1) < max_tree_size:
        child = struct("first", "last", "digest")
        parents = (
            levels[-1]
            .where(~_is_root())
            .groupBy("tree", "size", _bucket(arity ** len(levels)))
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                sort_array(collect_list(child)).alias("children"),
            )
            .withColumn("digest", _digest(array_join("children.digest", "")))
        )
        levels.append(stored(parents.drop("bucket")))
    return levels


def _union_levels(levels: Sequence[DataFrame]) -> DataFrame:
    level_dfs = (
        nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), level_dfs)


def _join_to_parents(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """Join each node to its parent and prepend its sibling digests to the parent's ``proof``.

    A parent with null ``children`` is a placeholder for a root and passes on its proof unchanged.
    """
    parent = col("parent")
    parent_struct = struct("first", "last", "children", "proof", "subroot").alias(
        "parent"
    )
    joined = (
        nodes.select("*", _bucket(width))
        .join(parents.select("tree", _bucket(width), parent_struct), ["tree", "bucket"])
        .where((parent["first"] <= col("first")) & (col("last") <= parent["last"]))
    )
    left_siblings = F.filter(
        parent["children"], lambda child: child["last"] < col("first")
    )
    right_siblings = F.filter(
        parent["children"], lambda child: child["first"] > col("last")
    )
    step = struct(
        array_join(left_siblings["digest"], "").alias("before"),
        array_join(right_siblings["digest"], "").alias("after"),
    )
    proof = when(parent["children"].isNull(), parent["proof"])
    proof = proof.otherwise(concat(array(step), parent["proof"]))
    return joined.select(
        *nodes.columns, proof.alias("proof"), parent["subroot"].alias("subroot")
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset, stored as one DataFrame of ``nodes``.

    Each node has a ``tree``, ``level``, rank interval (``first`` to ``last``) and ``digest``.
    Leaves also have a ``doc_id``, and internal nodes list their ``children``.
    """

    nodes: DataFrame
    fields: Sequence[str]
    arity: int
    height: int
    top_height: int

    def save(self, path: str) -> None:
        """Write the manifest to a new directory."""
        settings = [(list(self.fields), self.arity, self.height, self.top_height)]
        self.nodes.write.parquet(f"{path}/nodes")
        create_literal_table(
            self.nodes.sparkSession, settings, _SETTINGS_SCHEMA
        ).write.json(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a saved manifest from a directory."""
        settings = spark.read.schema(_SETTINGS_SCHEMA).json(f"{path}/settings").first()
        return cls(spark.read.parquet(f"{path}/nodes"), *settings)

    def root(self) -> str | None:
        """Return the dataset's root digest, or ``None`` if the dataset is empty."""
        root_df = self.nodes.where(
            (col("tree") == _TOP_TREE) & (col("level") == self.top_height)
        )
        return root_df.agg(F.max("digest")).first()[0]

    def _descend(
        self, forest: DataFrame, height: int, root_proofs: DataFrame
    ) -> DataFrame:
        """Propagate ``root_proofs`` down a forest and return the leaves' parents with their proofs.

        Proofs are propagated level by level, so siblings are copied once per node, not per leaf.
        """
        parents = root_proofs.where(col("level") == height)
        for level in range(height, 0, -1):
            nodes = forest.where(col("level") == level).select(
                *_LABEL_COLUMNS, "children"
            )
            parents = _join_to_parents(
                nodes, parents, self.arity ** (level + 1)
            ).unionByName(root_proofs.where(col("level") == level - 1).drop("level"))
        return parents

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add ``proof`` and ``subroot`` to rows that have a leaf's label columns."""
        is_top = col("tree") == _TOP_TREE
        children_type = self.nodes.schema["children"].dataType
        top_tree = self.nodes.where(is_top)
        forest = self.nodes.where(~is_top)

        def select_roots(nodes: DataFrame) -> DataFrame:
            null_children = lit(None).cast(children_type).alias("children")
            label_cols = "tree", "level", "first", "last"
            return nodes.where(_is_root()).select(
                *label_cols, null_children, nodes.digest.alias("subroot")
            )

        top_root = select_roots(top_tree).withColumn("proof", array().cast(_PROOF_TYPE))
        group_proofs = _join_to_parents(
            top_tree.where("level = 0").select(*_LABEL_COLUMNS, "subtree"),
            self._descend(top_tree, self.top_height, top_root),
            self.arity,
        )
        root_proofs = select_roots(forest).join(
            group_proofs.select(col("subtree").alias("tree"), "proof"), "tree"
        )
        return _join_to_parents(
            leaves, self._descend(forest, self.height, stored(root_proofs)), self.arity
        )

    def _rows(self) -> DataFrame:
        leaves = self.nodes.where((col("tree") != _TOP_TREE) & (col("level") == 0))
        return leaves.select("doc_id", *_LABEL_COLUMNS, col("digest").alias("leaf"))

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot`` and the inclusion ``proof`` for each leaf.

        Pass ``leaf`` and ``proof`` to :func:`compute_root_from_proof` to recompute the root.
        """
        return self._with_proofs(self._rows()).select(
            "doc_id", "leaf", "subroot", "proof"
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify each input row against the root using its inclusion proof.

        Returns one row per input row: the columns of :meth:`proofs`, the recorded ``root``, the
        ``folded_root`` recomputed from the row's current content, and ``verified``, which is true
        if the two match. If several leaves share the row's id, the first with a matching digest is
        used, falling back to the first with that id. A row whose id is not in the manifest has a
        null leaf and proof, and fails verification.
        """
        leaves = self._rows()
        join_key = struct("doc_id").alias("key")
        first_label = F.min(struct(*_LABEL_COLUMNS, "leaf"))
        current_digest = leaf_digest(self.fields).alias("now")
        current_rows = documents.select(col("doc_id").cast("long"), current_digest)
        by_digest = leaves.groupBy(col("leaf").alias("now")).agg(
            first_label.alias("equal")
        )
        by_id = leaves.groupBy(join_key).agg(first_label.alias("named"))
        labeled = stored(
            lookup_join(
                lookup_join(current_rows.select("*", join_key), by_digest, "now"),
                by_id,
                "key",
            )
            .withColumn("label", coalesce("equal", "named"))
            .select("doc_id", "now", "label.*")
        )
        root = lit(self.root()).cast("string")
        computed_root = col("folded_root")
        return (
            self._with_proofs(labeled)
            .unionByName(labeled.where(isnull("leaf")), allowMissingColumns=True)
            .withColumns(
                {"root": root, "folded_root": compute_root_from_proof("now", "proof")}
            )
            .select("doc_id", "leaf", "subroot", "proof", "root", computed_root)
            .withColumn("verified", coalesce(computed_root == root, lit(False)))
        )

    def differences(self, documents: DataFrame) -> DataFrame:
        """Return the ids whose rows differ from the manifest, or no rows if the dataset matches.

        Inclusion proofs cannot detect deleted or duplicated rows. This returns each differing
        ``doc_id`` with the number of recorded rows that are ``missing`` and of current rows that
        are ``unrecorded``. A modified row counts as one of each. Duplicate rows are counted
        individually, and rows with a null id are grouped together.
        """
        current_rows = documents.select(
            col("doc_id").cast("long"), leaf_digest(self.fields), lit(1)
        )
        count_delta = col("surplus")
        return (
            self._rows()
            .select("doc_id", "leaf", lit(-1).alias("surplus"))
            .union(current_rows)
            .groupBy("doc_id", "leaf")
            .agg(F.sum(count_delta).alias("surplus"))
            .where(count_delta != 0)
            .groupBy("doc_id")
            .agg(
                F.sum(greatest(-count_delta, lit(0))).alias("missing"),
                F.sum(greatest(count_delta, lit(0))).alias("unrecorded"),
            )
        )


def build_manifest(
    documents: DataFrame,
    group_by: str = "lang",
    fields: Sequence[str] = FIELDS,
    arity: int = 8,
) -> Manifest:
    """Hash every row's ``fields`` into a leaf, each group into a subroot, and those into a root.

    Each group's leaves are sorted by ascending ``doc_id``. Consecutive chunks of ``arity`` nodes
    (the last may be smaller) are replaced by the SHA-256 of their concatenated hex digests until
    one node remains. A single leaf is its own subroot. Subroots are combined the same way, in byte
    order of their group values, nulls first.

    Null and the empty string hash differently in every field, and null group values form their own
    group. Null ids sort first. Rows that share an id each get a leaf, ordered by digest.
    Long texts are not truncated, other columns are ignored, and empty input has no root.
    """
    if arity < 2:
        raise ValueError(f"a node needs room for two children or more, not {arity}")
    tree_id = coalesce(concat(lit("+"), col(group_by).cast("string")), lit(""))
    rows = documents.select(
        tree_id.alias("tree"),
        col("doc_id").cast("long"),
        leaf_digest(fields).alias("digest"),
        # Tiebreaker that lets range partitioning split a long run of identical rows.
        monotonically_increasing_id().alias("copy"),
    )
    levels = _build_levels(
        _build_leaves(stored(rows), ["doc_id", "digest", "copy"]).drop("copy"), arity
    )
    subroots = (
        _union_levels(levels).where(_is_root()).withColumnRenamed("tree", "subtree")
    )
    subroots = stored(
        subroots.select(lit(_TOP_TREE).alias("tree"), "subtree", "digest")
    )
    top_levels = _build_levels(_build_leaves(subroots, ["subtree"]), arity)
    nodes = _union_levels(levels).unionByName(
        _union_levels(top_levels), allowMissingColumns=True
    )
    if "children" not in nodes.columns:
        null_children = lit(None).cast(
            "array<struct<first: long, last: long, digest: string>>"
        )
        nodes = nodes.withColumn("children", null_children)
    return Manifest(nodes, fields, arity, len(levels) - 1, len(top_levels) - 1)
