"""Merkle manifest: a root digest that identifies a dataset, plus a short inclusion proof for each document.

Each group of documents, such as a source, has a tree over its leaves ordered by `doc_id`, and a top-level
tree combines the group subroots. Digests are SHA-256 in lowercase hexadecimal, and a parent is the
digest of its children's concatenated digests.

Leaf positions come from `bitmap_rank`. A position identifies a tile and a slot within it, and each tile's
slot array is reduced through several tree levels within a single row. One shuffle therefore builds several
levels regardless of group size, and proofs are only expanded after the last shuffle.
"""

import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true, quoted_col
from marketlake.llm.bitmap_rank import build_bitmaps, with_positions
from marketlake.llm.tasks import broadcast_if_small
from marketlake.operators.joins import skew_join
from marketlake.operators.ordered import rank_within_group
from marketlake.session import checkpoint
from marketlake.sources.folders import Folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TILE_SLOTS = 1_024

_MANIFEST_FILENAME = "manifest.json"
_PROOF_TYPE = "array<struct<left: string, right: string>>"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row's fields as strings, encoding each as `<byte length>:<value>`, or as `-` if null."""
    string_cols = [quoted_col(name).cast("string") for name in fields]
    encoded_cols = [
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in string_cols
    ]
    return F.sha2(F.concat(*encoded_cols), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof, without needing the rest of the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _digest_to_hex(digest: Column | str) -> Column:
    """Convert a binary digest to lowercase hex. Digests are shuffled as binary, which is half the size."""
    return F.lower(F.hex(digest))


def _int_div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


class _MerkleTreeBuilder:
    """Builds Merkle trees from nodes with the columns `group`, `group_size`, `position` (in the group) and `digest`."""

    def __init__(self, fanout: int, tile_slots: int) -> None:
        if not 2 <= fanout <= tile_slots:
            raise ValueError("fanout must be from 2 to tile_slots")
        self._fanout = fanout
        self.shape = {"fanout": fanout, "tile_slots": tile_slots}
        # Number of slots covered by one node at each level of a tile.
        *self._spans, self._slots = takewhile(
            lambda span: span <= tile_slots, (fanout**level for level in count())
        )

    def _tile(self) -> Column:
        return _int_div(F.col("position"), self._slots).alias("tile")

    def _with_parents(self, levels: Column, _span: Column) -> Column:
        nodes = F.element_at(levels, -1)

        def hash_children(start: Column) -> Column:
            return F.sha2(
                F.concat_ws(
                    "",
                    *(F.get(nodes, start + offset) for offset in range(self._fanout)),
                ),
                256,
            )

        return F.array_append(
            levels,
            F.transform(
                F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(self._fanout)),
                hash_children,
            ),
        )

    def _reduce_tiles(self, nodes: DataFrame) -> DataFrame:
        """Compute each tile's `levels` bottom-up, stopping early once the whole group is reduced to one node."""
        entry = F.struct((F.col("position") % self._slots).cast("int"), "digest")
        slot_maps = nodes.groupBy("group", "group_size", self._tile()).agg(
            F.map_from_entries(F.collect_list(entry)).alias("slots")
        )
        slots = F.transform(
            F.sequence(F.lit(0), F.size("slots") - 1),
            lambda slot: _digest_to_hex(F.col("slots")[slot]),
        )
        spans = F.filter(F.lit(self._spans), lambda span: span < F.col("group_size"))
        levels = F.aggregate(spans, F.array(slots), self._with_parents)
        return checkpoint(
            slot_maps.withColumns({"spans": spans, "levels": levels}).drop("slots")
        )

    def grow(
        self,
        nodes: DataFrame,
        max_group_size: int,
        add_root_proofs: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Build the trees recursively and return their bottom layer of tiles.

        Each tile has the proof of its top node (`above`) and the `roots` along that path.
        `add_root_proofs` adds the `proof` and `roots` columns to each group's top node.
        """
        tiles = self._reduce_tiles(nodes)
        tile_roots = tiles.select(
            "group",
            _int_div(F.col("group_size") + self._slots - 1, self._slots).alias(
                "group_size"
            ),
            F.col("tile").alias("position"),
            F.unhex(F.element_at("levels", -1)[0]).alias("digest"),
        )
        if max_group_size > self._slots:
            with_proofs = self.prove(
                tile_roots,
                self.grow(
                    tile_roots, -(-max_group_size // self._slots), add_root_proofs
                ),
            )
        else:
            with_proofs = add_root_proofs(tile_roots)
        paths = with_proofs.select(
            "group",
            F.col("position").alias("tile"),
            F.col("proof").alias("above"),
            "roots",
        )
        return tiles.drop("group_size").join(paths, ["group", "tile"])

    def prove(self, nodes: DataFrame, tiles: DataFrame) -> DataFrame:
        """Add the `proof` and `roots` columns to nodes of the given tiles. Expects at most one node per slot."""

        def with_tile_proof(node: Column) -> Column:
            def build_proof_step(span: Column, level: Column) -> Column:
                node_index = _int_div(node["position"] % self._slots, span).cast("int")
                sibling_indices = [
                    node_index - node_index % self._fanout + offset
                    for offset in range(self._fanout)
                ]
                left = (
                    F.when(index < node_index, F.get(F.col("levels")[level], index))
                    for index in sibling_indices[:-1]
                )
                right = (
                    F.when(index > node_index, F.get(F.col("levels")[level], index))
                    for index in sibling_indices[1:]
                )
                return F.struct(
                    F.concat_ws("", *left).alias("left"),
                    F.concat_ws("", *right).alias("right"),
                )

            return node.withField("proof", F.transform("spans", build_proof_step))

        members = F.collect_list(F.struct(*nodes.drop("group").columns)).alias(
            "members"
        )
        nodes_by_tile = (
            nodes.groupBy("group", self._tile())
            .agg(members)
            .join(tiles, ["group", "tile"])
        )
        with_proofs = nodes_by_tile.select(
            "group", F.inline(F.transform("members", with_tile_proof)), "above", "roots"
        )
        return with_proofs.withColumn("proof", F.concat("proof", "above")).drop("above")

    def join_under_one_root(self, subroots: DataFrame) -> DataFrame:
        """Build the top-level tree over the subroots in ascending group order, and return their `proof` and `roots`."""

        def mark_as_root(root_node: DataFrame) -> DataFrame:
            return root_node.withColumns(
                {
                    "proof": F.array().cast(_PROOF_TYPE),
                    "roots": F.array(_digest_to_hex("digest")),
                }
            )

        ranked = rank_within_group(
            subroots.select(F.col("group").alias("member"), "digest"), [], ["member"]
        )
        nodes = checkpoint(
            ranked.withColumns({"group": F.lit(0), "position": F.col("position") - 1})
        )
        return self.prove(nodes, self.grow(nodes, nodes.count(), mark_as_root)).select(
            F.col("member").alias("group"),
            F.lit(0).alias("position"),
            "proof",
            F.array_prepend("roots", _digest_to_hex("digest")).alias("roots"),
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle manifest: its `leaves` with their positions, and the bottom layer of `tiles` of its trees."""

    fields: Sequence[str]
    leaves: DataFrame
    tiles: DataFrame
    trees: _MerkleTreeBuilder

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        tile = self.tiles.select("roots").first()
        return tile and tile.roots[-1]

    def proofs(self) -> DataFrame:
        """Return each document's `doc_id`, `position` in its group, `leaf`, `subroot`, `root` and `proof`.

        A proof has one step per level up to the root. Each step holds the concatenated digests of the
        `left` siblings and of the `right` siblings.
        """
        return self._proven(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning `proofs` plus the recomputed `folded_root` and a `verified` flag.

        `folded_root` is null for documents missing from `docs`. For duplicate ids, an unchanged row is used if
        there is one, otherwise the row with the smallest digest. Use `unlisted` to find added documents.
        """
        digests = checkpoint(
            docs.select(
                F.col("doc_id").cast("long"),
                F.unhex(leaf_digest(self.fields)).alias("digest"),
            )
        )
        unchanged = (
            digests.select("digest").distinct().withColumn("is_unchanged", F.lit(True))
        )
        min_digest_by_id = digests.groupBy("doc_id").agg(F.min("digest").alias("found"))
        matched = skew_join(
            skew_join(self.leaves, unchanged, ["digest"], "left"),
            min_digest_by_id,
            ["doc_id"],
            "left",
        )
        actual_digest = (
            F.when(F.col("is_unchanged"), F.col("digest"))
            .otherwise(F.col("found"))
            .alias("found")
        )
        computed_root = compute_root_from_proof(
            _digest_to_hex("found"), F.col("proof")
        ).alias("folded_root")
        with_proofs = self._proven(
            matched.select(*self.leaves.columns, actual_digest), computed_root
        )
        return with_proofs.withColumn(
            "verified", is_true(F.col("folded_root") == F.col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` of each row in `docs` that matches no leaf because it was added or changed."""
        digests = docs.select(
            "doc_id", F.unhex(leaf_digest(self.fields)).alias("digest")
        )
        return skew_join(
            digests, self.leaves.select("digest").distinct(), ["digest"], "left_anti"
        ).select("doc_id")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each `doc_id` that differs from a previous manifest, with its `change`: added, removed or changed.

        Document text is not needed, and groups with equal subroots skip the leaf comparison. Duplicate rows are
        counted, so an extra duplicate is an addition. Null ids count as one id, and equal datasets return no rows.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError("the manifests digest different fields")
        subroots = (
            self.tiles.unionByName(previous.tiles)
            .filter("tile = 0")
            .groupBy("group", F.col("roots")[0])
            .count()
        )
        changed_groups = broadcast_if_small(
            checkpoint(subroots.filter("count = 1").select("group"))
        )
        signed_leaves = self.leaves.withColumn("sign", F.lit(1)).unionByName(
            previous.leaves.withColumn("sign", F.lit(-1))
        )
        versions = skew_join(
            signed_leaves, changed_groups, ["group"], "left_semi"
        ).groupBy("doc_id", "digest")
        unmatched = versions.agg(F.sum("sign").alias("gain")).filter("gain <> 0")
        change = (
            F.when(F.min("gain") > 0, "added")
            .when(F.max("gain") < 0, "removed")
            .otherwise("changed")
        )
        return unmatched.groupBy("doc_id").agg(change.alias("change"))

    def write(self, path: str) -> None:
        """Write the manifest atomically to a new folder, so `read_manifest` can load it in a later session."""
        spark, (parent, name) = self.leaves.sparkSession, posixpath.split(
            path.rstrip("/")
        )
        summary = {
            "root": self.root(),
            "leaves": self.leaves.count(),
            "fields": self.fields,
            "shape": self.trees.shape,
        }
        with Folder(spark, parent or ".").write_staged(name) as staging:
            self.leaves.write.parquet(f"{staging}/leaves", compression="zstd")
            self.tiles.write.parquet(f"{staging}/tiles", compression="zstd")
            Folder(spark, staging).write_text(_MANIFEST_FILENAME, json.dumps(summary))

    def _proven(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        subroot = F.col("roots")[0].alias("subroot")
        root = F.col("roots")[1].alias("root")
        with_proofs = self.trees.prove(leaves.drop("group_size"), self.tiles)
        return with_proofs.select(
            "doc_id",
            "position",
            _digest_to_hex("digest").alias("leaf"),
            subroot,
            root,
            "proof",
            *extra_cols,
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "source",
    fanout: int = 3,
    tile_slots: int = TILE_SLOTS,
) -> Manifest:
    """Hash each row's `fields` into a leaf and build the Merkle trees. Text is read once and never shuffled.

    While a level has more than one node, each run of `fanout` consecutive nodes gets a parent, as does a shorter
    final run. A single leaf is its group's subroot, and a single subroot is the root. Groups are sorted
    ascending, nulls first.

    Null and empty fields hash differently, and long texts are hashed in full. Duplicate rows get separate
    leaves. Rows with the same id are ordered by digest, and null ids sort first. Other columns are ignored,
    and empty input produces a manifest with no proofs or root.
    """
    builder = _MerkleTreeBuilder(fanout, tile_slots)
    digests = docs.select(
        # Wrap the group in a struct to make the join key null-safe.
        F.struct(quoted_col(group_by).alias("name")).alias("group"),
        F.col("doc_id").cast("long"),
        F.unhex(leaf_digest(fields)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    digests = checkpoint(digests)
    bitmaps = build_bitmaps(digests)
    leaves = checkpoint(with_positions(digests, bitmaps, ["digest", "row"]).drop("row"))
    max_group_size = bitmaps.agg(F.max("group_size")).first()[0] or 0
    return Manifest(
        fields,
        leaves,
        builder.grow(leaves, max_group_size, builder.join_under_one_root),
        builder,
    )


def read_manifest(spark: SparkSession, path: str, root: str | None = None) -> Manifest:
    """Read the manifest at `path` and validate it against `root`, or against its own recorded root if omitted.

    The expected root is best stored separately from the manifest. A manifest with missing files is rejected,
    because it would silently skip documents.
    """
    folder = Folder(spark, path)
    summary = json.loads(folder.read_text(_MANIFEST_FILENAME))
    leaves, tiles = (
        spark.read.parquet(folder.path(name)) for name in ("leaves", "tiles")
    )
    if root not in (None, summary["root"]):
        raise ValueError(f"the manifest in {path} has the root {summary['root']}")
    matching_tiles = tiles.filter(F.element_at("roots", -1) == summary["root"])
    if {
        leaves.count(),
        matching_tiles.agg(F.sum(F.size(F.col("levels")[0]))).first()[0] or 0,
    } != {summary["leaves"]}:
        raise OSError(
            f"the manifest in {path} no longer holds its {summary['leaves']} leaves"
        )
    return Manifest(
        summary["fields"], leaves, tiles, _MerkleTreeBuilder(**summary["shape"])
    )
