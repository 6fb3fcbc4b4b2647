"""An exact Jaccard similarity self-join on word n-grams, computed as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose gives all pairwise overlaps. Rows are
grouped into blocks of bounded size, and the product is computed per tile (pair of blocks). A similarity of t
requires an overlap of at least t times a row's size, which allows pruning at every level with no false negatives:

- rows that share too few shingles with the rest of the corpus are dropped before blocking;
- tiles are skipped if their row sizes differ too much (length filter), or if no two rows share one of their
  rarest (1 - t) * size + 1 shingles (prefix filter), so common passages do not generate tiles;
- cells below the threshold are dropped inside the task that computes them.

Joins on tables that grow with the corpus use a ``merge`` hint. Spark would otherwise broadcast them based on
their file size, which is a small fraction of their in-memory size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from spokehouse.graph.components import connected_components
from spokehouse.llm.corpus import deduplicate_by_doc_id, with_ids, without_ids
from spokehouse.llm.incidence import ColumnCensus, matrix_rows, row_summaries
from spokehouse.llm.tile_product import tile_forest, tile_links
from spokehouse.operators.key_sets import KeySet
from spokehouse.operators.lookups import NarrowLookup
from spokehouse.sources.scratch import stage, stage_result


@dataclass(frozen=True)
class _Matrix:
    """The staged intermediate tables for one join."""

    # All documents: doc_id, n_shingles, and the representative of the documents with the same shingle set.
    members: DataFrame
    # Representatives that may have a match: doc_id, shingles.
    rows: DataFrame
    # Prefix entries whose shingle is also in another row's prefix: doc_id, shingle.
    probes: DataFrame
    # Rows with at least one probe: doc_id, size, rare, and family, a blocking key that similar rows usually share.
    candidates: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` per cent.

    Text is split on ASCII whitespace and A to Z are lower-cased; shingles are compared by 64-bit hash.
    A text with fewer than ``width`` words is a single shingle. A null, empty or blank text has no shingles
    and never matches. Long texts are not truncated, and the threshold is inclusive. Null and duplicate
    ids are handled by ``deduplicate_by_doc_id``, other columns are ignored, and empty input gives empty
    output. The block sizes limit memory per task and do not affect the result.
    """

    width: int = 5
    percent: int = 80
    block_rows: int = 1024
    block_entries: int = 500_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "the similarity must be 1 to 100 per cent, and shingles need a word"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        return self._components(
            deduplicate_by_doc_id(documents.select("doc_id", "text"))
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest id in each component and all its columns."""
        documents = deduplicate_by_doc_id(documents)
        duplicates = self._components(documents).where(
            col("doc_id") != col("component_id")
        )
        return without_ids(documents, stage(duplicates.select("doc_id")))

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct shingle sets, and the mapping from documents to representatives.

        The first table has ``doc_id``, ``other_id`` and ``overlap`` for each linked pair of representatives;
        the second has each document's ``doc_id``, ``n_shingles`` and ``representative``. The link count is
        quadratic in the size of a near-duplicate cluster, so prefer ``components`` if only clusters are needed.
        """
        matrix = self._matrix(deduplicate_by_doc_id(documents.select("doc_id", "text")))
        assignments = self._place(
            matrix.candidates.withColumn("is_settled", lit(False))
        )
        schema = "doc_id BIGINT, other_id BIGINT, overlap BIGINT"
        return (
            self._multiply(
                matrix, self._open_tiles(matrix, assignments), tile_links, schema
            ),
            matrix.members,
        )

    def _components(self, documents: DataFrame) -> DataFrame:
        def compute_components() -> DataFrame:
            matrix = self._matrix(documents)
            labels = connected_components(
                self._spanning_links(matrix).toDF("node", "neighbour")
            )
            labelled = NarrowLookup(labels, ["node"]).attach(
                matrix.members, ["representative"]
            )
            component = coalesce("component", "representative")
            return labelled.select(
                "doc_id", "n_shingles", component.alias("component_id")
            )

        return stage_result(documents.sparkSession, compute_components)

    def _spanning_links(self, matrix: _Matrix) -> DataFrame:
        """Return edges that span every component, at a cost linear in the size of a near-duplicate cluster.

        The first pass multiplies each block with itself and its family's pivot. Rows connected to the pivot
        are marked ``is_settled``. Tiles among them cannot change the components, so the second pass skips those.
        """
        schema = "doc_id BIGINT, root BIGINT"
        assignments = self._place(
            matrix.candidates.withColumn("is_settled", lit(False))
        )
        non_pivots = assignments.where(col("doc_id") != col("pivot")).select(
            "block", "doc_id", "pivot"
        )
        pivots = non_pivots.select(
            "block", col("pivot").alias("doc_id"), "pivot"
        ).distinct()
        diagonal_tiles = non_pivots.union(pivots).selectExpr(
            "block AS tile",
            "doc_id",
            "true AS is_left",
            "true AS is_right",
            "doc_id = pivot AS is_pivot",
        )
        initial_edges = stage(
            self._multiply(matrix, diagonal_tiles, tile_forest, schema)
        )
        is_settled = coalesce("root", "doc_id") == col("pivot")
        with_roots = assignments.join(initial_edges.hint("merge"), "doc_id", "left")
        regrouped = self._place(with_roots.withColumn("is_settled", is_settled))
        return initial_edges.union(
            self._multiply(
                matrix, self._open_tiles(matrix, regrouped), tile_forest, schema
            )
        )

    def _matrix(self, documents: DataFrame) -> _Matrix:
        summaries = stage(row_summaries(documents, self.width))
        digest_groups = summaries.where("n_shingles > 0").groupBy("digest")
        digest_groups = digest_groups.agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        )
        members = stage(
            NarrowLookup(stage(digest_groups.where("copies > 1")), ["digest"])
            .attach(summaries)
            .select(
                "doc_id",
                "n_shingles",
                coalesce("first", "doc_id").alias("representative"),
            )
        )
        representatives = without_ids(
            documents, stage(members.where("doc_id != representative").select("doc_id"))
        )
        stats = ColumnCensus.take(
            representatives,
            self.width,
            members.agg(F.sum("n_shingles")).first()[0] or 0,
        )
        shared_counts = stats.shared_entries().hint("merge")
        eligible = members.join(shared_counts, "doc_id").where(
            self._reaches("shared", "n_shingles")
        )
        rows = stage(
            matrix_rows(
                with_ids(documents, stage(eligible.select("doc_id"))), self.width
            )
        )
        prefixes = stage(self._rarest_shingles(rows, stats))
        prefix_counts = prefixes.groupBy("shingle").agg(
            F.min("doc_id").alias("first"), count("*").alias("holders")
        )
        shared_shingles = NarrowLookup(
            stage(prefix_counts.where("holders > 1").drop("holders")), ["shingle"]
        )
        probes = stage(shared_shingles.attach(prefixes).where(col("first").isNotNull()))
        candidates = stage(
            probes.groupBy("doc_id", "size", "rare").agg(F.min("first").alias("family"))
        )
        return _Matrix(members, rows, probes.select("doc_id", "shingle"), candidates)

    def _reaches(self, numerator_col: str, denominator_col: str) -> Column:
        return 100 * col(numerator_col) >= self.percent * col(denominator_col)

    def _rarest_shingles(self, rows: DataFrame, stats: ColumnCensus) -> DataFrame:
        """Return each row's prefix under a global ordering: rare shingles by hash, then the rest by frequency."""
        entries = rows.select("doc_id", explode("shingles").alias("shingle"))
        entries = entries.withColumn("column", stats.column_of(col("shingle")))
        frequent_columns = stage(stats.frequent_columns())
        by_frequency = sort_array(collect_list(struct("documents", "shingle"))).shingle
        frequent_shingles = (
            NarrowLookup(frequent_columns, ["column"])
            .attach(KeySet(frequent_columns, "column").thin_out(entries))
            .where(col("documents").isNotNull())
            .groupBy("doc_id")
            .agg(by_frequency.alias("frequent"))
        )
        frequent = coalesce("frequent", array())
        size = F.size("shingles").cast("long")
        prefix_length = (
            size - call_function("div", size * self.percent + 99, lit(100)) + 1
        )
        prefix = F.slice(
            concat(array_except("shingles", frequent), frequent),
            1,
            prefix_length.cast("int"),
        )
        return (
            rows.join(frequent_shingles.hint("merge"), "doc_id", "left")
            .select(
                "doc_id",
                size.alias("size"),
                (size - F.size(frequent)).alias("rare"),
                prefix.alias("prefix"),
            )
            .select("doc_id", "size", "rare", explode("prefix").alias("shingle"))
        )

    def _place(self, candidates: DataFrame) -> DataFrame:
        """Assign rows to blocks per (family, is_settled) group. The pivot is the row with the fewest rare shingles."""
        keys = ["family", "is_settled"]
        candidates = stage(candidates.select("doc_id", "size", "rare", *keys))
        groups = candidates.groupBy(*keys).agg(
            ceil(
                greatest(
                    count("*") / self.block_rows, F.sum("size") / self.block_entries
                )
            ).alias("blocks"),
            F.min(struct("rare", "doc_id")).doc_id.alias("pivot"),
        )
        block = struct(
            struct(*keys).alias("group"),
            pmod(xxhash64("doc_id"), "blocks").alias("number"),
        )
        return stage(
            NarrowLookup(stage(groups), keys)
            .attach(candidates)
            .withColumn("block", block)
        )

    def _open_tiles(self, matrix: _Matrix, assignments: DataFrame) -> DataFrame:
        """Return the rows of every tile that may contain a link, excluding tiles within a settled group."""
        postings = stage(
            matrix.probes.join(assignments.hint("merge"), "doc_id")
            .groupBy("shingle", "block")
            .agg(F.min("size").alias("least"), F.max("size").alias("most"))
        )
        # Join blocks to groups first to avoid generating every pair of blocks within a large settled group.
        groups = stage(postings.select("shingle", "block.group").distinct())
        left_group = col("block.group")
        right_group = col("group")
        needs_comparison = (left_group < right_group) | (
            (left_group == right_group) & ~left_group.is_settled
        )
        left_postings = postings.join(groups.hint("merge"), "shingle").where(
            needs_comparison
        )
        right_postings = postings.selectExpr(
            "shingle",
            "block.group",
            "block AS partner",
            "least AS partner_least",
            "most AS partner_most",
        )
        tiles = (
            left_postings.join(right_postings.hint("merge"), ["shingle", "group"])
            .where(col("block") <= col("partner"))
            .where(
                self._reaches("most", "partner_least")
                & self._reaches("partner_most", "least")
            )
            .select(
                struct(col("block").alias("left"), col("partner").alias("right")).alias(
                    "tile"
                )
            )
            .distinct()
        )
        blocks = tiles.select(
            "tile",
            explode(array_distinct(array("tile.left", "tile.right"))).alias("block"),
        )
        return (
            stage(blocks)
            .join(assignments.hint("merge"), "block")
            .selectExpr(
                "tile",
                "doc_id",
                "block = tile.left AS is_left",
                "block = tile.right AS is_right",
                "false AS is_pivot",
            )
        )

    def _multiply(
        self,
        matrix: _Matrix,
        tile_rows: DataFrame,
        kernel: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        percent = self.percent
        tile_rows = stage(tile_rows)
        tiles = (
            tile_rows.hint("merge")
            .join(with_ids(matrix.rows, tile_rows), "doc_id")
            .groupBy("tile")
        )
        return tiles.applyInArrow(lambda tile: kernel(tile, percent), schema)
