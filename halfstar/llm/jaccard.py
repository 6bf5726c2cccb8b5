"""Exact near-duplicate detection by a grouped prefix join, after Bouros, Ge and Mamoulis (2012).

Documents with the same shingles are one *set*. Sets with the same size and prefix are one *group*: only groups are
paired and filtered by length and position. A surviving pair is expanded to its members, which are compared by their
bitmaps and then verified in full.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.linkage import find_connected_components
from halfstar.llm.rows import (
    prefilter_by_keys,
    deduplicate_by_id,
    materialize_and_cleanup,
    materialize_and_aggregate,
)
from halfstar.llm.shingles import BITMAP_WORDS, BYTES_PER_BLOCK, shingle_profiles
from halfstar.operators.joins import lookup
from halfstar.operators.tiles import TILE_COLUMNS, assign_tiles_by_counts

log = logging.getLogger(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# At a crowded shingle, a set first meets about so many others. Later passes may expect so many links for each set.
INITIAL_CELL_SIZE = 16
LINKS_PER_SET = 2
# Of its candidates, a cluster has so many verified before it is contracted.
MAX_CANDIDATES_PER_CLUSTER = 3
# A group carries its members' bitmaps, so a larger one is hashed into chunks of about this size.
MEMBERS_PER_CHUNK = 32


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for finding the documents whose sets of word shingles are similar.

    Words are runs of anything but ASCII white space, with A to Z lower-cased. A text with fewer words than a shingle
    is one shingle. A null text or one without words has no shingles and no links. Shingles are compared by 64-bit
    hashes. Rows that share an id count as one (see :func:`one_row_per_id`); rows without an id have no links. A very
    long text is compared whole, in one task. An empty table gives no rows, and other columns are ignored.
    """

    profiles: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        bytes_per_block: int = BYTES_PER_BLOCK,
    ) -> JaccardJoin:
        """Prepare ``doc_id`` and ``text``. A similarity of exactly ``threshold`` is a link."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        exact = Fraction(threshold).limit_denominator(10**6)
        texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
        profiles = shingle_profiles(texts, shingle_words, exact, bytes_per_block)
        copies = profiles.dropna(subset=["doc_id", "set_key"]).groupBy(
            "set_key", "group_key"
        )
        sets = copies.agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("n"),
            *_any_value_aggs("size", "prefix", "bitmap"),
        )
        return cls(profiles, materialize_and_cleanup(sets, "sets"), exact)

    def memberships(self) -> DataFrame:
        """Per document ``doc_id``, ``n_shingles`` and ``set_id``: the smallest id with the same, non-empty set."""
        set_ids = self.sets.select("set_key", "id")
        joined = lookup(
            self.profiles.dropna(subset="set_key"), set_ids, "set_key", counts=self.sets
        )
        loners = self.profiles.filter("set_key IS NULL").withColumn(
            "id", F.col("doc_id")
        )
        return joined.unionByName(loners).selectExpr(
            "doc_id", "size AS n_shingles", "nvl2(doc_id, id, NULL) AS set_id"
        )

    def links(self) -> DataFrame:
        """Every link between two different sets: their ids ``a < b`` and the ``similarity``.

        Near copies of one text all link with each other. To group them, :meth:`components` needs far less work.
        """
        groups = _group_into_chunks(
            self._placed_in(self._groups()).withColumn("cluster", F.col("leader"))
        )
        postings = self._postings(groups.withColumn("cluster", F.col("id")))
        within = self._expand(
            groups.select(
                *(F.struct("size", "cluster", "members").alias(side) for side in "xy")
            )
        )
        return self._verify(
            self._candidates(postings, _find_cross_cluster_shingles(postings)[0])
            .union(within)
            .select("a", "b")
        )

    def components(self) -> DataFrame:
        """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
        found = self.clusters().filter("id != cluster").toDF("set_id", "component_id")
        joined = lookup(
            self.memberships(),
            found,
            "set_id",
            counts=self.sets.withColumnRenamed("id", "set_id"),
        )
        return joined.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "set_id").alias("component_id"),
        )

    def clusters(self) -> DataFrame:
        """Each set's ``id``, and as ``cluster`` the smallest that links lead to. Only a few links per set are found.

        Every pass verifies a few partners of each cluster, and contracts the clusters that link. In the first, a set
        meets the leader of its group, and a group those of two shingles of its prefix. Then groups are split by
        cluster, and meet a growing share of the others at each shingle. Once they have met all, every candidate whose
        clusters are still apart is verified, so nothing is missed.

        If a share ``p`` of the pairs has made ``m`` merges, at most about ``m / p`` links remain between clusters
        (Karger, Klein and Tarjan, 1995). That says how far the share may grow while the links stay linear.
        """
        groups = self._groups()
        sets = self._placed_in(groups)
        n_sets = self.sets.count()
        links = self._verify(
            self._leader_pairs(groups).union(sets.select("id", "leader"))
        )
        clusters, _ = _merge_clusters(
            self.sets.selectExpr("id", "id AS cluster"), links.select("a", "b")
        )
        meetings, contested = INITIAL_CELL_SIZE, None
        for attempt in count(1):
            postings = self._postings(_group_into_chunks(sets.join(clusters, "id")))
            postings = (
                postings
                if contested is None
                else prefilter_by_keys(postings, "shingle", contested)
            )
            contested, n_cells = _find_cross_cluster_shingles(postings, meetings)
            if not n_cells:
                return clusters
            log.info(
                "at the most crowded shingle, one in %d pairs of different clusters meets",
                n_cells,
            )
            candidates = materialize_and_cleanup(
                self._candidates(postings, contested, seed=attempt), "candidates"
            )
            tried = materialize_and_cleanup(_sample_candidates(candidates), "partners")
            clusters, n_merges = _merge_clusters(
                clusters, self._verify(tried).select("x_cluster", "y_cluster")
            )
            if n_cells == 1:
                rest = materialize_and_cleanup(
                    _filter_cross_cluster_pairs(
                        candidates.join(tried, ["a", "b"], "anti"), clusters
                    ),
                    "open-pairs",
                )
                links = rest if rest.isEmpty() else self._verify(rest)
                return _merge_clusters(
                    clusters, links.select("x_cluster", "y_cluster")
                )[0]
            meetings *= LINKS_PER_SET * n_sets / (n_merges + 1)

    def _groups(self) -> DataFrame:
        sizes = (F.min("id").alias("id"), F.count("*").alias("n"))
        return materialize_and_cleanup(
            self.sets.groupBy("group_key").agg(
                *sizes, *_any_value_aggs("size", "prefix")
            ),
            "groups",
        )

    def _placed_in(self, groups: DataFrame) -> DataFrame:
        """The sets with the ``leader`` of their group, which has the smallest id, and their ``chunk`` of it."""
        of_groups = groups.selectExpr(
            "group_key", "id AS leader", f"ceil(n / {MEMBERS_PER_CHUNK}) AS n_chunks"
        )
        placed = lookup(self.sets, of_groups, "group_key", counts=groups)
        return placed.withColumn("chunk", F.expr("pmod(xxhash64(id), n_chunks)"))

    def _postings(self, groups: DataFrame) -> DataFrame:
        """A row per shingle of each group's prefix, with the ``previous`` one and how many are ``left`` from it on.

        The smaller set of a link has the first common shingle in a shorter prefix, where it is ``indexed``.
        """
        top, bottom = self.threshold.as_integer_ratio()
        exploded = groups.select("*", F.posexplode("prefix").alias("at", "shingle"))
        left = F.expr(
            f"(size * {top} + {bottom - 1}) DIV {bottom} + size(prefix) - at - 1"
        )
        is_indexed = self._suffices(left, 2 * F.col("size"))
        previous = F.expr("get(prefix, at - 1)")
        return exploded.withColumns(
            {"left": left, "indexed": is_indexed, "previous": previous}
        ).drop("prefix")

    def _suffices(self, overlap: Column, sum_of_sizes: Column) -> Column:
        top, bottom = self.threshold.as_integer_ratio()
        return overlap.cast("bigint") * (top + bottom) >= sum_of_sizes * top

    def _may_link(self) -> Column:
        """The length and position filters on the postings ``x`` and ``y`` of one shingle."""
        enough_left = self._suffices(
            F.least("x.left", "y.left"), F.col("x.size") + F.col("y.size")
        )
        return enough_left & (F.col("x.cluster") != F.col("y.cluster"))

    def _leader_pairs(self, groups: DataFrame) -> DataFrame:
        """Each group with the smallest groups that have indexed its first and its last shingle that may link."""
        postings = self._postings(groups.withColumn("cluster", F.col("id")))
        posting = F.struct("id", "size", "left", "cluster")
        leader = F.min_by(
            posting, F.when(F.col("indexed"), F.struct("size", "id"))
        ).alias("y")
        leaders = (
            postings.groupBy("shingle")
            .agg(leader, F.count("*").alias("n"))
            .filter("n > 1 AND y IS NOT NULL")
        )
        leaders = materialize_and_cleanup(leaders, "leaders")
        followers = postings.select("shingle", posting.alias("x"))
        pairs = lookup(followers, leaders.drop("n"), "shingle", "inner", counts=leaders)
        ends = F.expr("array(max_by(y.id, x.left), min_by(y.id, x.left)) AS ends")
        return (
            pairs.filter(self._may_link())
            .groupBy("x.id")
            .agg(ends)
            .selectExpr("id AS a", "explode(ends) AS b")
        )

    def _candidates(
        self, postings: DataFrame, contested: DataFrame, seed: int = 0
    ) -> DataFrame:
        """Expand the pairs of groups from different clusters that pass the filters at their first common shingle.

        The largest cluster of a shingle meets only the outsiders, so its own pairs are never formed. Where a shingle
        has several cells, the groups are dealt into them at random and meet only those of their own.
        """
        postings = prefilter_by_keys(postings, "shingle", contested)
        postings = lookup(
            postings,
            contested.withColumnRenamed("n", "n_sets"),
            "shingle",
            "inner",
            counts=contested,
        )
        n_cells = F.col("n_cells")
        cell = F.floor(
            F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 32) / 2.0**32 * n_cells
        )
        of_cell = {name: F.col(name) / n_cells for name in ("n_sets", "n_outside")}
        postings = postings.withColumns({"cell": cell, **of_cell})
        about = ("shingle", "cell", *of_cell)
        posting = F.struct("id", "size", "left", "cluster", "previous", "members")
        is_inside = F.expr("cluster = largest")
        indexed = postings.filter("indexed").select(
            *about, is_inside.alias("inside"), posting.alias("x")
        )
        sides_to_meet = F.when(is_inside, F.array(F.lit(False))).otherwise(
            F.array(F.lit(False), F.lit(True))
        )
        probing = postings.select(
            *about, F.explode(sides_to_meet).alias("inside"), posting.alias("y")
        )
        sizes = (
            F.expr("IF(inside, n_sets, n_outside)"),
            F.expr("IF(inside, n_outside, n_sets)"),
        )
        indexed, probing = assign_tiles_by_counts(indexed, probing, *sizes)

        may_be_first = F.expr(
            "(x.size, x.id) < (y.size, y.id) AND (x.previous = y.previous) IS NOT TRUE"
        )
        # Lambdas are interpreted, so the usual case of two single members is spelled out.
        some_agree = F.expr(
            f"""CASE
            WHEN size(x.members) + size(y.members) = 2 THEN {self._bitmaps_agree("x.members[0]", "y.members[0]")}
            ELSE exists(x.members, a -> exists(y.members, b -> {self._bitmaps_agree("a", "b")})) END"""
        )
        pairs = indexed.join(probing, ["shingle", "cell", "inside", *TILE_COLUMNS])
        return self._expand(pairs.filter(self._may_link() & may_be_first & some_agree))

    def _expand(self, pairs: DataFrame) -> DataFrame:
        """The members ``a`` and ``b`` of the groups ``x`` and ``y`` whose bitmaps agree, with the groups' clusters."""
        partners = f"filter(y.members, b -> {self._bitmaps_agree('a', 'b')})"
        members = f"flatten(transform(x.members, a -> transform({partners}, b -> (a.id, b.id))))"
        return pairs.selectExpr(
            f"inline({members}) AS (a, b)",
            "x.cluster AS x_cluster",
            "y.cluster AS y_cluster",
        )

    def _bitmaps_agree(self, a: str, b: str) -> str:
        """SQL for whether a member of ``x`` and one of ``y`` differ in few enough bits to be linked."""
        top, bottom = self.threshold.as_integer_ratio()
        n_differing = " + ".join(
            f"bit_count({a}.bitmap[{word}] ^ {b}.bitmap[{word}])"
            for word in range(BITMAP_WORDS)
        )
        return (
            f"({n_differing}) * {bottom + top}L <= (x.size + y.size) * {bottom - top}"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """The distinct pairs that are links, as ``a < b`` with their other columns and the ``similarity``."""
        pairs = pairs.filter("a != b").withColumns(
            {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
        )
        pairs = materialize_and_cleanup(pairs.distinct(), "pairs")
        involved = pairs.selectExpr("explode(array(a, b)) AS doc_id")
        joined = pairs
        profiles = prefilter_by_keys(
            self.profiles.dropna(subset="set_key"), "doc_id", involved
        )
        for side in "ab":
            shingles = profiles.selectExpr(
                f"doc_id AS {side}", f"shingles AS of_{side}"
            )
            joined = lookup(joined, shingles, side, "inner", keys_from=pairs)
        # A generator keeps the optimizer from intersecting the sets a second time for the filter.
        sizes = "(size(array_intersect(of_a, of_b)), bigint(size(of_a)) + size(of_b))"
        counted = joined.selectExpr(
            *pairs.columns, f"inline(array({sizes})) AS (overlap, total)"
        )
        linked = counted.filter(self._suffices(F.col("overlap"), F.col("total")))
        return materialize_and_cleanup(
            linked.selectExpr(
                *pairs.columns, "overlap / (total - overlap) AS similarity"
            ),
            "links",
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The document with the smallest id of each component of :class:`JaccardJoin`, with all its columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    duplicates = (
        JaccardJoin.of(docs, threshold, shingle_words)
        .components()
        .filter("doc_id != component_id")
    )
    duplicates = materialize_and_cleanup(duplicates.select("doc_id"), "duplicates")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _any_value_aggs(*columns: str) -> list[Column]:
    """Aggregates for columns that are the same in all rows of a key."""
    return [F.first(column).alias(column) for column in columns]


def _group_into_chunks(sets: DataFrame) -> DataFrame:
    """A row for the ``n`` sets that share a chunk and a cluster, with these ``members`` and their least ``id``."""
    members = F.sort_array(F.collect_list(F.struct("id", "bitmap"))).alias("members")
    groups = sets.groupBy("leader", "chunk", "cluster")
    packed = groups.agg(
        F.min("id").alias("id"),
        F.count("*").alias("n"),
        members,
        *_any_value_aggs("size", "prefix"),
    )
    return materialize_and_cleanup(packed, "packed-groups")


def _sample_candidates(candidates: DataFrame) -> DataFrame:
    """For each cluster at most ``PARTNERS`` of its candidates, drawn by a hash. Tasks pick their own first."""
    pair = F.struct(*candidates.columns)
    draw = F.xxhash64("a", "b")
    ends = candidates.withColumn("end", F.explode(F.array("x_cluster", "y_cluster")))
    return (
        ends.groupBy("end", F.pmod(draw, F.lit(MAX_CANDIDATES_PER_CLUSTER)))
        .agg(F.min_by(pair, draw).alias("pair"))
        .select("pair.*")
    )


def _filter_cross_cluster_pairs(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """The pairs of sets whose clusters differ, with those clusters."""
    with_first = lookup(pairs.select("a", "b"), clusters.toDF("a", "x_cluster"), "a")
    return lookup(
        with_first, clusters.toDF("b", "y_cluster"), "b", keys_from=pairs
    ).filter("x_cluster != y_cluster")


def _merge_clusters(clusters: DataFrame, links: DataFrame) -> tuple[DataFrame, int]:
    """The sets' clusters after merging the two of each link, and how many clusters fewer there are."""
    if links.isEmpty():
        return clusters, 0
    merges = (
        find_connected_components(links.toDF("a", "b"))
        .filter("node != component_id")
        .toDF("cluster", "merged")
    )
    merges, n_merges = materialize_and_aggregate(merges, "merges", F.count("*"))
    merged = lookup(clusters, merges, "cluster").selectExpr(
        "id", "coalesce(merged, cluster) AS cluster"
    )
    return materialize_and_cleanup(merged, "clusters"), n_merges


def _find_cross_cluster_shingles(
    postings: DataFrame, meetings: float = math.inf
) -> tuple[DataFrame, int]:
    """The shingles at which different clusters meet, with their ``n`` sets, ``largest`` cluster and ``n_cells``.

    A cell has about ``meetings`` sets, or more if few of their pairs are open. The number is the most cells of any.
    """
    of_clusters = postings.groupBy("shingle", "cluster").agg(
        F.sum("n").alias("n_sets"),
        F.expr("double(sum(IF(indexed, n, 0))) AS n_indexed"),
    )
    of_shingles = of_clusters.groupBy("shingle").agg(
        F.sum("n_sets").alias("n"),
        F.expr("max_by(cluster, (n_indexed * n_sets, cluster)) AS largest"),
        F.expr(
            "sum(n_sets) - max_by(n_sets, (n_indexed * n_sets, cluster)) AS n_outside"
        ),
        F.expr("sum(n_indexed) * sum(n_sets) - sum(n_indexed * n_sets) AS n_pairs"),
    )
    n_cells = F.greatest(
        F.ceil(
            F.least(F.col("n") / meetings, F.expr("n_pairs / n") / INITIAL_CELL_SIZE)
        ),
        F.lit(1),
    )
    contested = (
        of_shingles.filter("n_pairs > 0").withColumn("n_cells", n_cells).drop("n_pairs")
    )
    return materialize_and_aggregate(
        contested, "contested", F.expr("coalesce(max(n_cells), 0)")
    )
