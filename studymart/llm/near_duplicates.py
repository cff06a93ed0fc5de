"""Near-duplicate document detection with MinHash LSH.

Identical texts are deduplicated into one node. Nodes whose sketches match in a band share a bucket,
and each bucket generates a star of candidate edges from its most central member to all the others.
Candidates are verified against the full shingle sets, and the duplicate groups are the connected
components of the verified edges.

One star resolves a bucket of near duplicates of any size. However, two members may match each other
without matching the centre. Members of buckets that still span several groups are therefore
re-bucketed by their rarest shingles, where matching sets are guaranteed to collide and sets that
only share a template do not (prefix filtering; Xiao et al., 2008). These buckets generate stars
around the members of their smallest groups until no remaining pair could merge two groups.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from studymart.llm.components import connected_components
from studymart.llm.minhash import SKETCH_SCHEMA, JaccardSimilarity
from studymart.llm.tables import Workspace, digest, stored, with_lookup, with_texts
from studymart.llm.texts import TextBatch, list_array
from studymart.llm.workers import (
    apply_to_texts,
    pack_columns,
    unpack_columns,
    unique_column_name,
)
from studymart.operators.skew import lookup_join

# Up to this limit, Spark selects each bucket's top centres within each task before the shuffle.
_MAX_CENTRES = 1000
_INITIAL_CENTRES = 64


def _build_nodes(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``node``, ``digest``, minimum ``doc_id`` and sketch per distinct text with words."""
    sketch = apply_to_texts(docs.sparkSession, similarity.sketch, SKETCH_SCHEMA)
    return (
        docs.select("doc_id", digest().alias("digest"), sketch.alias("sketch"))
        .filter(col("sketch.n_shingles") > 0)
        .groupBy("digest", "sketch")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(
            monotonically_increasing_id().alias("node"), "digest", "doc_id", "sketch.*"
        )
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each node's non-singleton ``buckets`` and their total size as ``centrality``."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    return (
        lookup_join(members, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
        .join(nodes.drop("bands"), "node")
    )


def _bucket_by_rarest_shingles(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return a row per ``node`` and shingle that could be the rarest it shares with a match.

    The shingle is the ``bucket``. ``rest`` counts the node's shared shingles that are at least as
    frequent, including that one.
    """

    def compute_shingle_sets(batch: TextBatch) -> pa.Array:
        sets = similarity.shingle_sets(batch)
        return list_array(sets.hashes.view(np.int64), sets.bounds)

    shingle_hashes = apply_to_texts(
        texts.sparkSession, compute_shingle_sets, "array<long>", "bytes"
    )
    shingles = texts.withColumn("own", shingle_hashes).select(
        "node", size("own").alias("size"), explode("own").alias("bucket")
    )
    shared_buckets = shingles.groupBy("bucket").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    return (
        lookup_join(shingles, shared_buckets, ["bucket"], "inner")
        .withColumn("rest", row_number().over(frequency_window))
        .filter(similarity.reaches(col("rest").cast("long"), col("size").cast("long")))
        .select(
            "bucket", "node", "rest", (col("rest") - col("size")).alias("centrality")
        )
    )


def _select_centres(members: DataFrame, n_centres: int) -> DataFrame:
    """Select the first ``n_centres`` members of each bucket, ordered by ``turn``."""
    rank = row_number().over(Window.partitionBy("bucket").orderBy("turn"))
    return (
        members.withColumn("place", rank)
        .filter(col("place") <= n_centres)
        .groupBy("bucket")
        .agg(collect_list("member").alias("centres"), F.max("turn").alias("last_turn"))
    )


def _build_star_edges(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build plausible candidate edges from each member to its ``centres`` in other groups."""
    member = col("member")
    endpoints = ("node", "centre")
    candidates = F.filter(
        "centres",
        lambda c: (member["group"] != c["group"]) & similarity.is_plausible(member, c),
    )
    return (
        members.select("node", explode(candidates["node"]).alias("centre"))
        .select(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
        .distinct()
    )


def _judged(
    edges: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify candidate edges against the full shingle sets and add the result as ``is_link``."""

    def are_linked(left: pa.Array, right: pa.Array) -> pa.Array:
        return similarity.are_linked(left, right)

    for endpoint in ("high", "low"):
        edges = lookup_join(
            edges, texts.toDF(endpoint, f"{endpoint}_text"), [endpoint], "inner"
        )
    is_link = arrow_udf(are_linked, "boolean")("high_text", "low_text")
    return edges.select("high", "low", is_link.alias("is_link"))


def _with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("group", coalesce("component", "node")).drop("component")


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``members`` of buckets that span several groups, with their current groups."""
    group_sizes = components.groupBy(col("component").alias("group")).agg(
        count("*").alias("others")
    )
    members = _with_groups(members.drop("others"), components)
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    unresolved = lookup_join(
        members, bucket_flags.filter("is_mixed"), ["bucket"], "left_semi"
    )
    return lookup_join(unresolved, group_sizes, ["group"]).fillna({"others": 0})


class _ComponentLinker:
    """Tracks the edges checked so far and the connected ``components`` of those that matched."""

    def __init__(
        self, workspace: Workspace, texts: DataFrame, similarity: JaccardSimilarity
    ) -> None:
        self._work = workspace
        self._texts = texts
        self._similarity = similarity
        empty_df = texts.limit(0)
        self._judged = empty_df.selectExpr(
            "node AS high", "node AS low", "true AS is_link"
        )
        self.components = empty_df.selectExpr("node", "node AS component")

    def draw_stars(self, members: DataFrame, n_centres: int) -> DataFrame:
        """Verify the edges to ``n_centres`` centres per bucket and return unresolved members."""
        member = struct("node", "group", "n_shingles", "rest", "bits")
        sort_key = struct("others", (-col("centrality")).alias("remoteness"), "node")
        ranked = members.withColumns({"member": member, "turn": sort_key})
        with_centres = lookup_join(
            ranked, self._work.store(_select_centres(ranked, n_centres)), ["bucket"]
        )

        edges = _build_star_edges(with_centres, self._similarity).join(
            self._judged, ["high", "low"], "anti"
        )
        checked_edges = self._work.store(_judged(edges, self._texts, self._similarity))
        self._judged = self._judged.union(checked_edges)
        if checked_edges.filter("is_link").count():
            links = self._judged.filter("is_link").drop("is_link")
            self.components = connected_components(self._work, links)
        pending = with_centres.filter(col("turn") > col("last_turn"))
        return _get_unresolved_members(pending.select(members.columns), self.components)


def _link_components(
    workspace: Workspace,
    nodes: DataFrame,
    docs: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Resolve every bucket and return the connected components of the verified edges."""
    candidates = workspace.store(_find_shared_buckets(nodes))
    texts = with_texts(candidates.select("node", "doc_id", "digest"), docs)
    texts = workspace.store(texts.select("node", "bytes").distinct())
    linker = _ComponentLinker(workspace, texts, similarity)

    singleton_columns = {
        "group": col("node"),
        "others": lit(0),
        "rest": col("n_shingles"),
    }
    band_members = candidates.withColumn("bucket", explode("buckets")).withColumns(
        singleton_columns
    )
    unresolved_texts = workspace.store(
        texts.join(linker.draw_stars(band_members, 1), "node", "left_semi")
    )

    prefix_members = workspace.store(
        _bucket_by_rarest_shingles(unresolved_texts, similarity)
    )
    sketches = candidates.select("node", "n_shingles", "bits")
    members = _get_unresolved_members(prefix_members, linker.components).join(
        sketches, "node"
    )
    centre_counts = chain([_INITIAL_CENTRES], repeat(_MAX_CENTRES))
    while (members := workspace.store(members)).count():
        members = linker.draw_stars(members, next(centre_counts))
    return linker.components


def _find_duplicate_groups(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``digest``, ``n_shingles``, ``group`` and ``first_id`` per distinct text with words."""
    with Workspace() as workspace:
        nodes = workspace.store(_build_nodes(docs, similarity))
        grouped = _with_groups(
            nodes.drop("bands", "bits"),
            _link_components(workspace, nodes, docs, similarity),
        )
        first_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("first_id"))
        return stored(lookup_join(grouped, first_ids, ["group"]).drop("node", "doc_id"))


def _with_duplicate_flags(
    docs: DataFrame, similarity: JaccardSimilarity, lookup_col: str
) -> DataFrame:
    group_info = col(lookup_col)
    doc_id = col("doc_id")
    first_id = coalesce(group_info["first_id"], doc_id)
    return with_lookup(
        docs, digest(), _find_duplicate_groups(docs, similarity), lookup_col
    ).withColumns(
        {
            "n_shingles": coalesce(group_info["n_shingles"], lit(0)),
            "component_id": first_id,
            "kept": doc_id.eqNullSafe(first_id),
        }
    )


def find_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    A text shorter than the shingle size counts as one shingle. A text that is null or has no words
    matches nothing. Null ids sort last. Each row is matched on its own text, so rows that share
    their group's smallest id are all marked ``kept``.
    """
    lookup_col = unique_column_name(docs, "found")
    return _with_duplicate_flags(docs, similarity, lookup_col).drop(lookup_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group, keeping one with the smallest id."""
    retained = _with_duplicate_flags(pack_columns(docs), similarity, "found").filter(
        "kept"
    )
    deduplicated = retained.withColumn("group", col("found.group")).dropDuplicates(
        ["group", "doc_id"]
    )
    return unpack_columns(deduplicated, docs.columns)
