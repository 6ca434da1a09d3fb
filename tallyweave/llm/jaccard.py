"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Prefilter texts with too many unique shingles and collapse identical texts into one node.
2. Sort the rest by MinHash and split them into groups of bounded size, regardless of skew. Each
   group is stored with the union of its tokens, forming the token-group matrix.
3. Probe the matrix with each member's rarest tokens to find every group that could contain a
   match. Tokens shared by many groups are therefore rarely looked up.
4. Use each member's overlap with a candidate group's token union as an upper bound on its
   similarity to that group's members. Compare exactly only if the bound meets the threshold.
5. Emit a spanning forest and link counts from the comparisons, then find connected components.

Shingles are compared by 64-bit hashes. Every step is materialized to the shared scratch directory.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.errors import SettingError
from tallyweave.llm.batches import split_text_batches
from tallyweave.llm.expressions import temp_column_name, text_digest, text_or_empty
from tallyweave.llm.shingles import screen_candidates, shingle_sets
from tallyweave.llm.token_groups import MAX_CELLS, MAX_MEMBERS, Group
from tallyweave.operators.components import connected_components
from tallyweave.operators.joins import (
    find_hot_keys,
    hot_keys_by_count,
    lookup_join,
    salted_join,
)
from tallyweave.scratch import materialize, coalesce_like
from tallyweave.workers import batch_by_weight, map_batches

SHINGLE_WIDTH = 5
THRESHOLD_PERCENT = 75

_STORED_COLUMNS = ["group", "copies", "tokens", "has"]
_PROBES_PER_TASK = 500


def cluster_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold_pct: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a cluster; other columns are ignored.

    Two rows are linked if their sets of ``width``-word shingles (ASCII-lowercased) have a Jaccard
    similarity of at least ``threshold_pct``/100. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in the connected component) and ``n_links`` (the number of
    other rows linked directly).

    A text with fewer words is a single shingle. Null, empty and blank texts are never linked.
    Duplicate rows are linked to each other. A row with a null id is linked as usual but is ignored
    when choosing the component id.
    """
    screened, clusters = _compute_clusters(docs, width, threshold_pct)
    return lookup_join(screened, clusters.drop("leads"), ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold_pct: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, with its columns unchanged.

    The row with the minimum id is kept; on a tie, only one is. Rows without words are all kept.
    """
    digest_col = temp_column_name()
    min_id_col = temp_column_name()
    is_leader_col = temp_column_name()
    clusters = _compute_clusters(docs, width, threshold_pct)[1].select(
        "digest", "component_id", "leads"
    )
    joined = lookup_join(
        docs.withColumn(digest_col, text_digest()),
        clusters.toDF(digest_col, min_id_col, is_leader_col),
        [digest_col],
        "left",
    )
    leaders = joined.filter(
        F.col(is_leader_col) & F.col("doc_id").eqNullSafe(F.col(min_id_col))
    )
    deduplicated = joined.filter(F.isnull(is_leader_col)).union(
        leaders.dropDuplicates([digest_col])
    )
    return deduplicated.drop(digest_col, min_id_col, is_leader_col)


def _compute_clusters(
    docs: DataFrame, width: int, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Return the screened rows, and each linked text's component id, link count and leader flag."""
    if width < 1 or not 0 < threshold_pct <= 100:
        raise SettingError(
            "shingles need at least one word, and the threshold is 1 to 100 percent"
        )
    texts = docs.select(
        "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
    )
    screened = materialize(screen_candidates(texts, width, threshold_pct))
    groups = materialize(_build_groups(texts, screened, width))
    links = materialize(
        _compute_links(
            groups, _find_candidate_pairs(groups, threshold_pct), threshold_pct
        )
    )

    members = groups.select(
        "group", F.posexplode(F.arrays_zip("digests", "first_ids", "copies"))
    )
    nodes = members.selectExpr("group + pos AS node", "col.*")
    link_counts = links.groupBy("node").agg(F.sum("rows").alias("partners"))
    nodes = nodes.join(link_counts, "node", "left").filter("copies > 1 OR partners > 0")
    labelled = nodes.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    labelled = materialize(coalesce_like(labelled, screened))
    leaders = labelled.groupBy("component").agg(
        F.min(F.struct(F.isnull("first_ids"), "first_ids", "digests")).alias("leader")
    )
    return screened, lookup_join(
        labelled, coalesce_like(leaders, labelled), ["component"]
    ).selectExpr(
        "digests AS digest",
        "leader.first_ids AS component_id",
        "copies - 1 + coalesce(partners, 0) AS n_links",
        "digests = leader.digests AS leads",
    )


def _build_groups(texts: DataFrame, screened: DataFrame, width: int) -> DataFrame:
    """Build one matrix row per group. Range partitioning spreads even huge clusters over tasks."""
    candidates = (
        screened.filter("anchor IS NOT NULL")
        .groupBy("digest", "anchor")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )
    candidate_texts = lookup_join(
        texts.drop("doc_id"), coalesce_like(candidates, screened), ["digest"]
    )
    distinct_texts = candidate_texts.dropDuplicates(["digest"])
    sort_keys = ["anchor", "digest"]
    sorted_texts = distinct_texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )

    def encode_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _build_group_row(members) for members in _group_by_anchor(batches, width)
        )
        for chunk in batch_by_weight(
            rows, lambda row: 8 * len(row["tokens"]) + len(row["has"]), 4 << 20
        ):
            yield pa.RecordBatch.from_pylist(chunk)

    id_type = screened.schema["doc_id"].dataType.simpleString()
    schema = f"group long, digests array<binary>, first_ids array<{id_type}>, copies array<long>, "
    nodes = sorted_texts.withColumn("node", F.monotonically_increasing_id())
    return map_batches(nodes, encode_groups, schema + "tokens array<long>, has binary")


def _group_by_anchor(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[list[tuple]]:
    """Group consecutive (row, shingles) pairs by anchor, splitting groups at the size limits."""
    members, n_tokens = [], 0
    for batch in split_text_batches(batches):
        hashes, offsets = shingle_sets(batch["text"], width)
        rows = batch.drop_columns("text").to_struct_array()
        for row, shingles in zip(rows, np.split(hashes, offsets[1:-1])):
            too_large = (len(members) + 1) * (n_tokens + len(shingles)) > MAX_CELLS
            is_full = too_large or len(members) == MAX_MEMBERS
            if members and (is_full or row["anchor"] != members[0][0]["anchor"]):
                yield members
                members, n_tokens = [], 0
            members.append((row, shingles))
            n_tokens += len(shingles)
    if members:
        yield members


def _build_group_row(members: list[tuple]) -> dict:
    rows, token_sets = zip(*members)
    return {
        "group": rows[0]["node"].as_py(),
        "digests": [row["digest"].as_py() for row in rows],
        "first_ids": [row["first_id"] for row in rows],
        "copies": [row["copies"].as_py() for row in rows],
        **Group.stored_form(token_sets),
    }


def _find_candidate_pairs(groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the group pairs ``a`` < ``b`` that share a probe token and pass the size filter."""

    def select_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_struct_array():
                group = Group.read(row)
                shared_counts = row["shared"].values
                n_groups = np.ones(len(group.tokens), np.int64)
                sizes = group.sizes
                n_groups[shared_counts.field("place").to_numpy()] = shared_counts.field(
                    "count"
                ).to_numpy()
                probes = group.probes(n_groups, threshold_pct)
                rows.append((group.number, sizes.min(), sizes.max(), probes))
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["a", "least", "most", "probes"]
            )

    matrix = groups.select("group", F.posexplode("tokens").alias("place", "token"))
    shared_tokens = materialize(
        coalesce_like(matrix.groupBy("token").count().filter("count > 1"), groups)
    )
    hot_keys = hot_keys_by_count(shared_tokens, ["token"], "count")
    counts_by_group = salted_join(
        matrix, shared_tokens, ["token"], hot=hot_keys
    ).groupBy("group")
    shared_counts = counts_by_group.agg(
        F.collect_list(F.struct("place", "count")).alias("shared")
    )
    probe_groups = coalesce_like(
        groups.select(_STORED_COLUMNS).join(shared_counts, "group"), groups
    )
    schema = "a long, least long, most long, probes array<long>"
    probes = materialize(map_batches(probe_groups, select_probes, schema))
    probes = probes.select("a", "least", "most", F.explode("probes").alias("token"))

    other_probes = probes.toDF("b", "other_least", "other_most", "token")
    joined = salted_join(
        probes,
        other_probes,
        ["token"],
        hot=find_hot_keys(probes, ["token"], _PROBES_PER_TASK),
    )
    size_filter = f"100 * most >= {threshold_pct} * other_least AND 100 * other_most >= {threshold_pct} * least"
    return joined.filter(f"a < b AND {size_filter}").select("a", "b").distinct()


def _compute_links(
    groups: DataFrame, pairs: DataFrame, threshold_pct: int
) -> DataFrame:
    """Run ``Group.links_to`` within each group and across each candidate pair."""

    def compare_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = (
                [Group.read(row) for row in sides.values] for sides in batch["sides"]
            )
            links = (
                link
                for sides in decoded
                for link in sides[0].links_to(sides[-1], threshold_pct)
            )
            for chunk in batch_by_weight(links, lambda _: 1, 50_000):
                yield pa.record_batch(list(np.array(chunk).T), ["node", "root", "rows"])

    payloads = groups.select("group", F.struct(*_STORED_COLUMNS).alias("side"))
    pairs = materialize(coalesce_like(pairs, groups))
    requests = pairs.withColumn("group", F.explode(F.array("a", "b")))
    requested_payloads = lookup_join(
        payloads, requests.select("group").distinct(), ["group"], "left_semi"
    )
    payloads_by_pair = salted_join(requests, requested_payloads, ["group"]).groupBy(
        "a", "b"
    )
    inter_group = payloads_by_pair.agg(
        F.sort_array(F.collect_list("side")).alias("sides")
    ).select("sides")
    intra_group = payloads.filter("size(side.copies) > 1").select(F.array("side"))
    return map_batches(
        inter_group.union(intra_group),
        compare_groups,
        "node long, root long, rows long",
    )
