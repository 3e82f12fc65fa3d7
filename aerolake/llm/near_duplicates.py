"""Near-duplicate detection with b-bit MinHash and locality-sensitive hashing (LSH).

Texts with identical shingle sets collapse into one *node*, and nodes that share an LSH bucket are candidates. Candidate
pairs are filtered on their packed signatures, then verified on their full shingle sets. Duplicate groups are the
connected components of the verified edges.

Buckets can be heavily skewed (one may hold a third of the corpus), so only small buckets are self-joined. In an
oversized (*crowded*) bucket, each node is compared with a hub node, which connects most of a duplicate cluster in one
pass. Remaining edges are found by exact prefix filtering on rare shingles. No bucket is capped or dropped.

Null and empty texts match nothing, texts are not truncated, and the threshold is inclusive. Identical rows form one
group. Empty input produces empty output, and other input columns may have any name.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from aerolake.functions.columns import evaluate_once
from aerolake.llm.columns import to_valid_text, unique_column_name
from aerolake.llm.minhash import MinHash
from aerolake.operators.graphs import connected_components
from aerolake.operators.joins import broadcast_if_small
from aerolake.session import materialize_iteration

THRESHOLD = 0.75
MAX_PAIRED_BUCKET = 8


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near duplicates and return each row's ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts match if the Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is the
    lowest key in the connected component, and the row with that key is kept. Null texts and texts with no words match
    nothing. Keys may be duplicated or null: every row is returned and grouped by its own text, and ``component_id`` is
    null only if all keys in the group are null.
    """
    grouped = _assign_groups(docs, threshold, minhash, key, text)
    row_key = col("row.key")
    canonical_key = col("first.key")
    is_canonical = row_key.eqNullSafe(canonical_key).alias("kept")
    return grouped.select(
        row_key.alias(key),
        "n_shingles",
        canonical_key.alias("component_id"),
        is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, even if the canonical row is duplicated."""
    id_col = unique_column_name(docs, "row")
    grouped = _assign_groups(docs, threshold, minhash, key, text)
    id_counts = grouped.groupBy(
        col("row").alias(id_col), (col("row") == col("first")).alias("stays")
    ).count()
    duplicate_ids = materialize_iteration(id_counts.filter("NOT stays OR count > 1"))
    docs_with_id = docs.withColumn(id_col, _row_identity(key, text))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        join_key = unique_column_name(docs_with_id, "other")
        return docs_with_id.join(
            broadcast_if_small(ids.select(id_col).toDF(join_key)),
            col(id_col) == col(join_key),
            how,
        )

    deduplicated = filter_by_ids(duplicate_ids, "left_anti")
    if not (repeated_canonical_ids := duplicate_ids.filter("stays")).isEmpty():
        deduplicated = deduplicated.union(
            filter_by_ids(repeated_canonical_ids, "left_semi").dropDuplicates([id_col])
        )
    return deduplicated.drop(id_col)


def _row_identity(key: str, text: str) -> Column:
    """Build a sortable row ID from the key and text hash. Null keys sort last."""
    return struct(
        col(key).isNull().alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("text_hash"),
    )


def _assign_groups(
    docs: DataFrame, threshold: float, minhash: MinHash, key: str, text: str
) -> DataFrame:
    """Return each row's ID (``row``), its ``n_shingles``, and the ID of its group's canonical row (``first``)."""
    texts = docs.select(
        _row_identity(key, text).alias("row"), to_valid_text(text).alias("text")
    )
    sketches = materialize_iteration(
        texts.select("row", inline(array(minhash.sketch("text"))))
    )
    non_empty = sketches.filter("n_shingles > 0")
    nodes = _candidate_nodes(non_empty, texts)
    components = _find_components(
        nodes, Fraction(threshold).limit_denominator(10_000), minhash
    )

    set_min_ids = non_empty.groupBy("set_key").agg(F.min("row").alias("first"))
    connected = nodes.select("node", "set_key", "row").join(components, "node")
    component_min_ids = connected.join(
        connected.groupBy("component").agg(F.min("row").alias("leader")), "component"
    )
    canonical_ids = materialize_iteration(
        set_min_ids.join(component_min_ids, "set_key", "left").select(
            "set_key", coalesce("leader", "first").alias("first")
        )
    )
    empty = sketches.filter("n_shingles = 0").select(
        "row", "n_shingles", col("row").alias("first")
    )
    return non_empty.join(canonical_ids, "set_key").select(*empty.columns).union(empty)


def _candidate_nodes(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return a ``node`` per set with an LSH collision, with its shared ``buckets``, sketch, first ``row`` and ``text``."""
    members = sketches.select("set_key", explode("bands").alias("bucket"))
    has_collision = F.min(xxhash64("set_key")) < F.max(xxhash64("set_key"))
    shared = materialize_iteration(
        members.groupBy("bucket")
        .agg(has_collision.alias("shared"))
        .filter("shared")
        .select("bucket")
    )
    collisions = members.join(broadcast_if_small(shared), "bucket")
    buckets = collisions.groupBy("set_key").agg(collect_set("bucket").alias("buckets"))
    first_rows = sketches.groupBy("set_key").agg(
        F.min(struct("row", "n_shingles", "signature")).alias("first")
    )
    candidates = materialize_iteration(
        buckets.join(first_rows, "set_key").select("set_key", "buckets", "first.*")
    )
    # Shuffle only the candidate texts, and only once.
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("row")), "row", "left_semi"
    ).dropDuplicates(["row"])
    return materialize_iteration(
        candidates.join(candidate_texts, "row").withColumn(
            "node", monotonically_increasing_id()
        )
    )


def _find_components(
    nodes: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one verified edge."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    sizes = materialize_iteration(
        members.groupBy("bucket").agg(count("*").alias("size"))
    )
    members = materialize_iteration(members.join(broadcast_if_small(sizes), "bucket"))
    small = members.filter(col("size") <= MAX_PAIRED_BUCKET).select("bucket", "node")
    oversized = members.filter(col("size") > MAX_PAIRED_BUCKET)

    pairs = (
        small.toDF("bucket", "source")
        .join(small.toDF("bucket", "target"), "bucket")
        .filter("source < target")
    )
    candidates = pairs.select("source", "target").union(
        _hub_pairs(oversized, nodes, threshold, minhash)
    )
    edges = _confirmed(candidates, nodes, threshold, minhash)
    components = connected_components(edges)

    unresolved = materialize_iteration(_unresolved_nodes(oversized, components))
    if unresolved.isEmpty():
        return components
    cross_edges = _confirmed(
        _cross_component_pairs(nodes.join(unresolved, "node"), threshold, minhash),
        nodes,
        threshold,
        minhash,
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(edges.union(cross_edges))
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from both nodes of each pair, as ``source_<column>`` and ``target_<column>``."""
    for side in ("source", "target"):
        pairs = pairs.join(
            nodes.select("node", *columns).toDF(
                side, *(f"{side}_{name}" for name in columns)
            ),
            side,
        )
    return pairs


def _filter_by_signature(
    pairs: DataFrame, nodes: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Add a MinHash similarity ``estimate`` to the distinct pairs and keep those that could meet the threshold."""
    estimate = minhash.estimate(col("source_signature"), col("target_signature"))
    with_signatures = _join_pair_nodes(pairs.distinct(), nodes, "signature")
    estimated = with_signatures.select(
        *pairs.columns, evaluate_once(estimate).alias("estimate")
    )
    return estimated.filter(
        col("estimate") >= minhash.lowest_estimate(float(threshold))
    )


def _confirmed(
    pairs: DataFrame, nodes: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Return the pairs that pass the signature filter and then an exact Jaccard check on their shingle sets."""
    ordered = pairs.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    with_texts = _join_pair_nodes(
        _filter_by_signature(ordered, nodes, threshold, minhash),
        nodes,
        "text",
        "n_shingles",
    )
    overlap = size(
        array_intersect(
            minhash.shingle_set("source_text"), minhash.shingle_set("target_text")
        )
    )
    total_size = col("source_n_shingles") + col("target_n_shingles")
    return materialize_iteration(
        with_texts.filter(_max_total_shingles(overlap, threshold) >= total_size).select(
            "source", "target"
        )
    )


def _max_total_shingles(overlap: Column, threshold: Fraction) -> Column:
    """Return the largest sum of set sizes for which ``overlap`` shared shingles still meet the threshold."""
    scaled = overlap.cast("bigint") * (threshold.numerator + threshold.denominator)
    return call_function("div", scaled, lit(threshold.numerator))


def _hub_pairs(
    crowded: DataFrame, nodes: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Pair each node with at most two of its buckets' hubs: the most similar and the most central.

    A bucket's hub is the member with the largest sum of bucket sizes, which in a cluster is closest to the original.
    """
    centrality = crowded.groupBy("node").agg(F.sum("size").alias("company"))
    most_central = F.max(struct("company", col("node").alias("target"))).alias("hub")
    hubs = materialize_iteration(
        crowded.join(centrality, "node").groupBy("bucket").agg(most_central)
    )
    pairs = crowded.join(broadcast_if_small(hubs), "bucket").select(
        col("node").alias("source"), "hub.*"
    )
    best_hubs = array(max_by("target", "estimate"), max_by("target", "company")).alias(
        "choices"
    )
    selected = (
        _filter_by_signature(
            pairs.filter("source <> target"), nodes, threshold, minhash
        )
        .groupBy("source")
        .agg(best_hubs)
    )
    return selected.select("source", explode("choices").alias("target"))


def _unresolved_nodes(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for members of oversized buckets that still span multiple components."""
    members = crowded.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved_buckets = broadcast_if_small(
        materialize_iteration(bucket_flags.filter("mixed"))
    )
    return (
        members.join(unresolved_buckets, "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )


def _cross_component_pairs(
    nodes: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Find all cross-component candidate pairs using positional prefix filtering (Xiao et al., 2008).

    Shingles that occur in multiple components are ordered by ascending frequency. The overlap of two sets is bounded by
    the number of shingles either has from their first shared shingle onward. Each shingle in a set thus has a ``reach``:
    the maximum size of a matching set for which it is the first shared shingle. Boilerplate, or text shared by copies
    that are too dissimilar, has too low a ``reach`` to generate pairs.
    """
    shingle = explode(
        transform(minhash.shingle_set("text"), lambda words: xxhash64(words))
    ).alias("shingle")
    postings = materialize_iteration(
        nodes.select("node", "component", col("n_shingles").alias("size"), shingle)
    )
    aggs = [
        count("*").alias("sets"),
        (F.min("component") < F.max("component")).alias("crosses"),
    ]
    shared_shingles = materialize_iteration(
        postings.groupBy("shingle").agg(*aggs).filter("crosses").drop("crosses")
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("sets"), desc("shingle"))
    )
    prefixes = materialize_iteration(
        postings.join(broadcast_if_small(shared_shingles), "shingle")
        .withColumn("remaining", suffix_length)
        .filter(
            col("remaining").cast("bigint") * threshold.denominator
            >= col("size") * threshold.numerator
        )
        .select(
            *postings.columns,
            (_max_total_shingles(col("remaining"), threshold) - col("size")).alias(
                "reach"
            ),
        )
    )

    # Exclude each shingle's largest component from the probe side: every pair has a node outside it.
    counts = prefixes.groupBy("shingle", "component").count()
    largest = counts.groupBy("shingle").agg(
        max_by("component", struct("count", "component")).alias("component")
    )
    probes = prefixes.join(largest, ["shingle", "component"], "left_anti")
    probes = probes.select(
        "shingle", struct("node", "component", "size", "reach").alias("seeker")
    )
    size_filter = expr("size <= seeker.reach AND seeker.size <= reach")
    # Join against the distinct set sizes first to prune all nodes of an incompatible size at once.
    sizes = prefixes.groupBy("shingle", "size").agg(F.max("reach").alias("reach"))
    matches = (
        probes.join(sizes, "shingle")
        .filter(size_filter)
        .drop("reach")
        .join(prefixes, ["shingle", "size"])
    )
    candidates = matches.filter(
        size_filter & (col("component") != col("seeker.component"))
    )
    return candidates.select(
        col("seeker.node").alias("source"), col("node").alias("target")
    )
