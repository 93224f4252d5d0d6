"""Group near-duplicate texts using MinHash LSH and star graphs of candidate pairs.

1. Exact duplicates are collapsed first, so extra copies add no comparisons.
2. Each bucket becomes a star graph: its members are compared with one centre by exact Jaccard similarity.
   This yields at most one candidate pair per text and band, regardless of bucket size.
3. Two members can match each other without matching the centre. Members of stars that span several
   components are therefore regrouped by prefix filtering on their rarest shingles (Xiao, Wang, Lin and Yu,
   WWW 2008), which never separates a matching pair. These groups become stars again, with more centres in
   each iteration, until no cross-component pair is left unchecked. No match between texts that share a
   bucket is missed, and pairs already in the same component are never compared.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerline.functions.columns import evaluate_once
from ledgerline.llm.minhash import PARITY_WORDS, SimilaritySettings, MinHasher
from ledgerline.llm.rows import (
    deduplicate_texts,
    join_materialized,
    named,
    unique_column_name,
    checkpoint_with_cleanup,
    text_bytes,
    text_digest,
    with_texts,
)
from ledgerline.llm.tasks import apply_batched_udf, cache_per_worker
from ledgerline.operators.graph import connected_components
from ledgerline.operators.skew import join_salted
from ledgerline.runtime import drop_size_estimate

# Groups up to this size are resolved in one iteration. Also the growth factor for the number of centres.
_FEW = 16


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``text_digest``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component. ``kept`` flags all rows with that
    id, so duplicate rows get the same result. A null id is chosen only if the component has no other id.
    Texts that are null or have no words never match, even with identical copies.
    """
    hasher = cache_per_worker(documents.sparkSession, partial(MinHasher, similarity))
    sketch = apply_batched_udf(
        lambda data: hasher().buckets(data),
        "size long, buckets array<long>",
        text_bytes(text),
    )
    sketches = checkpoint_with_cleanup(
        documents.select(named(id), text_digest(text), sketch).toDF(
            "id", "digest", "summary"
        )
    )
    nodes = deduplicate_texts(sketches.filter(col("summary.size") > 0))

    edges = checkpoint_with_cleanup(
        star_edges(nodes.select("node", explode("summary.buckets").alias("bucket")))
    )
    nodes = nodes.select("node", "id", "digest")
    candidate_nodes = edges.select(
        explode(array("centre", "node")).alias("node")
    ).distinct()
    texts = checkpoint_with_cleanup(
        with_texts(nodes.join(candidate_nodes, "node"), documents, id, text).select(
            "node", "text"
        )
    )

    labelled = checkpoint_with_cleanup(
        _with_component(nodes, _find_components(edges, texts, similarity))
    )
    min_ids = labelled.groupBy("component").agg(F.min("id").alias("least"))
    min_id_by_digest = join_materialized(labelled, min_ids, ["component"]).select(
        "digest", "least"
    )
    component_id = coalesce("least", "id")
    return join_materialized(
        sketches.select("id", "digest", "summary.size"),
        min_id_by_digest,
        ["digest"],
        "left",
    ).select(
        col("id").alias(id),
        col("digest").alias("text_digest"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` flags as ``kept``, deduplicated by id and text."""
    join_key = unique_column_name(documents, "key")
    groups = find_near_duplicate_groups(documents, similarity, id, text)
    keys_to_keep = groups.filter("kept").select(
        struct(named(id), "text_digest").alias(join_key)
    )
    keyed = documents.withColumn(
        join_key, struct(named(id), text_digest(text).alias("text_digest"))
    )
    return (
        keyed.join(checkpoint_with_cleanup(keys_to_keep), join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def star_edges(members: DataFrame) -> DataFrame:
    """Return distinct ``(centre, node)`` edges connecting each ``(node, bucket)`` to the bucket's minimum node."""
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("size")
    )
    edges = join_materialized(
        members, buckets.filter(col("size") > 1).drop("size"), ["bucket"]
    )
    return (
        edges.filter(col("node") != col("centre")).select("centre", "node").distinct()
    )


def _find_components(
    edges: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``(node, component)`` for texts with at least one near duplicate."""
    components = connected_components(_verify_edges(edges, texts, similarity))
    unresolved_texts = texts.join(_find_mixed_star_members(edges, components), "node")
    entries = _build_prefix_index(unresolved_texts, similarity)
    n_centres = 0
    while (
        entries := _find_unresolved_entries(entries, n_centres, similarity)
    ) is not None:
        new_edges = checkpoint_with_cleanup(
            _verify_edges(
                checkpoint_with_cleanup(_edges_between_components(entries, similarity)),
                texts,
                similarity,
            )
        )
        entries = entries.withColumn(
            "untried", col("untried") & ~col("is_centre")
        ).drop("is_centre", "largest")
        if not new_edges.isEmpty():
            components = connected_components(new_edges.union(components))
            entries = checkpoint_with_cleanup(
                _with_component(entries.drop("component"), components)
            )
        n_centres = (n_centres + 1) * _FEW
    return components


def _verify_edges(
    edges: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``(centre, node)`` edges whose texts meet the similarity threshold."""
    with_node_text = join_salted(edges, texts, ["node"], "inner")
    text_pairs = join_salted(
        with_node_text,
        texts.toDF("centre", "centre_text"),
        ["centre"],
        "inner",
        like=edges,
    )
    is_match = evaluate_once(
        apply_batched_udf(similarity.links, "boolean", "centre_text", "text")
    )
    return (
        text_pairs.withColumn("linked", is_match)
        .filter("linked")
        .select("centre", "node")
    )


def _find_mixed_star_members(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the members of each star whose members span multiple components."""
    members = checkpoint_with_cleanup(_with_component(edges, components))
    mixed_stars = (
        members.groupBy("centre")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        join_materialized(members, mixed_stars, ["centre"])
        .select("node", "component")
        .distinct()
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _can_meet_threshold(
    rest: Column, size: Column, other_size: Column, similarity: SimilaritySettings
) -> Column:
    """Check whether two sets sharing at most ``rest`` shingles can meet the similarity threshold."""
    return (100 + similarity.least_percent) * rest >= similarity.least_percent * (
        size + other_size
    )


def _build_prefix_index(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Index enough of each text's rarest shingles that any matching pair must share at least one.

    ``rest`` is the suffix length, including the indexed shingle. Shingles unique to one text sort first
    and are omitted. The smaller text of a matching pair acts as the centre, so an entry is flagged
    ``untried`` only if its suffix is long enough to match a set of the same size.
    """
    hashed = apply_batched_udf(
        similarity.hashed, "shingles array<long>, parities array<long>", "text"
    )
    shingle_sets = checkpoint_with_cleanup(
        texts.select("node", "component", inline(array(hashed)))
    )
    postings = shingle_sets.select("node", explode("shingles").alias("shingle"))
    shared = join_materialized(
        postings,
        postings.groupBy("shingle").count().filter(col("count") > 1),
        ["shingle"],
    )
    sorted_shingles = shared.groupBy("node").agg(
        sort_array(collect_list(struct("count", "shingle"))).alias("shared")
    )

    size = col("size")
    suffix_length = col("n_shared") - col("at")
    prefix_length = F.size("shared") - ceil(size * similarity.least_percent / 100) + 1
    prefix = posexplode(
        F.slice("shared.shingle", 1, greatest(prefix_length, lit(0)).cast("int"))
    ).alias("at", "shingle")
    metadata = shingle_sets.select(
        "node", "component", "parities", F.size("shingles").cast("long").alias("size")
    )
    entries = (
        metadata.join(sorted_shingles, "node")
        .withColumn("n_shared", F.size("shared").cast("long"))
        .select("*", prefix)
    )
    is_untried = _can_meet_threshold(suffix_length, size, size, similarity).alias(
        "untried"
    )
    return checkpoint_with_cleanup(
        entries.select(
            "shingle", *metadata.columns, suffix_length.alias("rest"), is_untried
        )
    )


def _find_unresolved_entries(
    entries: DataFrame, n_centres: int, similarity: SimilaritySettings
) -> DataFrame | None:
    """Return entries of shingles that may still yield a match, with an ``is_centre`` flag, or None if done.

    One centre per shingle is the text with the smallest fraction of rarer shingles, as it matches the most
    texts. About ``n_centres`` more are sampled. If at most that many texts are outside the ``largest``
    component, every untried text can be a centre at no extra cost.
    """
    centre_priority = when(col("untried"), struct(col("rest") / col("size"), "node"))
    groups = (
        entries.groupBy("shingle", "component")
        .agg(
            count("*").alias("members"),
            count_if("untried").alias("waiting"),
            F.min(when(col("untried"), col("size"))).alias("least_size"),
            F.max(centre_priority).alias("typical"),
        )
        .groupBy("shingle")
        .agg(
            F.sum("members").alias("total"),
            F.sum("waiting").alias("waiting"),
            F.min("least_size").alias("least_size"),
            F.max("typical")["node"].alias("typical"),
            max_by("component", "members").alias("largest"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
        )
    )
    unresolved_groups = checkpoint_with_cleanup(
        groups.filter("outsiders > 0 AND waiting > 0")
    )
    if unresolved_groups.isEmpty():
        return None
    is_sampled = least(
        (xxhash64("node") / 2.0**64 + 0.5) * col("waiting"), "outsiders"
    ) <= float(n_centres)
    is_centre = col("untried") & (
        is_sampled | (col("node") == col("typical")) | (col("total") <= _FEW)
    )
    can_match = _can_meet_threshold(
        col("rest"), col("size"), col("least_size"), similarity
    )
    remaining = join_salted(entries, unresolved_groups, ["shingle"], "inner").filter(
        can_match
    )
    return drop_size_estimate(
        checkpoint_with_cleanup(
            remaining.select(*entries.columns, "largest", is_centre.alias("is_centre"))
        )
    )


def _edges_between_components(
    entries: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return candidate ``(centre, node)`` edges between different components.

    Centres in their group's largest component are joined only to members outside it. Other centres are
    joined to all members of the group.
    """
    in_largest = col("component") == col("largest")
    centre = struct("node", "component", "size", "rest", "parities").alias("hub")
    centres_in_largest, other_centres = (
        entries.filter(col("is_centre") & condition).select("shingle", centre)
        for condition in (in_largest, ~in_largest)
    )
    pairs_from_largest = entries.filter(~in_largest).join(centres_in_largest, "shingle")
    pairs = join_salted(entries, other_centres, ["shingle"], "inner").unionByName(
        pairs_from_largest
    )
    parity_diffs = (
        col("parities")[i].bitwiseXOR(col("hub.parities")[i])
        for i in range(PARITY_WORDS)
    )
    max_overlap = least(
        "rest",
        "hub.rest",
        (col("size") + col("hub.size") - sum(map(bit_count, parity_diffs))) / 2,
    )
    is_candidate = (
        (col("hub.component") != col("component"))
        & (col("hub.size") <= col("size"))
        & _can_meet_threshold(max_overlap, col("size"), col("hub.size"), similarity)
    )
    return (
        pairs.filter(is_candidate)
        .select(col("hub.node").alias("centre"), "node")
        .distinct()
    )
