"""SpotSigs fingerprinting and matching, using only built-in Spark SQL functions.

Stop words are frequent in prose and rare in menus, lists and adverts. A spot signature combines a
stop word with the chain of content words that follows it, so a document's signature set
represents its prose. See Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near
Duplicate Detection in Large Web Collections" (2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from voltrail.llm.documents import evaluate_once, sanitized_text
from voltrail.operators.components import find_connected_components
from voltrail.operators.skew import salted_join
from voltrail.session import truncate_lineage

# Articles, auxiliaries, prepositions and conjunctions of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from has have in is it of on or that the this to was with
    als auf das dem den der die ein eine für im ist mit nicht sich sind und von war zu
    au dans de des du en est et la le les par pas pour que qui sont sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Bounds are widened by this much, so that rounding never prunes a pair right at the threshold.
_ROUNDING_TOLERANCE = 1e-9

# A posting holds a set's id, size and suffix length (signatures from the bucket's own onwards).
_POSTING_COLUMNS = ("node", "length", "rest")


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor. By default a signature is an anchor word plus a chain of four words.

    A chain takes every ``spacing``-th content word and is truncated at the end of the text.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain: int = 4
    spacing: int = 1

    def signatures(self, text: Column | str = "text") -> Column:
        """Return the sorted, distinct 64-bit signature hashes of the full text.

        Case and punctuation are ignored, and the last of consecutive stop words is the anchor. If
        no content word follows a stop word, plain shingles are used instead, so that such texts
        don't all match each other. Null or wordless text has no signatures.
        """

        def extract_signatures(words: Column) -> Column:
            positions = transform(
                words, lambda word, i: when(~word.isin(*self.anchors), i)
            )
            spots = evaluate_once(
                array_compact(positions), lambda indices: self._spots(words, indices)
            )
            shingle_size = self.chain + 1
            shingles = transform(
                words, lambda _, i: xxhash64(F.slice(words, i + 1, shingle_size))
            )
            return evaluate_once(
                spots, lambda sigs: when(size(sigs) > 0, sigs).otherwise(shingles)
            )

        words = regexp_extract_all(lower(sanitized_text(text)), lit(_WORD_PATTERN), 0)
        return sort_array(array_distinct(evaluate_once(words, extract_signatures)))

    def _spots(self, words: Column, content_positions: Column) -> Column:
        """Build spot signatures from ``words`` and the positions of its content words."""

        def build_signature(position: Column, index: Column) -> Column:
            follows_anchor = position - 1 > coalesce(
                get(content_positions, index - 1), lit(-1)
            )
            chain_positions = (
                get(content_positions, index + step * self.spacing)
                for step in range(self.chain)
            )
            chain_words = (get(words, pos) for pos in chain_positions)
            return when(
                follows_anchor, xxhash64(get(words, position - 1), *chain_words)
            )

        return array_compact(transform(content_positions, build_signature))


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as a string of space-separated hexadecimal values."""
    return lower(array_join(transform(signatures, lambda value: F.hex(value)), " "))


def length_partition(length: Column, threshold: float) -> Column:
    """Partition by size so that sets meeting ``threshold`` fall in equal or adjacent partitions."""
    return floor(
        log(greatest(length, lit(1))) / (_ROUNDING_TOLERANCE - math.log(threshold))
    )


def jaccard_similarity(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if below ``threshold`` (> 0).

    The intersection is computed only for pairs that pass the length partition and length ratio
    filters. Two empty sets are equal, so their similarity is 1.
    """
    lengths = size(left), size(right)
    min_length = least(*lengths)
    max_length = greatest(*lengths)
    too_far_apart = (
        length_partition(max_length, threshold)
        - length_partition(min_length, threshold)
        > 1
    )

    def compute_jaccard(overlap: Column) -> Column:
        similarity = overlap / (min_length + max_length - overlap)
        return when(similarity >= threshold, similarity).otherwise(0.0)

    return (
        when(max_length == 0, 1.0)
        .when(too_far_apart | (min_length / max_length < threshold), 0.0)
        .otherwise(evaluate_once(size(array_intersect(left, right)), compute_jaccard))
    )


def find_near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, extractor: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Two documents match if their Jaccard similarity is at least ``threshold``; no match is missed.
    Identical sets are deduplicated, and the rest are compared only if they share one of their
    rarest signatures within a length partition (prefix filtering). Bucket members are first
    compared with the most typical member, which merges large near-duplicate clusters in linear
    time. A second pass compares only the pairs that are still in different classes.

    Texts with no words form one class. Null-id rows match too, but never supply the ``class_id``.
    """
    doc_signatures = truncate_lineage(
        docs.select("doc_id", extractor.signatures().alias("signatures"))
    )
    doc_signatures = doc_signatures.withColumn(
        "node", unhex(md5(format_signatures("signatures")))
    )
    doc_nodes = truncate_lineage(doc_signatures.select("doc_id", "node"))
    signature_sets = truncate_lineage(
        doc_signatures.select("node", "signatures").dropDuplicates(["node"])
    )
    postings = truncate_lineage(_build_postings(signature_sets, threshold))

    pivots = postings.groupBy("bucket").agg(
        F.max(struct("typicality", *_POSTING_COLUMNS)).alias("other")
    )
    pivot_edges = _verify_candidate_pairs(
        salted_join(postings, pivots, ["bucket"], ["node"]), signature_sets, threshold
    )
    roots = find_connected_components(pivot_edges)
    cross_edges = _verify_candidate_pairs(
        _find_cross_class_pairs(postings, roots), signature_sets, threshold
    )
    doc_roots = truncate_lineage(
        _with_root(
            doc_nodes, find_connected_components(roots.union(cross_edges)), "doc_id"
        )
    )
    class_ids = doc_roots.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return salted_join(doc_roots, class_ids, ["root"], ["doc_id"]).select(
        "doc_id", "class_id"
    )


def _build_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index on enough of each set's rarest signatures that any match shares one."""
    entries = signature_sets.select("node", explode("signatures").alias("signature"))
    shared_counts = entries.groupBy("signature").count().filter(col("count") > 1)
    entries_with_counts = salted_join(
        entries, shared_counts, ["signature"], ["node"], "left"
    )
    sorted_by_frequency = sort_array(collect_list(struct("count", "signature")))
    ranked_sets = entries_with_counts.groupBy("node").agg(
        sorted_by_frequency.alias("ranked")
    )

    length = size("ranked")
    prefix = F.slice(
        "ranked",
        1,
        (length - ceil(length * threshold - _ROUNDING_TOLERANCE) + 1).cast("int"),
    )
    partition = length_partition(length, threshold)
    log_counts = transform("ranked.count", lambda count: log(coalesce(count, lit(1))))
    prefixes = ranked_sets.select(
        "node",
        length.alias("length"),
        (aggregate(log_counts, lit(0.0), lambda acc, x: acc + x) / length).alias(
            "typicality"
        ),
        array(partition, partition + 1).alias("partitions"),
        prefix.alias("rarest"),
    )
    entries = prefixes.select("*", posexplode("rarest").alias("place", "entry"))
    shared_entries = entries.filter("entry.count > 1").withColumn(
        "partition", explode("partitions")
    )
    bucket = xxhash64("partition", "entry.signature").alias("bucket")
    postings = shared_entries.withColumn("rest", col("length") - col("place"))
    return postings.select(bucket, "typicality", *_POSTING_COLUMNS)


def _with_root(df: DataFrame, roots: DataFrame, salt_column: str) -> DataFrame:
    joined = salted_join(df, roots, ["node"], [salt_column], "left")
    return joined.withColumn("root", coalesce("target", "node")).drop("target")


def _find_cross_class_pairs(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each bucket's cross-class pairs, avoiding a self-join of its largest class."""
    postings_with_roots = truncate_lineage(_with_root(postings, roots, "bucket"))
    class_sizes = postings_with_roots.groupBy("bucket", "root").count()
    largest_classes = class_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    other_postings = salted_join(
        postings_with_roots, largest_classes, ["bucket", "root"], ["node"], "left_anti"
    )
    other_postings = other_postings.select(
        "bucket", struct("root", *_POSTING_COLUMNS).alias("other")
    )
    return salted_join(
        postings_with_roots, other_postings, ["bucket"], ["node"]
    ).filter("root != other.root")


def _verify_candidate_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return an edge from the larger to the smaller node id for each pair meeting ``threshold``.

    Two sets can overlap only from their rarest shared signature onwards. Positional filtering
    prunes pairs with too few remaining signatures before the full sets are joined in.
    """
    min_overlap = (col("length") + col("other.length")) * threshold / (
        1 + threshold
    ) - _ROUNDING_TOLERANCE
    candidates = pairs.filter(least("rest", "other.rest") >= min_overlap).filter(
        "node != other.node"
    )
    edges = candidates.select(
        greatest("node", "other.node"), least("node", "other.node")
    )
    unique_edges = truncate_lineage(edges.toDF("node", "target").distinct())
    with_left_set = salted_join(
        unique_edges, signature_sets.toDF("node", "left"), ["node"], ["target"]
    )
    with_both_sets = salted_join(
        with_left_set, signature_sets.toDF("target", "right"), ["target"], ["node"]
    )
    matches = with_both_sets.filter(
        jaccard_similarity(col("left"), col("right"), threshold) > 0
    )
    return matches.select("node", "target")
