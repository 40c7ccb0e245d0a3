"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

An item's signature is its ``k`` smallest shingle hashes. A document's sketch is all its hashes up
to a cutoff, so it grows with the document and a short item is still detected in a long text
(Koslicki and Zabeti, "Improving MinHash via the Containment Index", 2019). As in Zhu et al., "LSH
Ensemble" (VLDB 2016), items are partitioned by size and each partition is tuned by its upper bound:
``k`` exceeds the number of shingles a match may be missing, so there are no false negatives.
Candidates are then verified against the actual shingles. Only Spark built-in functions are used.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_zip,
    ceil,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from keytide.llm.documents import (
    broadcast_if_small,
    select_texts_with_id,
    text_or_empty,
    exclude_doc_ids,
)
from keytide.llm.groups import with_group_aggregates
from keytide.operators.aggregates import count_records
from keytide.scratch import ScratchSpace

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A contained item matches at least this many signature hashes; an incidental overlap rarely does.
_EXTRA_SIGNATURE_HASHES = 3
# A shingle found in more items than this is boilerplate, such as "which of the following is".
_MAX_ITEMS_PER_SHINGLE = 8


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    scratch: ScratchSpace,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for pairs at or above ``threshold``.

    ``items`` must have ``item_id`` and ``text`` columns. Containment is the fraction of an item's
    distinct shingles found in the document, ignoring case, punctuation and whitespace. Null texts
    and texts shorter than one shingle never match. Each pair is returned once, even if the input
    has duplicate rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_texts_with_id(docs)
    item_words = items.select("item_id", text_or_empty()).select(
        "item_id", _extract_words()
    )
    item_words = item_words.withColumn("wording", sha2(concat_ws(" ", "words"), 256))
    shingle_sets = scratch.keep(
        _build_shingle_sets(item_words, shingle_words, threshold)
    )
    signatures = scratch.keep(_build_signatures(shingle_sets, threshold))

    candidates = scratch.keep(_find_candidates(texts, signatures, shingle_words))
    verified = _verify_candidates(candidates, texts, shingle_sets, shingle_words)
    matches = verified.join(item_words.select("wording", "item_id"), "wording")
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is flagged by ``find_contamination``."""
    with ScratchSpace(docs.sparkSession) as scratch:
        matches = find_contamination(
            docs, items, scratch, shingle_words=shingle_words, threshold=threshold
        )
        return exclude_doc_ids(docs, matches)


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")


def _build_shingles(width: int) -> Column:
    """Return an array with one struct per ``width``-word shingle of the ``words`` column."""
    count = greatest(F.size("words") - width + 1, lit(0))
    return arrays_zip(
        *(F.slice("words", i + 1, count).alias(f"w{i}") for i in range(width))
    )


def _shingle_to_string(shingle: Column, width: int) -> Column:
    return concat_ws(" ", *(shingle[f"w{i}"] for i in range(width)))


def _min_overlap(size: Column, threshold: float) -> Column:
    return ceil(size * lit(Decimal(str(threshold)))).cast("int")


def _build_shingle_sets(
    item_words: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Compute the shingles, minimum overlap and size partition of each distinct normalized item."""
    shingles = array_distinct(
        transform(_build_shingles(width), lambda s: _shingle_to_string(s, width))
    )
    shingle_sets = item_words.dropDuplicates(["wording"]).select(
        "wording", shingles.alias("shingles")
    )
    size = F.size("shingles")
    return shingle_sets.filter(size > 0).withColumns(
        {
            "needed": _min_overlap(size, threshold),
            "size_bound": F.pow(lit(2), ceil(log2(size))).cast("bigint"),
        }
    )


def _build_signatures(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per signature ``hash``, with the minimum ``hits`` a candidate must have.

    Boilerplate shingles sort last so that they do not cause a many-to-many join explosion.
    """
    max_missing = (F.size("shingles") - col("needed")).alias("lacking")
    hashes = explode(transform("shingles", lambda shingle: xxhash64(shingle))).alias(
        "hash"
    )
    hashed = shingle_sets.select("wording", "size_bound", "needed", max_missing, hashes)
    with_counts = with_group_aggregates(
        hashed, ["hash"], "wording", {"items": count_records()}
    )
    sort_key = struct(col("items") > _MAX_ITEMS_PER_SHINGLE, "hash")
    length = (
        col("size_bound")
        - _min_overlap(col("size_bound"), threshold)
        + _EXTRA_SIGNATURE_HASHES
    )
    signatures = with_counts.groupBy("wording", "size_bound", "needed", "lacking").agg(
        F.slice(sort_array(collect_set(sort_key))["hash"], 1, length).alias("hashes")
    )
    min_hits = (F.size("hashes") - col("lacking")).alias("hits")
    return signatures.select(
        "wording", "size_bound", "needed", min_hits, explode("hashes").alias("hash")
    )


def _find_candidates(texts: DataFrame, signatures: DataFrame, width: int) -> DataFrame:
    """Return the (``doc_id``, ``wording``) pairs that match on enough signature hashes."""
    # Safe to collect: one row per power of two.
    partitions = signatures.groupBy("size_bound").agg(
        F.min("needed"), F.max("hash"), F.count("*")
    )
    partitions = partitions.toDF("size_bound", "needed", "ceiling", "hashes").collect()
    # Sketch each document up to the highest cutoff of the partitions it is long enough to match.
    size = F.size("words") - width + 1
    cutoffs = [when(size >= part.needed, lit(part.ceiling)) for part in partitions]
    max_hash = array_max(array(*cutoffs).cast("array<bigint>"))

    words = texts.select("doc_id", _extract_words())
    with_cutoff = words.select(
        "doc_id", "words", size.alias("size"), max_hash.alias("ceiling")
    )
    shingles = with_cutoff.select(
        "doc_id", "size", "ceiling", explode(_build_shingles(width)).alias("words")
    )
    hashed = shingles.withColumn(
        "hash", xxhash64(_shingle_to_string(col("words"), width))
    )
    sketches = hashed.filter("hash <= ceiling").select("doc_id", "size", "hash")

    index = broadcast_if_small(signatures, 12 * sum(part.hashes for part in partitions))
    matches = sketches.join(index, "hash").filter("size >= needed")
    candidates = (
        matches.groupBy("doc_id", "wording", "hits").count().filter("count >= hits")
    )
    return candidates.select("doc_id", "wording")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, shingle_sets: DataFrame, width: int
) -> DataFrame:
    """Return the candidates that meet the minimum overlap, with their exact ``containment``.

    The join is on individual shingles, so a document containing a whole benchmark is read only once.
    """
    size = F.size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    item_shingles = shingle_sets.select("wording", "needed", size, shingle)
    (estimated_values,) = item_shingles.selectExpr(
        "sum(octet_length(shingle) DIV 8 + 16)"
    ).first()
    item_shingles = broadcast_if_small(item_shingles, estimated_values or 0)

    candidate_ids = broadcast_if_small(candidates.select("doc_id"), candidates.count())
    candidate_docs = texts.join(candidate_ids, "doc_id", "left_semi").select(
        "doc_id", _extract_words()
    )
    exploded = candidate_docs.select(
        "doc_id", explode(_build_shingles(width)).alias("run")
    )
    doc_shingles = exploded.select(
        "doc_id", _shingle_to_string(col("run"), width).alias("shingle")
    )
    doc_shingles = doc_shingles.join(item_shingles, "shingle", "left_semi")

    overlap = candidates.join(item_shingles, "wording").join(
        doc_shingles, ["doc_id", "shingle"], "left_semi"
    )
    verified = (
        overlap.groupBy("doc_id", "wording", "needed", "size")
        .count()
        .filter("count >= needed")
    )
    return verified.selectExpr("doc_id", "wording", "count / size AS containment")
