"""Remove near-duplicate lines with an exact set-similarity join.

Implements PPJoin (Xiao et al., 2008) with a bitmap filter (Sandes et al., 2020), using only
built-in Spark functions. When tokens are sorted rarest first, sufficiently similar sets share a
token in their prefixes, so only the prefixes are joined. The filters produce no false negatives,
and every match is verified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgauge.functions import with_pushdown_barrier, named_columns
from hopgauge.llm.documents import (
    as_fraction,
    broadcast_if_small,
    select_keyed_text,
    pack_documents,
    checkpoint_to_parquet,
)
from hopgauge.operators.lookups import never_broadcast
from hopgauge.session import cached

# Tokens are bucketed by this many leading hash bits, so the count table is 1 MB for any corpus.
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
_BUCKET = f"shiftrightunsigned(hash, {64 - _BUCKET_BITS})"
# Size Spark's fast hash map to fit every bucket, so the aggregation stays on the fast path.
_COUNT_SETTINGS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_BUCKET_BITS + 1)
}
_SIGNATURE_COLUMNS = ["size", "bits", "upper_bits"]
# Sets with at least this many tokens use a 128-bit bitmap; smaller sets use 64 bits.
_WIDE_BITMAP_MIN_TOKENS = 64
# Caps the broadcast at 40 MB: each line number takes 4 bytes, and a document key counts as 20 values.
_MAX_BROADCAST_VALUES = 10_000_000
_ROW_OVERHEAD_VALUES = 20


@dataclass(frozen=True)
class _JaccardFilters:
    """Builds SQL filters on token sets ``a`` and ``b`` for a Jaccard threshold of ``p / q``."""

    p: int
    q: int

    def prefix_length(self, size: str) -> str:
        return f"int({size} * {self.q - self.p}L div {self.q}) + 1"

    def reached_with(self, overlap: str) -> str:
        return f"({overlap}) * {self.p + self.q}L >= (a.size + b.size) * {self.p}L"

    def positions_for(self, size: str, other_size: str) -> str:
        """Return SQL for the prefix length passing the positional filter against ``other_size``."""
        return f"int(({size} * {self.q}L - {other_size} * {self.p}L) div {self.p + self.q}) + 1"

    def filters(self) -> str:
        """Return a predicate for whether sets whose first common token is at ``position`` can match.

        The first condition is a prefilter implied by the others. It is cheap and rejects nearly
        every pair, because it uses all 128 bits whenever every set of a compatible size has them.
        """
        upper_xor = "a.upper_bits ^ b.upper_bits"
        hamming_64 = "bit_count(a.bits ^ b.bits)"
        hamming_128 = (
            f"bit_count({upper_xor}) + bit_count(a.bits ^ b.bits ^ {upper_xor})"
        )
        all_wide = f"a.size > {(_WIDE_BITMAP_MIN_TOKENS - 1) * self.q // self.p}"
        max_distance = f"a.size * {self.q - self.p}L div {self.p}"
        prefilter = f"IF({all_wide}, {hamming_128}, {hamming_64}) <= {max_distance}"
        length_filter = (
            f"least(a.size, b.size) * {self.q}L >= greatest(a.size, b.size) * {self.p}L"
        )
        positional_filter = self.reached_with(
            "least(a.size - a.position, b.size - b.position)"
        )
        distance = f"IF(least(a.size, b.size) >= {_WIDE_BITMAP_MIN_TOKENS}, {hamming_128}, {hamming_64})"
        bitmap_filter = (
            f"{distance} * {self.p + self.q}L <= (a.size + b.size) * {self.q - self.p}L"
        )
        return f"{prefilter} AND {length_filter} AND {positional_filter} AND {bitmap_filter}"


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, keep_emptied: bool = True
) -> DataFrame:
    """Return ``docs`` with only blank lines and the lines selected by ``find_lines_to_keep``.

    Retained lines keep their original order and text. Adds ``n_lines`` (the count before removal)
    and ``n_removed``, overwriting existing columns with those names. A null text stays null and has
    zero lines. Rows that lose all their tokens are dropped unless ``keep_emptied`` is set.
    Duplicate rows all get the same result.
    """
    kept_lines = checkpoint_to_parquet(
        _collect_by_document(find_lines_to_keep(docs, threshold), "line_no")
    )
    n_values = kept_lines.selectExpr(
        f"coalesce(sum(size(own) + {_ROW_OVERHEAD_VALUES}), 0)"
    ).first()[0]
    join_strategy = "broadcast" if n_values <= _MAX_BROADCAST_VALUES else "shuffle_hash"
    joined_df = pack_documents(docs).join(
        kept_lines.hint(join_strategy), "doc_key", "left"
    )
    if not keep_emptied:
        joined_df = joined_df.filter(
            r"own IS NOT NULL OR coalesce(doc.text, '') NOT RLIKE '[^ \t\r\n]'"
        )

    is_blank = r"trim(LEADING ' \t\r' FROM lines[i]) = ''"
    blank_indices = f"filter(sequence(0, array_size(lines) - 1), i -> {is_blank})"
    kept_indices = f"sort_array(coalesce(own, array()) || {blank_indices})"
    result = r"""struct(
        array_join(transform(kept, i -> lines[i]), '\n') AS text,
        coalesce(array_size(lines), 0) AS n_lines,
        coalesce(array_size(lines) - array_size(kept), 0) AS n_removed)"""
    cleaned = _let(
        "lines", r"split(doc.text, '\n')", _let("kept", kept_indices, result)
    )
    doc = F.col("doc")
    for name in ("text", "n_lines", "n_removed"):
        doc = doc.withField(name, F.col("cleaned")[name])
    return (
        joined_df.selectExpr("doc", f"{cleaned} AS cleaned")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _collect_by_document(lines: DataFrame, item_expr: str) -> DataFrame:
    """Collect ``item_expr`` into an array column ``own`` for each ``doc_key``.

    The key is flattened because flat keys sort much faster than structs. A document's lines are
    spread across partitions, so partial aggregation before the shuffle would not help.
    """
    return (
        lines.selectExpr("doc_key.*", f"{item_expr} AS item")
        .repartition("text_hash", "doc_id")
        .groupBy("text_hash", "doc_id")
        .agg(*named_columns(own="collect_list(item)"))
        .selectExpr("struct(doc_id, text_hash) AS doc_key", "own")
    )


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name`` in ``body`` and its lambdas, evaluating it once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def find_lines_to_keep(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the ``doc_key`` and zero-based ``line_no`` of non-blank lines with no earlier match.

    Text is split into lines on line feeds, and into tokens on spaces, tabs and carriage returns.
    Tokens are lowercased and compared by hash. Two lines match if the Jaccard similarity of their
    token sets is at least ``threshold``. Lines are ordered by document key and then line number.
    An earlier line counts as a match even if it is itself a duplicate.
    """
    jaccard = _JaccardFilters(*as_fraction(threshold))
    texts = select_keyed_text(docs)
    lines = texts.selectExpr(
        "doc_key", f"posexplode({_split_normalized_lines('text')}) AS (line_no, line)"
    )
    with cached(
        lines.selectExpr(
            "doc_key", "line_no", f"{_hash_distinct_tokens('line')} AS hashes"
        )
    ) as lines:
        token_sets = checkpoint_to_parquet(_deduplicate_token_sets(lines, jaccard))
    candidates = checkpoint_to_parquet(_find_candidate_sets(token_sets, jaccard))
    duplicates = _find_near_duplicate_sets(
        candidates,
        checkpoint_to_parquet(_fetch_full_token_sets(candidates, texts)),
        jaccard,
    )
    return token_sets.join(
        broadcast_if_small(duplicates), "set_id", "left_anti"
    ).select("place.*")


def _split_normalized_lines(text: str) -> str:
    # Check for tabs and carriage returns first, since contains() is cheaper than replace().
    has_tab_or_cr = rf"contains({text}, '\t') OR contains({text}, '\r')"
    normalized = rf"replace(replace({text}, '\t', ' '), '\r', ' ')"
    return rf"split(IF({has_tab_or_cr}, {normalized}, {text}), '\n')"


def _hash_distinct_tokens(normalized_line: str) -> str:
    hashes = f"transform(split(lower({normalized_line}), ' '), word -> xxhash64(word))"
    return f"array_except({hashes}, array(xxhash64('')))"


def _count_tokens_by_bucket(lines: DataFrame) -> DataFrame:
    """Return every bucket's ``id`` and the ``count`` of token ``hashes`` that fall into it.

    Each partition packs four 32-bit counters per row so that its hash table fits in the CPU cache.
    """
    packed_sums = (
        f"sum(shiftleft((id & 1) ^ {flip}, int(id & 2) * 16))" for flip in (1, 0)
    )
    counters = (
        "even & 4294967295, odd & 4294967295, shiftright(even, 32), shiftright(odd, 32)"
    )
    return (
        lines.selectExpr("explode(hashes) AS hash")
        .selectExpr(f"spark_partition_id() * {_N_BUCKETS}L + {_BUCKET} AS id")
        .groupBy(*named_columns(four="shiftright(id, 2)"))
        .agg(*map(F.expr, packed_sums))
        .toDF("four", "even", "odd")
        .selectExpr("four", f"posexplode(array({counters})) AS (slot, count)")
        .selectExpr(f"(four * 4 + slot) % {_N_BUCKETS} AS id", "count")
        .union(lines.sparkSession.range(_N_BUCKETS).selectExpr("id", "0L"))
        .groupBy("id")
        .agg(*named_columns(count="sum(count)"))
    )


def _build_frequency_rank_masks(lines: DataFrame) -> Column:
    """Build per-bucket XOR masks that replace a hash's leading bits with its bucket's frequency rank.

    Masked hashes stay distinct and sort by ascending frequency. Hashes are signed, so ranks are too.
    """
    sorted_by_count = f"sort_array(collect_list(count * {_N_BUCKETS} + id))"
    ranks = f"transform({sorted_by_count}, (entry, rank) -> entry % {_N_BUCKETS} * {_N_BUCKETS} + rank)"
    mask = f"shiftleft((entry - {_N_BUCKETS // 2}) ^ bucket, {64 - _BUCKET_BITS})"
    masks = f"transform(sort_array({ranks}), (entry, bucket) -> {mask})"
    # Checkpoint the counts because Spark will not inline a subquery that depends on partition IDs.
    return (
        checkpoint_to_parquet(_count_tokens_by_bucket(lines), _COUNT_SETTINGS)
        .selectExpr(masks)
        .scalar()
    )


def sort_tokens_by_frequency(lines: DataFrame) -> DataFrame:
    """Replace ``hashes`` with ``tokens``: one sort key per hash, in ascending frequency order."""
    sort_key = f"hash ^ coalesce(masks[{_BUCKET}], 0L)"
    sorted_tokens = f"sort_array(transform(hashes, hash -> {sort_key})) AS ordered"
    other_columns = lines.drop("hashes").columns
    # ``masks`` is referenced only once, so Spark inlines it instead of copying it into each row.
    return (
        lines.withColumn("masks", _build_frequency_rank_masks(lines))
        .selectExpr(*other_columns, sorted_tokens)
        .selectExpr(*other_columns, with_pushdown_barrier(tokens="ordered"))
    )


def _deduplicate_token_sets(lines: DataFrame, jaccard: _JaccardFilters) -> DataFrame:
    """Return one row per distinct token set: its signature, prefix and first occurrence (``place``)."""
    prefix_tokens = f"slice(tokens, 1, {jaccard.prefix_length('size(tokens)')})"
    set_columns = named_columns(
        digest="xxhash64(tokens)",
        size="size(tokens)",
        bits=_build_bitmap(range(128)),
        upper_bits=f"IF(size(tokens) >= {_WIDE_BITMAP_MIN_TOKENS}, {_build_bitmap(range(64, 128))}, 0L)",
        # A 32-bit hash is enough for the join key, since a collision only adds a candidate.
        prefix="transform(rarest, token -> hash(token))",
    )
    row_number = f"row_number() OVER (PARTITION BY digest, {', '.join(_SIGNATURE_COLUMNS)} ORDER BY place)"
    return (
        sort_tokens_by_frequency(lines.filter("size(hashes) > 0"))
        .selectExpr("*", with_pushdown_barrier(rarest=prefix_tokens))
        .select(*named_columns(place="struct(doc_key, line_no)"), *set_columns)
        .withColumn("copy_no", F.expr(row_number))
        .filter("copy_no = 1")
        .selectExpr(
            "* EXCEPT (digest, copy_no)", "monotonically_increasing_id() AS set_id"
        )
    )


def _build_bitmap(slots: range) -> str:
    """Return SQL for an XOR bitmap of the tokens that fall into ``slots``.

    Each token maps to one of 128 slots and toggles bit ``slot % 64``. The Hamming distance between
    two bitmaps is therefore a lower bound on the number of tokens in which the sets differ.
    """
    bit_masks = ", ".join(
        f"shiftleft({int(slot in slots)}L, {slot % 64})" for slot in range(128)
    )
    return f"aggregate(tokens, 0L, (bits, token) -> bits ^ array({bit_masks})[token & 127])"


def _postings(
    token_sets: DataFrame, jaccard: _JaccardFilters, *columns: str
) -> DataFrame:
    """Return one posting per prefix token and power-of-two size class, hashed into ``key``.

    A pair is joined in the size class of the larger set. In classes above its own, a set is indexed
    only by the few tokens that pass the length and positional filters against the class's minimum
    size.
    """
    # The checkpointed values are never null. Making them non-nullable avoids null checks per pair.
    non_null_columns = {
        name: f"coalesce(`{name}`, 0)"
        for name in (*_SIGNATURE_COLUMNS, *columns, "set_id")
    }
    max_match_size = f"size * {jaccard.q}L div {jaccard.p}"
    size_classes = f"sequence(length(bin(size)), length(bin({max_match_size})))"
    class_min_size = "shiftleft(1L, size_class - 1)"
    truncated_prefix = (
        f"slice(prefix, 1, {jaccard.positions_for('size', class_min_size)})"
    )
    tokens = f"IF(size < {class_min_size}, {truncated_prefix}, prefix)"
    return (
        token_sets.selectExpr("*", f"explode({size_classes}) AS size_class")
        .selectExpr("*", f"posexplode({tokens}) AS (position, token)")
        .select(
            *named_columns(**non_null_columns, key="hash(token, size_class)"),
            "position",
        )
    )


def _find_candidate_sets(token_sets: DataFrame, jaccard: _JaccardFilters) -> DataFrame:
    """Return the sets that pass the filters against at least one other set.

    A semi-join avoids materializing the pairs. The added ``order`` column increases with ``place``
    and is much cheaper to shuffle and compare.
    """
    postings = never_broadcast(_postings(token_sets, jaccard))
    join_condition = F.expr(
        f"a.key = b.key AND {jaccard.filters()} AND a.set_id <> b.set_id"
    )
    matched_postings = postings.alias("a").join(
        postings.alias("b"), join_condition, "left_semi"
    )
    return (
        token_sets.join(
            broadcast_if_small(matched_postings.select("set_id").distinct()),
            "set_id",
            "left_semi",
        )
        .orderBy("place.doc_key.doc_id", "place.doc_key.text_hash", "place.line_no")
        .withColumn("order", F.monotonically_increasing_id())
    )


def _fetch_full_token_sets(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the full ``tokens`` array for each candidate ``set_id``."""
    line_refs = _collect_by_document(
        candidates.select("set_id", "place.*"), "struct(set_id, line_no)"
    )
    line_lookup = (
        "transform(own, one -> struct(one.set_id, lines[one.line_no] AS line))"
    )
    lines = _let("lines", _split_normalized_lines("text"), line_lookup)
    return (
        texts.join(broadcast_if_small(line_refs, candidates.count()), "doc_key")
        .selectExpr(f"inline({lines}) AS (set_id, line)")
        .distinct()
        .selectExpr("set_id", f"{_hash_distinct_tokens('line')} AS tokens")
    )


def _find_near_duplicate_sets(
    candidates: DataFrame, full_sets: DataFrame, jaccard: _JaccardFilters
) -> DataFrame:
    """Return the ``set_id`` of each candidate that matches an earlier one.

    One match is enough to mark a duplicate, so the first pass compares each set only with the
    earliest set for each prefix token. This resolves large clusters of near-duplicates without an
    all-pairs comparison. The second pass compares the remaining sets with all earlier sets that
    share a prefix token.
    """
    postings = _postings(candidates, jaccard, "order")
    earliest_aggs = (
        F.min_by(name, "order").alias(name) for name in postings.drop("key").columns
    )
    matched = checkpoint_to_parquet(
        _verify_candidates(
            postings, postings.groupBy("key").agg(*earliest_aggs), full_sets, jaccard
        )
    )
    unmatched_postings = _postings(
        candidates.join(matched, "set_id", "left_anti"), jaccard, "order"
    )
    return matched.union(
        _verify_candidates(unmatched_postings, postings, full_sets, jaccard)
    )


def _verify_candidates(
    probe_postings: DataFrame,
    index_postings: DataFrame,
    full_sets: DataFrame,
    jaccard: _JaccardFilters,
) -> DataFrame:
    """Return the IDs of probe sets whose exact similarity to an earlier indexed set meets the threshold."""
    join_condition = F.expr(
        f"a.key = b.key AND {jaccard.filters()} AND b.order < a.order"
    )
    tokens = never_broadcast(full_sets.selectExpr("*", "size(tokens) AS size"))
    return (
        probe_postings.alias("a")
        .join(never_broadcast(index_postings).alias("b"), join_condition)
        .selectExpr("a.set_id AS later", "b.set_id AS earlier")
        .distinct()
        .join(tokens.alias("a"), F.expr("later = a.set_id"))
        .join(tokens.alias("b"), F.expr("earlier = b.set_id"))
        .filter(jaccard.reached_with("size(array_intersect(a.tokens, b.tokens))"))
        .select("a.set_id")
        .distinct()
    )
