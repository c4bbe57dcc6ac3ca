"""Exact and near-duplicate line removal with MinHash LSH, using only DataFrame functions.

1. Compute a MinHash signature over each distinct line's character shingles and split it into bands.
2. Lines that share an LSH bucket are candidates, and the bucket's most frequent line is their
   *leader*. In a large corpus most candidates are false positives. A bitmap *sketch* of one or two
   bits per character prunes those that cannot match any other, with no false negatives.
3. Compare each remaining candidate with its leader. If their symmetric difference is small, store
   it as a delta; no other shingles are ever stored.
4. Compare candidates that do not match their leader with the leader's other candidates, computing
   exact similarity from the deltas or, failing that, the texts. This guarantees that all similar
   candidates in a bucket end up connected.
5. Find the connected components of the verified edges and keep the first line of each.

Lines and shingles are identified by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    encode,
    exists,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hiremill.llm.corpus import (
    join_annotations,
    has_word,
    let,
    index_range,
    read_documents,
    row_key,
    unpack_docs,
)
from hiremill.operators.graphs import find_component_roots
from hiremill.operators.joins import lookup, prefilter_by_join_keys
from hiremill.scratch import keeps_only_result, materialize, materialize_with_totals

# Approximate lines per tile. A task compares one tile of lines with another.
TILE_LINES = 256

_HASH_BITS = 48

# Lines are shingled as UTF-32, whose fixed width gives constant-time access to any character.
_CHAR_BYTES = 4

_PARITY_WORDS = 8

# Updating a line's MinHash values costs more than hashing a shingle, so updates are batched.
_SHINGLES_PER_ROW = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Lines match if their ``width``-character shingles reach ``percent`` Jaccard similarity.

    Two lines of similarity s become candidates with probability 1 - (1 - s**rows)**bands. By
    default that is 0.993 at the threshold and 0.9999 at 0.9. A larger corpus produces more
    false-positive candidates; increase ``rows`` and ``bands`` to reduce them.
    """

    width: int = 8
    percent: int = 80
    bands: int = 7
    rows: int = 3

    def holds(self, diff_size: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their symmetric difference size."""
        allowed = (100 - self.percent) * total_size.cast("long")
        return (100 + self.percent) * diff_size.cast("long") <= allowed


def drop_similar_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first line of each near-duplicate cluster and add an ``n_removed`` line count.

    Text is split on line feeds. Lines are ordered by ``doc_id`` (nulls last), then by position in
    the text. A line shorter than the shingle width is treated as one shingle. Lines without words
    are always kept, and null and empty texts are unchanged. Each input row produces one output row;
    rows with the same id and text count as one document and get the same result.
    """

    def rebuild_text(lines: Column) -> Column:
        kept_positions = array_except(index_range(F.size(lines)), "removed")
        return array_join(transform(kept_positions, lambda pos: lines[pos]), "\n")

    original_text = col("doc.text")
    is_unchanged = isnull("removed")
    return unpack_docs(
        join_annotations(
            docs, _find_lines_to_remove(docs, likeness).hint("shuffle_hash")
        ),
        text=when(is_unchanged, original_text).otherwise(
            let(split(original_text, "\n"), rebuild_text)
        ),
        n_removed=when(is_unchanged, 0).otherwise(F.size("removed")).cast("long"),
    )


@keeps_only_result
def _find_lines_to_remove(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the ``removed`` line positions for each ``row`` that has lines to remove."""
    lines = (
        docs.select(row_key().alias("row"), "text")
        .select("row", posexplode(split("text", "\n")).alias("place", "text"))
        .filter(has_word(col("text")))
        .withColumn("line", xxhash64("text"))
    )
    pairs = _find_candidate_pairs(lines, likeness)
    # Materialize the candidate lines so that later steps do not rescan the documents.
    lines = materialize(
        prefilter_by_join_keys(lines, _explode_pair_lines(pairs), "line")
    )
    edges = _verify_candidate_pairs(
        lines, _prune_candidate_pairs(lines, pairs, likeness), likeness
    )
    clustered = materialize(
        lookup(lines, find_component_roots(edges).toDF("line", "root"), "line").select(
            coalesce("root", "line").alias("root"), struct("row", "place").alias("at")
        )
    )
    first_occurrences = clustered.groupBy("root").agg(
        F.min("at").alias("first"), count("*").alias("places")
    )
    return (
        lookup(clustered, materialize(first_occurrences), "root", counts="places")
        .filter("at <> first")
        .groupBy("at.row")
        .agg(collect_set("at.place").alias("removed"))
    )


def _explode_pair_lines(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("leader", "line")).alias("line"))


def _lookup_line_texts(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` in the pairs with its ``text``."""
    line_ids = _explode_pair_lines(pairs)
    texts = prefilter_by_join_keys(
        lines.select("line", "text"), line_ids, "line"
    ).dropDuplicates(["line"])
    return texts.join(line_ids.distinct().hint("shuffle_hash"), "line")


def _encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32. The result is non-nullable, which avoids a null check per shingle."""
    return coalesce(encode(text, "UTF-32"), lit(b""))


def _last_shingle_start(chars: Column, likeness: SimilarityConfig) -> Column:
    """Return the 1-based byte offset of the last shingle."""
    return greatest(length(chars) - _CHAR_BYTES * likeness.width, lit(0)) + 1


def _shingle_hash(chars: Column, offset: Column, likeness: SimilarityConfig) -> Column:
    return xxhash64(chars.substr(offset, lit(_CHAR_BYTES * likeness.width)))


def _shingle_hashes(text: Column, likeness: SimilarityConfig) -> Column:
    """Return the hash of the shingle at each position in the text."""

    def hash_shingles(chars: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(chars, likeness), lit(_CHAR_BYTES)
        )
        return transform(starts, lambda offset: _shingle_hash(chars, offset, likeness))

    return let(_encode_utf32(text), hash_shingles)


def _shingle_bitmask(shingle: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), shingle.bitwiseAND(63).cast("int")
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_minhash_signatures(
    lines: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each distinct ``line`` with its occurrence count (``copies``) and band hashes.

    Uses one permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the top
    bits select a bin, and an XOR mask makes each bin sort first in turn. An empty bin takes its
    value from a nearby one, so the bins of a band are spaced far apart. Every shingle is included,
    so equal sets get equal signatures.
    """
    num_hashes = likeness.bands * likeness.rows
    chars = col("chars")
    num_bins = 1 << (num_hashes - 1).bit_length()
    last_start = col("last")
    step = lit(_CHAR_BYTES * _SHINGLES_PER_ROW)
    starts = (
        least(col("at") + _CHAR_BYTES * n, last_start) for n in range(_SHINGLES_PER_ROW)
    )
    hashes = {
        f"hash_{n}": _shingle_hash(chars, offset, likeness).bitwiseAND(
            (num_bins << _HASH_BITS) - 1
        )
        for n, offset in enumerate(starts)
    }
    bin_masks = (i * num_bins // num_hashes << _HASH_BITS for i in range(num_hashes))
    min_hashes = [
        F.min(least(*(col(h).bitwiseXOR(mask) for h in hashes))) for mask in bin_masks
    ]
    buckets = (
        xxhash64(lit(n), *min_hashes[n :: likeness.bands])
        for n in range(likeness.bands)
    )
    return (
        lines.select("line", _encode_utf32(col("text")).alias("chars"))
        .withColumn("last", _last_shingle_start(chars, likeness))
        .withColumn("at", explode(sequence(lit(1), last_start, step)))
        .withColumns(hashes)
        .groupBy("line")
        .agg(count_if(col("at") == 1).alias("copies"), array(*buckets).alias("buckets"))
    )


@keeps_only_result
def _find_candidate_pairs(lines: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return (``leader``, ``line``, ``copies``) candidates, with self-pairs for exact duplicates."""
    signatures = materialize(_compute_minhash_signatures(lines, likeness))
    entries = signatures.select("line", "copies", explode("buckets").alias("bucket"))
    leader_priority = expr(
        "shiftleft(least(copies, 1023), 53) | shiftrightunsigned(line, 11)"
    )
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(max_by("line", leader_priority).alias("leader"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    entries = prefilter_by_join_keys(entries, buckets, "bucket")
    candidates = lookup(
        entries, buckets.hint("shuffle_hash"), "bucket", how="inner", counts="lines"
    )
    return (
        candidates.filter("line <> leader")
        .select("leader", "line", "copies")
        .distinct()
        .union(signatures.filter("copies > 1").select("line", "line", "copies"))
    )


@keeps_only_result
def _prune_candidate_pairs(
    lines: DataFrame, pairs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add ``part`` and ``sketch``, dropping lines that cannot match their leader or its candidates.

    Each line is first checked against its own tile, which resolves nearly all lines in a large
    group. Only lines with no match there probe the leader's other tiles.
    """
    tiles = _build_sketch_tiles(lines, pairs.filter("leader <> line"), likeness)
    probes = (
        tiles.select(
            "leader", "parts", col("part").alias("home"), explode("lone").alias("one")
        )
        .withColumn("part", explode(index_range(col("parts"))))
        .filter("part <> home")
    )
    tile_keys = ["leader", "part"]
    num_partitions = _get_shuffle_partitions(tiles)
    target_tiles = tiles.filter("parts > 1").select(*tile_keys, "members")
    cross_tile_matches = (
        probes.repartition(num_partitions, *tile_keys)
        .join(
            target_tiles.repartition(num_partitions, *tile_keys).hint("shuffle_hash"),
            tile_keys,
        )
        .filter(_has_candidate_match(col("one"), likeness))
        .select("leader", col("home").alias("part"), "one.*")
        .dropDuplicates(["leader", "line"])
    )
    same_tile_matches = tiles.select(*tile_keys, inline("partnered"))
    return same_tile_matches.unionByName(cross_tile_matches).filter("leader <> line")


@keeps_only_result
def _build_sketch_tiles(
    lines: DataFrame, pairs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Split each ``leader`` and its candidates into ``parts`` tiles.

    ``partnered`` lists the lines with a possible match in their own tile. The unmatched lines
    (``lone``) and the full ``members`` list are populated only when the leader has multiple tiles.
    """
    group_sizes = pairs.groupBy("leader").agg((count("*") + 1).alias("n"))
    leaders = materialize(group_sizes.withColumn("parts", ceil(col("n") / TILE_LINES)))
    members = lookup(pairs, leaders, "leader", how="inner", counts="n").unionByName(
        leaders.selectExpr("*", "leader AS line", "1L AS copies")
    )
    match_flags = transform(
        "members", lambda member: _has_candidate_match(member, likeness)
    )
    has_match = col("found")
    is_split = col("parts") > 1
    return (
        members.join(_compute_bitmap_sketches(lines, pairs, likeness), "line")
        .withColumn("part", pmod("line", "parts"))
        .repartition(_get_shuffle_partitions(pairs), "leader", "part")
        .groupBy("leader", "part", "parts")
        .agg(collect_list(struct("line", "copies", "sketch")).alias("members"))
        .withColumn("found", explode(array(match_flags)))
        .select(
            *("leader", "part", "parts"),
            F.filter("members", lambda _, i: has_match[i]).alias("partnered"),
            when(is_split, F.filter("members", lambda _, i: ~has_match[i])).alias(
                "lone"
            ),
            when(is_split, col("members")).alias("members"),
        )
    )


def _compute_bitmap_sketches(
    lines: DataFrame, pairs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build a bitmap ``sketch`` for each ``line`` in the pairs, setting one bit per shingle.

    The number of ``words`` is a power of two, with at least one bit per shingle position.
    ``fewest`` and ``most`` are lower and upper bounds on the line's distinct shingle count.
    """
    chars = col("chars")
    pos = col("at")
    num_words = col("count")
    shingle_hash = col("hash")
    # Negative positions set no bits. They are padding to ensure that every word gets a row.
    word_index = (
        when(pos < 0, pos)
        .otherwise(shiftright(shingle_hash, 6))
        .bitwiseAND(num_words - 1)
    )
    sketch = struct(
        F.sum(bit_count("bits")).alias("fewest"),
        col("most"),
        sort_array(collect_list(struct("word", "bits")))["bits"].alias("words"),
    )
    return materialize(
        _lookup_line_texts(lines, pairs)
        .select("line", _encode_utf32(col("text")).alias("chars"))
        .withColumn(
            "most", (_last_shingle_start(chars, likeness) / _CHAR_BYTES).cast("int") + 1
        )
        .withColumn("count", expr("shiftleft(1, length(bin(shiftright(most, 6))))"))
        .withColumn("at", explode(sequence(-num_words, col("most") - 1)))
        .withColumn("hash", _shingle_hash(chars, pos * _CHAR_BYTES + 1, likeness))
        .groupBy("line", "most", word_index.alias("word"))
        .agg(
            bit_or(when(pos < 0, 0).otherwise(_shingle_bitmask(shingle_hash))).alias(
                "bits"
            )
        )
        .groupBy("line", "most")
        .agg(sketch.alias("sketch"))
        .drop("most")
    )


def _may_be_similar(a: Column, b: Column, likeness: SimilarityConfig) -> Column:
    """Return false only if two sketches prove their lines are below the similarity threshold.

    Each differing bit implies a shingle found in only one line. A bitmap twice as long as the other
    has its halves ORed together first; beyond that ratio, only the size bounds are checked.
    """
    lengths = F.size(a["words"]), F.size(b["words"])
    min_length = least(*lengths)

    def fold_word(words: Column, i: Column) -> Column:
        return words[i].bitwiseOR(words[i + F.size(words) - min_length])

    def add_differing_bits(acc: Column, i: Column) -> Column:
        return acc + bit_count(
            fold_word(a["words"], i).bitwiseXOR(fold_word(b["words"], i))
        )

    max_lower_bound = greatest(a["fewest"], b["fewest"])
    min_upper_bound = least(a["most"], b["most"])
    hamming_distance = aggregate(index_range(min_length), lit(0), add_differing_bits)
    return (
        when(
            likeness.percent * max_lower_bound.cast("long")
            > 100 * min_upper_bound.cast("long"),
            False,
        )
        .when(greatest(*lengths) > 2 * min_length, True)
        .otherwise(likeness.holds(hamming_distance, a["most"] + b["most"]))
    )


def _has_candidate_match(member: Column, likeness: SimilarityConfig) -> Column:
    """Check whether any of the tile's other ``members`` may be similar to ``member``."""

    def is_candidate(other: Column) -> Column:
        return (other["line"] != member["line"]) & _may_be_similar(
            member["sketch"], other["sketch"], likeness
        )

    return exists("members", is_candidate)


def _join_leader_shingles(
    lines: DataFrame, pairs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Join each pair to its line's ``text`` and its leader's distinct shingles (``led``).

    Leaders are shingled once per tile, after the shuffle, to avoid shuffling shingle arrays.
    """
    texts = materialize(_lookup_line_texts(lines, pairs))
    tile_keys = ["leader", "part"]
    num_partitions = _get_shuffle_partitions(pairs)
    leaders = (
        pairs.select(*tile_keys)
        .distinct()
        .join(texts.toDF("leader", "text"), "leader")
        .repartition(num_partitions, *tile_keys)
        .select(
            *tile_keys,
            array_distinct(_shingle_hashes(col("text"), likeness)).alias("led"),
        )
    )
    return (
        pairs.join(texts, "line")
        .repartition(num_partitions, *tile_keys)
        .join(leaders.hint("merge"), tile_keys)
    )


def _verify_candidate_pairs(
    lines: DataFrame, pairs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return an edge list connecting all similar lines among each leader's candidates."""
    num_added = F.size("gained")
    num_removed = F.size("lost")
    size = F.size("led") + num_added - num_removed
    has_small_delta = num_added + num_removed <= col("sketch.most") / 2
    compared = (
        _join_leader_shingles(lines, pairs, likeness)
        .withColumn("own", _shingle_hashes(col("text"), likeness))
        .withColumns(
            {"gained": array_except("own", "led"), "lost": array_except("led", "own")}
        )
        .select(
            *("leader", "line", "copies", "text"),
            col("sketch")
            .withField("fewest", size)
            .withField("most", size)
            .alias("sketch"),
            size.alias("size"),
            when(has_small_delta, concat("gained", "lost")).alias("delta"),
            likeness.holds(
                num_added + num_removed, 2 * size - num_added + num_removed
            ).alias("near"),
        )
    )
    members, totals = materialize_with_totals(
        compared, strays=expr("count_if(NOT near)")
    )
    leader_edges = members.filter("near").select("leader", "line")
    if not totals["strays"]:
        return leader_edges
    return leader_edges.union(_link_rings(_assign_rings(members, likeness), likeness))


def _parity_bitmap(delta: Column) -> Column:
    """Build a parity bitmap by flipping one bit for each shingle in the delta."""

    def build_word(index: int) -> Column:
        word_hashes = F.filter(
            delta, lambda h: h.bitwiseAND((_PARITY_WORDS - 1) << 6) == index << 6
        )
        return aggregate(
            word_hashes,
            lit(0).cast("long"),
            lambda acc, h: acc.bitwiseXOR(_shingle_bitmask(h)),
        )

    return array(*map(build_word, range(_PARITY_WORDS)))


def _is_similar(a: Column, b: Column, likeness: SimilarityConfig) -> Column:
    """Check the exact similarity of two lines using their deltas from a shared leader.

    The symmetric difference of the lines equals that of their deltas. The Hamming distance between
    their parity bitmaps is a cheap lower bound on its size. A line far from its leader has no
    ``delta``, so it is compared by sketch and then by text.
    """
    total_size = a["size"] + b["size"]
    delta_size_a = F.size(a["delta"])
    delta_size_b = F.size(b["delta"])
    diff_size = (
        delta_size_a
        + delta_size_b
        - 2 * F.size(array_intersect(a["delta"], b["delta"]))
    )
    parity_diffs = (
        a["parities"][n].bitwiseXOR(b["parities"][n]) for n in range(_PARITY_WORDS)
    )
    min_diff_size = greatest(
        F.abs(delta_size_a - delta_size_b),
        F.abs(a["size"] - b["size"]),
        sum(map(bit_count, parity_diffs)),
    )
    overlap = F.size(
        array_intersect(
            *(_shingle_hashes(member["text"], likeness) for member in (a, b))
        )
    )
    is_candidate = _may_be_similar(a["sketch"], b["sketch"], likeness)
    text_match = when(
        is_candidate, likeness.holds(total_size - 2 * overlap, total_size)
    )
    delta_match = when(
        likeness.holds(min_diff_size, total_size), likeness.holds(diff_size, total_size)
    )
    return when(a["delta"].isNull() | b["delta"].isNull(), text_match).otherwise(
        delta_match
    )


def _assign_rings(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each ``member`` to a subcluster (``ring``) with a representative (``centre``).

    Ring 0 matches the leader. Ring 1 matches the secondary leader, the most frequent line outside
    ring 0. Ring 2 holds the rest and has no centre. Leaders with a single member, or whose members
    are all in ring 0, need no further comparisons and are excluded.
    """

    def with_parities(member: Column) -> Column:
        return member.withField("parities", _parity_bitmap(member["delta"]))

    member = struct("copies", "line", "size", "delta", "text", "sketch")
    matches_leader = col("near")
    secondary_leaders = materialize(
        members.filter(~matches_leader)
        .groupBy("leader")
        .agg(F.max(member).alias("deputy"))
        .join(
            members.groupBy("leader").agg(expr("count(*) n")).filter("n > 1"), "leader"
        )
        .withColumn("deputy", with_parities(col("deputy")))
    )
    members = prefilter_by_join_keys(members, secondary_leaders, "leader")
    matches_secondary = _is_similar(col("member"), col("deputy"), likeness)
    return materialize(
        lookup(members, secondary_leaders, "leader", how="inner", counts="n")
        .withColumn("member", with_parities(member))
        .withColumn(
            "ring", when(matches_leader, 0).when(matches_secondary, 1).otherwise(2)
        )
        .selectExpr(
            "leader",
            "member",
            "ring",
            "get(array(leader, deputy.line), ring) AS centre",
        )
    )


def _link_rings(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build edges for the members that do not match their leader.

    Each is linked to its own centre and to the centre of any lower ring in which it has a match.
    Ring 2 is also compared pairwise. A ring with a centre is already connected, so the search stops
    at the first matching member.
    """
    tile_counts = (
        ceil(count_if(col("ring") == ring) / TILE_LINES) for ring in range(3)
    )
    group_sizes = members.groupBy("leader").agg(
        array(*tile_counts).alias("parts"), expr("count(*) n")
    )
    members_with_sizes = lookup(
        members, materialize(group_sizes), "leader", how="inner", counts="n"
    )
    own_part = struct("ring", expr("pmod(member.line, parts[ring]) AS part"))
    other_part = struct("other_ring", "other_part")
    num_partitions = _get_shuffle_partitions(members)

    def replicate_to_tiles(ring_filter: str) -> DataFrame:
        replicated = members_with_sizes.withColumn(
            "other_ring", explode(expr(f"filter(array(0, 1, 2), {ring_filter})"))
        )
        return replicated.withColumn(
            "other_part", explode(index_range(expr("parts[other_ring]")))
        )

    def join_tiles(
        left: DataFrame, right: DataFrame, how: str, condition: Column
    ) -> DataFrame:
        left = left.withColumn("tile", xxhash64("leader", own_part, other_part))
        right = right.select(xxhash64("leader", other_part, own_part), "member").toDF(
            "at", "met"
        )
        is_match = when(condition, _is_similar(col("member"), col("met"), likeness))
        # Tiles are bounded in size but CPU-heavy, so Spark must not split or coalesce them.
        left = left.repartition(num_partitions, "tile")
        right = right.repartition(num_partitions, "at")
        return left.join(right, expr("tile = at") & is_match, how)

    centres = (
        members.dropna().selectExpr("leader", "ring AS other_ring", "centre").distinct()
    )
    cross_ring_matches = join_tiles(
        replicate_to_tiles("r -> r < ring"),
        replicate_to_tiles("r -> r > ring"),
        "left_semi",
        lit(True),
    )
    last_ring = replicate_to_tiles("r -> r = 2 AND ring = 2")
    last_ring_edges = join_tiles(
        last_ring, last_ring, "inner", expr("member.line < met.line")
    )
    cross_ring_edges = cross_ring_matches.drop("centre").join(
        centres, ["leader", "other_ring"]
    )
    return (
        members.filter("ring = 1")
        .select("centre", "member.line")
        .union(cross_ring_edges.select("centre", "member.line"))
        .union(last_ring_edges.select("met.line", "member.line"))
    )


def line_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without lines at least 80% similar to an earlier line."""
    return drop_similar_lines(read_documents(spark, folder).select("doc_id", "text"))
