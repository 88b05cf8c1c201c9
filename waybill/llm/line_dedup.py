"""Line-level exact and near-duplicate removal across a corpus.

Two lines are within k word edits only if deleting at most k words from each yields the same
variant (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Each deletion variant
is hashed into a join key, and the resulting candidate pairs are verified by edit distance. Three
optimizations reduce the cost without losing matches:

* Exact duplicates are first reduced to their first occurrence.
* A pigeonhole filter skips variant generation for lines that cannot have a match.
* Each line is joined only to the earliest line with the same variant, not to all of them.

All logic uses native Spark expressions. Hot keys are aggregated before the shuffle, and both sides
of a join on such keys are materialized first so that Spark can split skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    getbit,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from waybill.llm.columns import (
    WORD_PATTERN,
    hint_shuffle_hash,
    document_key,
    let,
    unique_column_name,
    split_words,
)
from waybill.storage import keeping_last_scratch, materialize


def _line_position() -> Column:
    """Return a `place` struct that identifies a line and sorts in corpus order."""
    return struct("document.id", "document.digest", "line_no").alias("place")


def _group_lines_by_document(positions: DataFrame) -> DataFrame:
    """Group line positions by `document`, collecting their distinct `line_nos`."""
    document = struct("place.id", "place.digest").alias("document")
    line_nos = collect_set("place.line_no").alias("line_nos")
    return hint_shuffle_hash(materialize(positions.groupBy(document).agg(line_nos)))


def _fingerprint(words: Column, parts: int) -> Column:
    """Return a struct of `n_words`, the full-line hash `whole` and one hash per part.

    Words are hash-partitioned into parts. An edit changes at most two parts, so lines within
    k edits of each other match on at least one of 2k + 1 parts.
    """

    def hash_part(hashes: Column, part_index: int) -> Column:
        part_hashes = F.filter(hashes, lambda h: pmod(h, lit(parts)) == part_index)
        return xxhash64(lit(part_index), part_hashes).alias(f"part_{part_index}")

    return let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: struct(
            size(hashes).alias("n_words"),
            xxhash64(hashes).alias("whole"),
            *[hash_part(hashes, part_index) for part_index in range(parts)],
        ),
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    return df.join(hint_shuffle_hash(duplicate_keys), key, "semi")


def _lookup_line_words(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return `place` and `words` for the lines at the given positions."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "line_nos", lambda i: struct(i.alias("line_no"), lines[i].alias("line"))
        )

    return (
        docs.select(document_key().alias("document"), "text")
        .join(_group_lines_by_document(positions), "document")
        .select("document", inline(let(split("text", "\n"), select_lines)))
        .select(_line_position(), "line")
        .distinct()
        .select("place", split_words("line").alias("words"))
    )


def _suffix_xors(values: Column) -> Column:
    """Compute the inclusive suffix XOR of an array, doubling the stride at each step."""
    strides = F.filter(
        lit([1 << power for power in range(31)]), lambda n: n < size(values)
    )

    def scan_step(xors: Column, stride: Column) -> Column:
        return transform(
            xors, lambda xor, i: xor.bitwiseXOR(coalesce(get(xors, i + stride), lit(0)))
        )

    return aggregate(strides, values.cast("array<long>"), scan_step)


def _deletion_key_deltas(words: Column, prior_deletions: int) -> Column:
    """Return the XOR delta to a variant's key for deleting each word, given earlier deletions.

    A key is the XOR of the (position, word) hashes. A deletion shifts every later word left by one,
    so a suffix scan computes all n variants of a line in O(n log n) rather than O(n^2).
    """

    def shift_delta(word: Column, i: Column) -> Column:
        position = i - prior_deletions
        next_word = get(words, i + 1)
        next_hash = when(
            next_word.isNotNull(), xxhash64(position, next_word)
        ).otherwise(0)
        return xxhash64(position, word).bitwiseXOR(next_hash)

    return let(transform(words, shift_delta), _suffix_xors)


def generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate every variant of each line with up to `max_edits` words deleted.

    Returns `place`, the 1-based `deleted` word numbers and the `variant` hash.
    """
    words = col("words")
    deleted = col("deleted")
    word_no = col("word_no")
    base_key = aggregate(
        transform(words, lambda word, i: xxhash64(i, word)),
        lit(0).cast("long"),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    variants = lines.select(
        "place",
        base_key.alias("variant"),
        array().cast("array<int>").alias("deleted"),
        *[
            _deletion_key_deltas(words, n).alias(f"effects_{n}")
            for n in range(max_edits)
        ],
    )
    for n in range(max_edits):
        # A word_no of 0 means no further deletion.
        deltas = when(size(deleted) == n, col(f"effects_{n}")).otherwise(array())
        updated_cols = {
            "variant": col("variant").bitwiseXOR(col("effect")),
            "deleted": when(word_no > 0, array_append(deleted, word_no)).otherwise(
                deleted
            ),
        }
        exploded_deltas = posexplode(array_prepend(deltas, lit(0).cast("long")))
        variants = (
            variants.select("*", exploded_deltas.alias("word_no", "effect"))
            .filter((word_no == 0) | (word_no > coalesce(array_max(deleted), lit(0))))
            .withColumns(updated_cols)
            .drop("word_no", "effect", f"effects_{n}")
        )
    return variants


def _find_candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Return (`place`, `earlier`) pairs of lines that share a variant within `max_edits` edits.

    Deleting from both lines at the same gap of a variant counts as one substitution. The join key
    therefore includes each possible subset of substituted gaps, and every other deletion counts as
    a separate edit. Lines with the same key and number of separate edits are interchangeable, so
    only the earliest is needed as a match.
    """
    num_deletions = size("deleted")
    gaps = transform(
        "deleted", lambda word_no, prior_deletions: word_no - prior_deletions
    )
    substituted_gaps = F.filter(gaps, lambda _, i: getbit("choice", i) == 1)
    substitution_masks = sequence(lit(0), F.pow(lit(2), num_deletions).cast("int") - 1)
    keyed_variants = materialize(
        variants.withColumn("choice", explode(substitution_masks)).select(
            "place",
            xxhash64("variant", substituted_gaps).alias("key"),
            num_deletions.alias("edits"),
            (num_deletions - size(substituted_gaps)).alias("own_edits"),
        )
    )
    earliest = keyed_variants.groupBy("key", "own_edits").agg(
        F.min("place").alias("earlier")
    )
    return (
        keyed_variants.drop("own_edits")
        .join(hint_shuffle_hash(earliest), "key")
        .filter(col("edits") + col("own_edits") <= max_edits)
        .filter(col("earlier") < col("place"))
        .select("place", "earlier")
        .distinct()
    )


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two arrays is at most `max_edits`."""

    def suffixes_match(left_pos: Column, right_pos: Column, budget: int) -> Column:
        matches = transform(
            sequence(lit(0), greatest(size(left) - left_pos, lit(0))),
            lambda n: (get(left, left_pos + n) == get(right, right_pos + n)).eqNullSafe(
                True
            ),
        )

        def check_after_prefix(prefix_length: Column) -> Column:
            i = left_pos + prefix_length
            j = right_pos + prefix_length
            fits_budget = greatest(size(left) - i, size(right) - j) <= budget
            edit_steps = ((1, 1), (1, 0), (0, 1)) if budget else ()
            branches = [
                suffixes_match(i + di, j + dj, budget - 1) for di, dj in edit_steps
            ]
            return reduce(lambda acc, branch: acc | branch, branches, fits_budget)

        return let(array_position(matches, False).cast("int") - 1, check_after_prefix)

    return suffixes_match(lit(0), lit(0), max_edits)


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    variants = _filter_duplicate_keys(
        generate_deletion_variants(lines, max_edits), "variant"
    )
    return (
        _find_candidate_pairs(variants, max_edits)
        .join(lines.toDF("earlier", "earlier_words"), "earlier")
        .join(lines, "place")
        .filter(within_edit_distance(col("words"), col("earlier_words"), max_edits))
        .select("place")
    )


def _find_duplicate_positions(
    docs: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    parts = [f"part_{part_index}" for part_index in range(2 * max_edits + 1)]
    fingerprint_cols = ["whole", "n_words", *parts]
    lines = materialize(
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line").rlike(WORD_PATTERN))
        .select(
            _line_position(),
            inline(array(_fingerprint(split_words("line"), len(parts)))),
        )
    )
    first_occurrences = materialize(
        lines.groupBy(*fingerprint_cols).agg(
            F.min("place").alias("first"), count("*").alias("copies")
        )
    )
    repeated = hint_shuffle_hash(first_occurrences.filter("copies > 1"))
    exact_matches = (
        lines.join(repeated, fingerprint_cols).filter("place != first").select("place")
    )
    if not max_edits:
        return exact_matches
    line_parts = first_occurrences.filter(col("n_words") >= min_words).select(
        col("first").alias("place"), explode(array(*parts)).alias("part")
    )
    candidates = materialize(
        _lookup_line_words(docs, _filter_duplicate_keys(line_parts, "part"))
    )
    return exact_matches.union(_find_near_duplicate_lines(candidates, max_edits))


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 5) -> DataFrame:
    """Remove duplicate lines from `text`, adding `n_lines` (before removal) and `n_removed_lines`.

    A line is removed if any earlier line, kept or not, has the same words, or if both have at least
    `min_words` words and differ by at most `max_edits` word insertions, deletions or substitutions.
    Lines are ordered by `doc_id` (nulls last), then by line number. A line of n words generates
    about n ** max_edits variants, and there is no limit on line length.

    Lines without words are always kept and no rows are dropped: null text stays null, and text with
    all its lines removed becomes empty. Rows with the same id and text count as one document and
    get the same result. Different texts with the same id are ordered by hash. Empty input returns
    an empty DataFrame.
    """
    temp_col = unique_column_name(docs, "removed")
    with keeping_last_scratch():
        removed = _group_lines_by_document(
            _find_duplicate_positions(docs, max_edits, min_words)
        )
    line_nos = col(temp_col)["line_nos"]
    lines = split("text", "\n")

    def rebuild_text(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(transform(kept_line_nos, lambda i: lines[i]), "\n")

    output_cols = {
        "text": when(line_nos.isNull(), col("text")).otherwise(
            let(lines, rebuild_text)
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed_lines": coalesce(array_size(line_nos), lit(0)).cast("long"),
    }
    join_condition = document_key() == col(temp_col)["document"]
    joined = docs.join(
        removed.select(struct("*").alias(temp_col)), join_condition, "left"
    )
    return joined.withColumns(output_cols).drop(temp_col)
