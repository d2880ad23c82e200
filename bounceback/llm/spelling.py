"""Group rare spelling variants under a frequent word at edit distance one.

Words of each length are indexed in a k-d tree over their letter counts. The top levels partition the words into
shards, and each shard builds its own subtree. A word probes the tree of its own length for substitutions and the
tree of the next shorter length for deletions, so it is only sent to shards whose bounding box is within range.
Candidate pairs are then verified by comparing the actual letter sequences.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from bounceback.llm.arrays import slice_by_size
from bounceback.llm.corpus import (
    CompressedBroadcast,
    checkpoint_table,
    valid_utf8_text,
    document_join_keys,
    unique_column_name,
)
from bounceback.llm.letter_tree import LetterTree, letter_counts
from bounceback.operators.skew import get_target_parallelism, join_skewed

LETTERS = "A-Za-zÀ-ÿ"
LETTERS_PER_SHARD = 200_000
# The sample only affects shard assignment.
MAX_SAMPLED_LETTERS = 4_000_000

_SAMPLED_WORDS_PER_SHARD = 64
_WORDS_PER_LEAF = 8
_LETTERS_PER_SEARCH = 10_000
_SHARDED_WORD_SCHEMA = "word string, n long, length int, shard int, resident boolean"
_PAIR_SCHEMA = "word string, n long, near string, near_n long"
# Maximum letters (removed, added), keyed by the query word's length minus the indexed words' length.
_EDIT_BUDGETS = {0: (1, 1), 1: (1, 0)}


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    uppercase = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    is_ascii = F.length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, uppercase, uppercase.lower())
    )


def count_words(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, letters: str = LETTERS
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its occurrence count `n`.

    A word is a maximal run of `letters`, normalized with `lower_ascii`.
    """
    tokens = regexp_extract_all(
        valid_utf8_text(), lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select(explode(tokens).alias("run")).groupBy(
        lower_ascii(col("run")).alias("word")
    )
    return words.agg(count("*").alias("n")).where(col("n") >= min_count)


def _group_by_length(words: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows for each word length, along with their words as a matrix of code points."""
    lengths = pc.utf8_length(words["word"]).to_numpy()
    for length in np.unique(lengths):
        rows = words.filter(lengths == length)
        encoded = "".join(rows["word"].to_pylist()).encode("utf-32-le")
        yield rows, np.frombuffer(encoded, np.int32).reshape(len(rows), length)


def _build_partition_trees(
    words: DataFrame, n_letters: int, letters_per_shard: int
) -> dict[int, LetterTree]:
    """Build a tree with one leaf per shard for each word length that needs multiple shards."""
    max_fraction = min(1.0, MAX_SAMPLED_LETTERS / n_letters)
    fraction = least(
        F.length("word") * (_SAMPLED_WORDS_PER_SHARD / letters_per_shard),
        lit(max_fraction),
    )
    sample = (
        words.where(pmod(xxhash64("word"), lit(2**40)) < fraction * 2**40)
        .select("word")
        .toArrow()
    )
    trees = {}
    for _, codes in _group_by_length(sample):
        length = codes.shape[1]
        leaf_size = min(
            _SAMPLED_WORDS_PER_SHARD,
            math.ceil(max_fraction * letters_per_shard / length),
        )
        if len(codes) > leaf_size:
            trees[length] = LetterTree.build(letter_counts(codes, length), leaf_size)
    return trees


def _place(words: pa.Table, trees: dict[int, LetterTree]) -> Iterator[pa.RecordBatch]:
    """Route each word to its home shard and to the shards it must probe.

    For equal-length words in different shards, only the word in the lower-numbered shard probes the other.
    """
    single_leaf_tree = LetterTree.build(np.zeros((0, 0)), 0)
    for rows, codes in _group_by_length(words):
        for length_diff, edit_budget in _EDIT_BUDGETS.items():
            length = codes.shape[1] - length_diff
            tree = trees.get(length, single_leaf_tree)
            counts = letter_counts(codes, length)
            home_shard = np.full(len(rows), -1)
            if not length_diff:
                np.put(home_shard, *tree.leaves(counts, 0, 0))
            idx, shard = tree.leaves(counts, *edit_budget)
            idx, shard = idx[shard >= home_shard[idx]], shard[shard >= home_shard[idx]]
            routing = {
                "length": np.full(len(idx), length, np.int32),
                "shard": shard,
                "resident": shard == home_shard[idx],
            }
            yield from pa.table(
                {"word": rows["word"].take(idx), "n": rows["n"].take(idx), **routing}
            ).to_batches()


def _is_one_edit_apart(words: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Check whether each word is exactly one edit from its candidate, which is equally long or one letter shorter."""
    if words.shape == candidates.shape:
        return (words != candidates).sum(axis=1) == 1
    prefix_matches = np.logical_and.accumulate(words[:, :-1] == candidates, axis=1)
    return (prefix_matches | (words[:, 1:] == candidates)).all(axis=1)


def _search_shard(shard: pa.Table) -> pa.Table:
    """Find pairs at edit distance one among a shard's local words, and between its local words and probes."""
    words = shard.select(["word", "n"])
    names = ["word", "n", "near", "near_n"]
    pairs = [pa.table(words.slice(0, 0).columns * 2, names)]
    for local_rows, codes in _group_by_length(words.filter(shard["resident"])):
        length = codes.shape[1]
        points = letter_counts(codes, length)
        tree = LetterTree.build(points, _WORDS_PER_LEAF)
        for rows, queries in [
            (local_rows, codes),
            *_group_by_length(words.filter(pc.invert(shard["resident"]))),
        ]:
            edit_budget = _EDIT_BUDGETS[queries.shape[1] - length]
            for batch in slice_by_size(
                np.full(len(rows), length + 1), _LETTERS_PER_SEARCH
            ):
                query_idx, local_idx = tree.within(
                    points, letter_counts(queries[batch], length), *edit_budget
                )
                query_idx += batch.start
                is_match = _is_one_edit_apart(queries[query_idx], codes[local_idx]) & (
                    (query_idx < local_idx) | (rows is not local_rows)
                )
                pairs.append(
                    pa.table(
                        rows.take(query_idx[is_match]).columns
                        + local_rows.take(local_idx[is_match]).columns,
                        names,
                    )
                )
    return pa.concat_tables(pairs)


def find_near_pairs(
    words: DataFrame, letters_per_shard: int = LETTERS_PER_SHARD
) -> DataFrame:
    """Return each pair of words at edit distance one exactly once, as `word`, `n`, `near` and `near_n`.

    `words` should be a materialized result of `count_words`.
    """
    n_letters = words.agg(F.sum(F.length("word"))).first()[0] or 1
    trees = CompressedBroadcast(
        words.sparkSession, _build_partition_trees(words, n_letters, letters_per_shard)
    )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _place(pa.table(batch), trees.value)

    n_partitions = max(
        get_target_parallelism(words), math.ceil(n_letters / letters_per_shard)
    )
    sharded = (
        words.select("word", "n")
        .mapInArrow(route_partition, _SHARDED_WORD_SCHEMA)
        .repartition(n_partitions, "length", "shard")
    )
    return sharded.groupBy("length", "shard").applyInArrow(_search_shard, _PAIR_SCHEMA)


def _resolve_roots(forms: DataFrame, max_chain_length: float) -> DataFrame:
    """Resolve each word's `form` chain to its root by pointer jumping, doubling the hops on each iteration."""
    roots = forms.where(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    hops = 1
    while hops < max_chain_length:
        ancestors = roots.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = join_skewed(roots, ancestors, ["root"], "left")
        roots = checkpoint_table(
            joined.select("word", coalesce("further", "root").alias("root")),
            "word-roots",
        )
        hops *= 2
    return roots


def group_variants(
    words: DataFrame, dominance: float = 5, letters_per_shard: int = LETTERS_PER_SHARD
) -> DataFrame:
    """Group variants as in `group_spelling_variants`, given distinct words and their positive counts `n`."""
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    words = checkpoint_table(words.select("word", col("n").cast("long")), "words")
    directed_edges = [
        struct(
            col(src).alias("word"),
            struct((-col(dst_n)).alias("rank"), col(dst).alias("word")).alias("to"),
        )
        for src, dst, dst_n in (("word", "near", "near_n"), ("near", "word", "n"))
    ]
    neighbours = (
        find_near_pairs(words, letters_per_shard)
        .select(inline(array(*directed_edges)))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("to").alias("best"))
    )
    best_count = -col("best.rank")
    is_variant = best_count >= dominance * col("n")
    forms = words.join(neighbours, "word", "left").select(
        "word",
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, col("best.word")).alias("form"),
        when(is_variant, best_count).alias("form_n"),
    )
    forms = checkpoint_table(forms, "word-forms")
    max_count_ratio = forms.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    resolved = forms.join(
        _resolve_roots(forms, math.log(max_count_ratio, dominance)), "word", "left"
    )
    return resolved.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def group_spelling_variants(
    docs: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    letters: str = LETTERS,
) -> DataFrame:
    """Return one row per word from `count_words`, with its likely intended spelling.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution; `n_near` is the
    neighbour count. A word's `form` is its most frequent neighbour if that neighbour's count `form_n` is at least
    `dominance` times the word's count `n`, and null otherwise. Ties go to the smallest word in code-point order.
    `root` is the end of the `form` chain, or the word itself if it has no `form`.

    Only `text` is read, so other columns and null or duplicate ids have no effect. Null and empty texts have no
    words, duplicate rows are each counted, and empty input produces no rows. Texts and words are never truncated.
    """
    return group_variants(count_words(docs, min_length, min_count, letters), dominance)


def _match_case(token: str, root: str) -> str:
    """Uppercase or capitalize `root` to match `token`. Operates on bytes, so only ASCII letters are cased."""
    source, target = token.encode(), root.encode()
    return (
        target.upper()
        if source.isupper()
        else target.capitalize() if source[:1].isupper() else target
    ).decode()


def _apply_corrections(text: str, corrections: list[dict], letters: str) -> str:
    replacements = {
        entry["run"]: _match_case(entry["run"], entry["root"]) for entry in corrections
    }
    return re.sub(
        f"[{letters}]+", lambda match: replacements.get(match[0], match[0]), text
    )


def correct_spelling(
    docs: DataFrame, variants: DataFrame, letters: str = LETTERS
) -> DataFrame:
    """Replace each `word` from `variants` with its `root` in the documents, preserving initial caps and all caps.

    `variants` holds rows from `group_spelling_variants`. Review them first, since a rare word is not necessarily a
    misspelling. There is no size limit: a join gives each text only the corrections it needs. If a word has multiple
    roots, the smallest is used.

    All other text is preserved, and texts without misspellings, including null and empty ones, are unchanged. Each
    input row produces one output row with all its columns, so ids may be null or duplicated, and empty input
    produces an empty result. Each text is rewritten by a single Python worker, regardless of its length.
    """
    join_keys = document_join_keys(docs)
    corrections_col = unique_column_name(docs, "slips")
    corrections = (
        variants.where(col("root") != col("word"))
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    keyed = docs.withColumns(join_keys)
    tokens = array_distinct(
        regexp_extract_all(valid_utf8_text(), lit(f"[{letters}]+"), 0)
    )
    doc_tokens = keyed.select(*join_keys, explode(tokens).alias("run")).withColumn(
        "word", lower_ascii(col("run"))
    )
    matches = join_skewed(
        doc_tokens, checkpoint_table(corrections, "corrections"), ["word"]
    )
    doc_corrections = matches.groupBy(*join_keys).agg(
        collect_set(struct("run", "root")).alias(corrections_col)
    )

    @arrow_udf("string")
    def correct_udf(texts: pa.Array, correction_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), correction_lists.to_pylist(), strict=True)
        return pa.array(
            [
                entries and _apply_corrections(text, entries, letters)
                for text, entries in rows
            ],
            pa.string(),
        )

    joined = join_skewed(
        keyed, checkpoint_table(doc_corrections, "slips"), list(join_keys), "left"
    )
    text_to_correct = when(col(corrections_col).isNotNull(), valid_utf8_text())
    return joined.withColumn(
        "text", coalesce(correct_udf(text_to_correct, corrections_col), "text")
    ).drop(corrections_col, *join_keys)
