"""Collocation mining with relational operations (Houtsma and Swami, 1995).

The occurrences of all phrases of a given length are stored in a table sorted by text segment and
position. The table is grouped and counted, filtered to the frequent groups with a semi-join, and
merge-joined with itself on the next position to produce the occurrences of phrases one word longer.

The count and the semi-join process one row per phrase and run of that table, so even the most
frequent phrase is not a hot key. Only a Bloom filter of bounded size is broadcast.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.llm.language_id import UNDETERMINED
from fleetwarden.llm.occurrences import RUN_WORDS, Candidates
from fleetwarden.llm.working_tables import WorkingTable
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.sources.scratch import materialize

SCORE_SCALE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]
# Groups per language in each top-k stage. Each stage re-ranks the top phrases of the previous one.
_RANKING_GROUPS = (4096, 64, 2, 1)
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
# Size of the ID range that `monotonically_increasing_id` reserves for each partition.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    A candidate has 2 to `max_words` words and occurs at least `min_count` times. It is dropped if
    it is contained in a longer candidate whose count is at least `absorbed_percent` of its own.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50


def _frequent_groups(candidates: Candidates, min_count: int) -> tuple[DataFrame, int]:
    """Return the groups that reach `min_count`, each with its `count` and a numeric ID, `item`.

    Also returns an upper bound on the IDs. Hash partitions are balanced, so few IDs go unused.
    """
    group_counts = (
        candidates.groups().groupBy(*candidates.key).agg(F.sum("count").alias("count"))
    )
    frequent = group_counts.filter(F.col("count") >= min_count)
    row_index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    position_columns = {
        "partition": F.spark_partition_id().cast("long"),
        "row": row_index,
    }
    materialized = WorkingTable(
        frequent.withColumns(position_columns), "frequent-groups"
    ).rows
    n_partitions, n_rows = (
        (max_id or 0) + 1
        for max_id in materialized.agg(*map(F.max, position_columns)).first()
    )
    with_ids = materialized.withColumn(
        "item", F.col("partition") * n_rows + F.col("row")
    )
    return with_ids.drop(*position_columns), n_partitions * n_rows


def _extend_frequent(
    candidates: Candidates, frequent: DataFrame, n_items: int
) -> Candidates:
    """Semi-join the candidates with the frequent groups and extend them by one word.

    A Bloom filter removes most infrequent groups before the shuffle.
    """
    join_key = candidates.key
    prefiltered = candidates.groups().filter(bloom_predicate(frequent, join_key))
    return candidates.extend(
        prefiltered.join(frequent.select(*join_key, "item").hint("merge"), join_key),
        n_items,
    )


def _join_subphrases(phrases: DataFrame, **subphrases: DataFrame) -> DataFrame:
    """Replace the item ID in each named column with its row, salting the join to handle skew."""
    joined = salted = phrases.withColumn(
        "salt", F.pmod(F.hash("item"), F.lit(MANY_SALTS))
    )
    for side, rows in subphrases.items():
        lookup = rows.select(F.col("item").alias(side), F.struct("*").alias("part"))
        salted_lookup = salted.select(side, "salt").distinct().join(lookup, side)
        joined = (
            joined.join(salted_lookup, [side, "salt"])
            .drop(side)
            .withColumnRenamed("part", side)
        )
    return joined


def _resolve_phrase_text(frequent: DataFrame, subphrases: DataFrame) -> DataFrame:
    heads = subphrases.select("item", *_PHRASE_KEY, "count", "head_counts")
    last_word = F.substring_index("phrase", " ", -1).alias("last_word")
    tails = subphrases.select("item", last_word, "count", "tail_counts")
    resolved = _join_subphrases(frequent, head=heads, tail=tails).select(
        "head.lang",
        F.concat_ws(" ", "head.phrase", "tail.last_word").alias("phrase"),
        "count",
        "item",
        F.array_append("head.head_counts", F.col("head.count")).alias("head_counts"),
        F.array_prepend("tail.tail_counts", F.col("tail.count")).alias("tail_counts"),
    )
    return WorkingTable(resolved, "phrases").rows


def find_frequent_phrases(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    run_words: int = RUN_WORDS,
) -> DataFrame:
    """Return each frequent `phrase`, including single words, with its `count`, `lang` and `n`.

    `n` is the language's total word count. For each split point of a phrase, `head_counts` and
    `tail_counts` hold the counts of the prefix and the suffix.

    Only A to Z are lowercased. Text is split into segments on punctuation and line breaks, then
    into words on whitespace. Phrases never cross segments, and overlapping occurrences all count.
    A null `lang` is treated as `und` and a null text as empty. Rows are not deduplicated. Phrases
    are compared by text, never by hash.
    """
    lang = F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang")
    candidates = Candidates.of_words(docs.select("text", lang), run_words)
    totals = materialize(candidates.word_totals(), "word-totals")
    frequent, n_items = _frequent_groups(candidates, config.min_count)
    empty_counts = F.array().cast("array<long>")
    phrases_by_length = [
        frequent.withColumns({"head_counts": empty_counts, "tail_counts": empty_counts})
    ]
    while len(phrases_by_length) < config.max_words:
        candidates = _extend_frequent(candidates, frequent, n_items)
        frequent, n_items = _frequent_groups(candidates, config.min_count)
        phrases_by_length.append(
            _resolve_phrase_text(candidates.decoded(frequent), phrases_by_length[-1])
        )
    candidates.table.discard()
    phrases = reduce(DataFrame.unionByName, phrases_by_length).drop("item")
    return lookup_join(
        phrases, totals, ["lang"], spread_by=["phrase"], salts=MANY_SALTS
    )


def _min_split_score() -> Column:
    def score_split(head_count: Column, index: Column) -> Column:
        count = F.col("a").cast(_EXACT_DECIMAL_TYPE)
        tail_count = F.get("tail_counts", index)
        score = F.call_function(
            "div",
            count * count * SCORE_SCALE,
            head_count.cast(_EXACT_DECIMAL_TYPE) * tail_count,
        )
        fields = {"score": score, "cut": index + 1, "l": head_count, "r": tail_count}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return F.array_min(F.transform("head_counts", score_split))


def _drop_subsumed_phrases(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    n_words = F.size("head_counts") + 1
    length = F.col("length")
    subphrase = F.array_join(
        F.slice(F.split("phrase", " "), F.col("start"), length), " "
    )
    superphrase_counts = (
        candidates.filter(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), n_words - length + 1)))
        .groupBy("lang", subphrase.alias("phrase"))
        .agg(F.max("a").cast(_EXACT_DECIMAL_TYPE).alias("longer"))
    )
    is_subsumed = 100 * F.col("longer") >= threshold_percent * F.col("a").cast(
        _EXACT_DECIMAL_TYPE
    )
    joined = candidates.join(superphrase_counts, _PHRASE_KEY, "left")
    return joined.filter(F.col("longer").isNull() | ~is_subsumed).drop("longer")


def score_collocations(
    phrases: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Score the candidates from `find_frequent_phrases` that are not subsumed by a longer one.

    A candidate occurs `a` times. When it is split after `cut` words, its prefix and suffix occur
    `l` and `r` times, and its score is exactly floor(1,000,000 * a * a / (l * r)). The minimum
    score is used, with ties going to the earliest split.
    """
    candidates = phrases.filter(F.size("head_counts") > 0).withColumnRenamed(
        "count", "a"
    )
    scored = _drop_subsumed_phrases(candidates, config.absorbed_percent).withColumn(
        "cut", _min_split_score()
    )
    return scored.select(*_PHRASE_KEY, "a", "n", "cut.*")


def select_top_collocations(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` phrases per language with their one-based `rank`.

    Score ties are broken by higher count, then by byte order. Phrases are first ranked in many
    small groups, which bounds the input to each language's final ranking task.
    """
    for n_groups in _RANKING_GROUPS:
        group = F.pmod(F.xxhash64("phrase"), F.lit(n_groups))
        rank_window = Window.partitionBy("lang", group).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked = scored.withColumn(
            "rank", F.row_number().over(rank_window).cast("long")
        )
        scored = ranked.filter(F.col("rank") <= top_k)
    return scored
