"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Stage
output is materialized as Parquet, so losing an executor never recomputes more than one stage.
Every stage except the last returns the `documents` schema and ignores any extra input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.llm.decontamination import find_leaks
from fleetwarden.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from fleetwarden.llm.lattice import Pieces
from fleetwarden.llm.line_dedup import remove_repeated_lines
from fleetwarden.llm.near_dedup import find_near_duplicate_groups
from fleetwarden.llm.packing import tokenize_and_chunk, pack_pieces
from fleetwarden.llm.tables import (
    END_OF_DOCUMENT_ID,
    PIECE_VOCABULARY,
    TRAINING_TOKENIZER,
    document_key,
    held_out,
    read_table,
    tokenizer_path,
)
from fleetwarden.llm.token_ids import Encoder
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import latest_per_key
from fleetwarden.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Minimum fraction of a document's words that must be in a single language.
MIN_LANGUAGE_SCORE = 0.6


def _apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop each `doc` in `decisions`, or deduplicate it to one row if `kept` is true.

    A Bloom filter lets most unaffected rows bypass the shuffle.
    """
    decisions = materialize(decisions.select("doc", "kept"), "verdicts")
    keyed = docs.select(*COLUMNS, document_key().alias("doc"))
    might_match = bloom_predicate(decisions, ["doc"])
    candidates = keyed.filter(might_match)
    unmatched = candidates.join(decisions, "doc", "left_anti")
    deduped = latest_per_key(candidates, ["doc"], "lang", "source", "n_chars")
    deduped = deduped.join(decisions.filter("kept"), "doc", "left_semi")
    return (
        keyed.filter(~might_match)
        .unionByName(unmatched)
        .unionByName(deduped)
        .drop("doc")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is mixed or undetermined, or whose text is null or letterless.

    The model is trained on the existing `lang` column, which is not modified. If there are no
    labels to train on, only texts without letters are dropped.
    """
    vocabulary = Pieces.from_sentencepiece(tokenizer_path(PIECE_VOCABULARY))
    model = fit_language_model(docs.filter(~held_out()), vocabulary)
    if not model.languages:
        return docs.select(*COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(docs, model, keep=COLUMNS).filter(is_known).select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and drop documents that become blank as a result.

    `n_chars` is recomputed for modified texts. All other rows, including null texts, are unchanged.
    """
    cleaned = remove_repeated_lines(docs.select(*COLUMNS))
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the document with the smallest ID.

    Near-duplicates share 80% of their five-word shingles. A text without words forms its own group.
    """
    doc_counts = find_near_duplicate_groups(docs).groupBy("doc", "kept").count()
    return _apply_dedup_decisions(docs, doc_counts.filter("NOT kept OR count > 1"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows containing an exact or fuzzy match of an item in the `benchmark` table.

    Null and empty texts count as uncontaminated, and uncontaminated duplicates are preserved.
    Nothing is dropped if the benchmark is empty.
    """
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return _apply_dedup_decisions(docs, leaks.select("doc", F.lit(False).alias("kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, `sequence_id` and `offset`.

    A null or empty text yields one chunk containing only the end-of-document token. Duplicate rows
    are packed separately. Empty input produces empty output.
    """
    encoder = Encoder(tokenizer_path(TRAINING_TOKENIZER))
    return pack_pieces(tokenize_and_chunk(docs, encoder, END_OF_DOCUMENT_ID))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's `documents` table and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
