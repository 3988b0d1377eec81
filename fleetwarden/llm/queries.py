"""Predefined queries that each apply one operator to a full table in a corpus directory."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.llm import url_filter
from fleetwarden.llm.capture_index import build_index
from fleetwarden.llm.collocations import (
    select_top_collocations,
    find_frequent_phrases,
    score_collocations,
)
from fleetwarden.llm.decontamination import flag_contaminated
from fleetwarden.llm.html_extraction import extract_main_text
from fleetwarden.llm.language_id import fit_language_model, identify_languages
from fleetwarden.llm.lattice import Pieces
from fleetwarden.llm.line_dedup import remove_repeated_lines
from fleetwarden.llm.minhash import SimilarityConfig
from fleetwarden.llm.near_dedup import find_near_duplicate_groups
from fleetwarden.llm.packing import tokenize_and_chunk, pack_pieces
from fleetwarden.llm.quality_classifier import fit_classifier, score_documents
from fleetwarden.llm.quality_rules import apply_quality_rules
from fleetwarden.llm.tables import (
    END_OF_DOCUMENT_ID,
    PIECE_VOCABULARY,
    TRAINING_TOKENIZER,
    WORD_VOCABULARY,
    held_out,
    read_table,
    table_path,
    tokenizer_path,
)
from fleetwarden.llm.token_ids import Encoder
from fleetwarden.llm.toxicity import fit_tagger, tag_documents
from fleetwarden.llm.warc import read_archives, write_archives
from fleetwarden.llm.whitening import (
    scaled_squared_deviation,
    fit_whitening,
    identity_error,
    build_row_blocks,
    whiten,
)
from fleetwarden.sources.fleet import DEFAULT_AS_OF
from fleetwarden.sources.scratch import materialize, scratch_folder

# (host, path, verdict) rules that take precedence over the URL classifier.
URL_RULES = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]
# Minimum score to classify a document as high quality.
QUALITY_THRESHOLD = 0.7
# Minimum score to classify a document as toxic.
TOXICITY_THRESHOLD = 0.7
PHRASES_PER_LANGUAGE = 2000
# Scale and offset for converting embeddings to fixed point before whitening.
FIXED_POINT_STEPS = 1024
FIXED_POINT_OFFSET = 100_000
WHITENED_COMPONENTS = 8


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows seen earlier in the corpus from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).drop("kept_spans")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def url_filter_results(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using URL_RULES, falling back to a classifier on its words.

    Pages are unlabelled, so training labels are derived from blocklisted words in the host.
    """
    pages = read_table(spark, data_dir, "pages")
    vocabulary = url_filter.load_bpe_words(
        tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    )
    lexicon = url_filter.fit_lexicon(
        pages, vocabulary + sorted(url_filter.BLOCKLIST_WORDS)
    )
    segmented = materialize(url_filter.segment_urls(pages, lexicon), "segmented-urls")
    classifier = url_filter.fit_url_classifier(url_filter.label_by_keywords(segmented))
    rules = pa.table(list(map(list, zip(*URL_RULES))), ["host", "path", "verdict"])
    return url_filter.classify_urls(segmented, spark.createDataFrame(rules), classifier)


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, perplexity and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier, holding out a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    model = fit_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_documents(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate exact or fuzzy matches of benchmark items in each document."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def archived_pages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write all pages to scratch WARC files, read the records back and arrange them in index order."""
    pages = read_table(spark, data_dir, "pages")
    manifest = write_archives(pages, scratch_folder(spark, "warc"), as_of)
    index = build_index(read_archives(manifest, payloads=False))
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_cols, "url_key", "captured_at", "part", "position")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by two-word shingles and flag the one to keep per group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2)).drop(
        "doc"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position and checksum."""
    encoder = Encoder(tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), encoder, END_OF_DOCUMENT_ID
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    pieces = Pieces.from_sentencepiece(tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~held_out()), pieces)
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(fold=1, n_folds=3)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    tagger = fit_tagger(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    tagged = tag_documents(docs, tagger)
    return tagged.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "spans"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring bigram and trigram collocations for each language."""
    scored = score_collocations(
        find_frequent_phrases(read_table(spark, data_dir, "documents"))
    )
    top_phrases = select_top_collocations(scored, PHRASES_PER_LANGUAGE)
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each embedding to fixed point and return its leading whitened components.

    `deviation` is n * n times the vector's squared distance from the mean. It is exact, or null on
    64-bit overflow. Vectors with an element that is non-finite or overflows 64 bits are dropped.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = value.cast("double") * FIXED_POINT_STEPS
        quantized = F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))
        return F.try_add(quantized, F.lit(FIXED_POINT_OFFSET))

    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("x")
    )
    blocks = build_row_blocks(vectors, "x", keep=["vec_id", "x"])
    model = fit_whitening(blocks, WHITENED_COMPONENTS)
    whitened = materialize(whiten(blocks, model), "whitened")
    with_deviation = whitened.select(
        "vec_id", scaled_squared_deviation(whitened, "x").alias("deviation"), "whitened"
    )
    return with_deviation.select(
        "vec_id", "deviation", F.posexplode("whitened")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )
