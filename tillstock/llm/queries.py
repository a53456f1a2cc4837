"""Queries that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, their ``labels``, and ``embeddings``. Outputs that would be
as large as the corpus are reported as digests; the operators themselves return the full content.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, coalesce, col, expr, lit, sha2

from tillstock.llm import sentence_pieces, toxicity
from tillstock.llm.byte_pairs import BytePairTokenizer
from tillstock.llm.language_model import train_language_model
from tillstock.llm.line_dedup import dedup_lines
from tillstock.llm.minhash import MinHash
from tillstock.llm.near_duplicates import near_duplicate_groups
from tillstock.llm.neighbours import VectorIndex
from tillstock.llm.packing import pack_documents, build_piece_manifest
from tillstock.llm.quality import evaluate_quality
from tillstock.llm.sampling import in_fold
from tillstock.llm.segments import resolve_tokenizer_path
from tillstock.llm.sharding import assign_shards
from tillstock.llm.span_tagger import SpanTagger
from tillstock.sources.warehouse import Warehouse

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 0

# (holdout fold, number of folds) for each model.
LANGUAGE_MODEL_HOLDOUT = (0, 10)
TOXICITY_HOLDOUT = (2, 4)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("documents")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have at least 80% similarity."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, decode them, and hash both results."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    return sentence_pieces.encode(
        _read_documents(spark, data_dir), model_path, decoded=True
    ).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = train_language_model(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    Assignment is based on sizes rather than ids, so a row's shard after adding one more shard
    cannot be predicted: ``grown_shard`` is null.
    """
    return assign_shards(_read_documents(spark, data_dir), shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, count: int = 20, recall: float = 0.97
) -> DataFrame:
    """Find the nearest neighbours by inner product for every twentieth embedding."""
    vectors_df = Warehouse(spark, data_dir).table("embeddings")
    index = VectorIndex(vectors_df)
    queries_df = vectors_df.where(col("vec_id") % 20 == 0)
    return index.search(queries_df, count, index.visits_for(queries_df, count, recall))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and hash the text."""
    deduped_df = dedup_lines(_read_documents(spark, data_dir))
    digest = sha2(coalesce("text", lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and report its basic counts."""
    measure_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    quality_df = evaluate_quality(
        _read_documents(spark, data_dir), reported=measure_names
    )
    return quality_df.select(
        "doc_id", *measure_names, base_failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and count its toxic spans."""
    scores_df = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_tagger(spark, data_dir)
    )
    return scores_df.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_size("spans").alias("n_spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the piece manifest."""
    return build_piece_manifest(
        build_training_sequences(_read_documents(spark, data_dir))
    )


def train_toxicity_tagger(spark: SparkSession, data_dir: str) -> SpanTagger:
    """Train the toxicity tagger on the ``labels`` table, excluding the 25% holdout."""
    labels_df = (
        Warehouse(spark, data_dir).table("labels").where(~in_fold(*TOXICITY_HOLDOUT))
    )
    return toxicity.fit_to_labels(_read_documents(spark, data_dir), labels_df)


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the production tokenizer and sequence length."""
    tokenizer = BytePairTokenizer(resolve_tokenizer_path(BYTE_PAIR_MODEL))
    return pack_documents(documents, tokenizer, SEQUENCE_TOKENS, END_ID)
