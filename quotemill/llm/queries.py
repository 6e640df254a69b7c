"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

Queries that train a model hold out one fold of the documents, selected by the CRC-32 of their ids,
and flag it in the result so the model can be evaluated on unseen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import byte_bpe, chat, digests, secret_scan
from quotemill.llm.language_id import fit_languages, identify_languages
from quotemill.llm.language_model import score_texts, train_language_model
from quotemill.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from quotemill.llm.neighbours import build_index, nearest_neighbours
from quotemill.llm.packing import pack
from quotemill.llm.pieces import tokenize_and_chunk
from quotemill.llm.quality_classifier import fit_classifier, score_quality
from quotemill.llm.quality_rules import apply_quality_rules, fit_line_model
from quotemill.llm.tables import read_table, get_tokenizer_path
from quotemill.operators.partitioning import ensure_parallelism

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4_096
END_OF_DOCUMENT_ID = 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and score each one's probability of good quality."""
    documents = _read_texts(spark, data_dir)
    held_out = _is_held_out(folds=3, fold=1)
    model = fit_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, content share and ``kept`` flag."""
    documents = _read_texts(spark, data_dir)
    model = fit_line_model(documents, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(documents, model).drop("text")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and parse them back to check that no turn is lost, altered or injected."""
    template = chat.ChatTemplate()
    return digests.transcript_digests(
        chat.format_conversations_ordered(turns, template), template
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document.

    ``spans`` lists every finding as kind:start:end. The counts and ``base_sha256`` cover only
    plaintext findings.
    """

    def format_spans(findings_col: str) -> Column:
        spans = F.transform(
            findings_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        matches = F.filter("plain", lambda finding: finding.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    plaintext = F.filter("secrets", lambda finding: finding.encodings == "")
    findings_df = secret_scan.find_secrets(_read_texts(spark, data_dir)).withColumn(
        "plain", plaintext
    )
    return findings_df.select(
        "doc_id",
        *(count_findings(rule.kind) for rule in secret_scan.RULES),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return nearest_neighbours(build_index(embeddings), queries, k=20)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus language model and a unigram baseline."""
    documents = _read_texts(spark, data_dir)
    held_out = _is_held_out(folds=7, fold=2)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return byte_bpe.encode(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digests.ids_sha256("ids").alias("ids_sha256"),
        F.sha2(byte_bpe.decoded_text(vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on documents with a language label."""
    documents = _read_texts(spark, data_dir, "lang")
    held_out = _is_held_out(folds=4, fold=2)
    predictions_df = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "rejected")


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    chunks_df = chunk_documents(_read_texts(spark, data_dir), tokenizer_dir)
    checksums_df = chunks_df.withColumn("ids_crc32", digests.ids_crc32("ids")).drop(
        "ids"
    )
    return pack(checksums_df, SEQUENCE_LENGTH)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (three-word shingles, Jaccard >= 0.85) and flag which to keep."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicate_classes(_read_texts(spark, data_dir), similarity)


def chunk_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` with the word tokenizer and split them into chunks of token ids."""
    chunks_df = tokenize_and_chunk(
        documents.select("doc_id", "text"),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        capacity=SEQUENCE_LENGTH,
        end_id=END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return chunks_df.drop("text")


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    return ensure_parallelism(documents.select("doc_id", "text", *extra_cols), "doc_id")


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag the rows that belong to ``fold``. Rows with a null id are never held out."""
    fold_id = F.crc32(F.col("doc_id").cast("string")) % folds
    return fold_id.eqNullSafe(fold).alias("held_out")
