"""Jobs that run each operator on a full corpus table and return a compact, comparable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from feedloom.llm.byte_bpe import BytePairEncoding, encode_documents
from feedloom.llm.corpus import is_held_out, read_table, tokenizer_file, training_labels
from feedloom.llm.embedding_dedup import cluster_embeddings
from feedloom.llm.jaccard_join import SimilarityConfig, cluster_by_jaccard
from feedloom.llm.neighbours import nearest_neighbours
from feedloom.llm.packing import pack_documents, explode_pieces
from feedloom.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from feedloom.llm.secret_scan import SECRET_KINDS, PATTERN_KINDS, find_secrets
from feedloom.llm.token_store import read_token_store, write_token_store
from feedloom.llm.tokenizing import TextEncoder
from feedloom.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from feedloom.llm.warc import read_warc, write_warc
from feedloom.session import new_scratch_path


def run_toxicity_scoring(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, corpus_dir, "documents")
    model = train_toxicity(docs, training_labels(spark, corpus_dir))
    return score_toxicity(docs, model, output="score").select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def run_token_store_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's position and checksum."""
    encoder = TextEncoder.from_file(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, corpus_dir, "documents"), store_path, encoder, end_id=1
    )
    stored = read_token_store(spark, store_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def run_neighbour_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    ).neighbours


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 256, 512 and 1024-token sequences and return pieces with ids and checksums."""
    encoder = TextEncoder.from_file(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    pieces = explode_pieces(pack_documents(docs, encoder, end_id=0))
    return pieces.withColumn("ids_crc32", crc32("ids"))


def run_sequence_packing(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences and return the position of each document piece."""
    pieces = build_packed_pieces(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    )
    document_columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    return pieces.select(
        *document_columns, "sequence_id", "offset", "tier", "step_id", "replica"
    )


def run_embedding_clustering(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.95
    ).classes


def run_secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of pattern matches.

    A pattern's span covers the full match, so an `assign` span starts at the variable name.
    """

    def to_full_match(secret: Column) -> Column:
        return struct(
            (secret.start - secret.lead).alias("start"),
            array_position(lit(list(SECRET_KINDS)), secret.kind).alias("kind_no"),
            secret.end.alias("end"),
            secret.kind.alias("kind"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    scanned = find_secrets(read_table(spark, corpus_dir, "documents"))
    return scanned.withColumn(
        "secrets", sort_array(transform("secrets", to_full_match))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def run_pseudo_likelihood_scoring(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked model trained on all documents."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def run_warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each record's metadata."""
    warc_path = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, corpus_dir, "pages"), warc_path)
    records = read_warc(spark, warc_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def run_jaccard_clustering(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 85% over four-word shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    clusters = cluster_by_jaccard(docs, SimilarityConfig(shingle_words=4, percent=85))
    return clusters.select("doc_id", "n_shingles", "component_id")


def run_byte_bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    encoding = BytePairEncoding.from_file(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    docs = read_table(spark, corpus_dir, "documents")
    return encode_documents(docs, encoding, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
