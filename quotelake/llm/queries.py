"""Queries that apply each corpus operator to a full table in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    collocations,
    decontamination,
    embeddings,
    language,
    minhash,
    packing,
    scoring,
    sharding,
    substrings,
    tokens,
    urls,
    warc,
)
from quotelake.runtime import create_scratch_folder

SEQUENCE_TOKENS = 4096
SHARDS = 8
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contaminated(documents, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20+ words; return each document's word counts and a digest of the remaining text."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches within its label and its cluster, at a cosine similarity threshold of 0.93."""
    return embeddings.embedding_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    labelled = language.identify_languages(
        documents, language.train_language_model(documents.filter(~held_out))
    )
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, replacing its token ids with a checksum."""
    pieces = packing.tokenize_into_pieces(documents, PACKING_TOKENIZER, SEQUENCE_TOKENS)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, returning one row per piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession, data_dir: str, blocked_urls: DataFrame | None = None
) -> DataFrame:
    """Return each page's longest matching rule in ``URL_RULES`` and its verdict, falling back to the blocklist."""
    rules = spark.range(1).select(
        F.inline(F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES]))
    )
    verdicts = urls.apply_url_rules(
        read_table(spark, data_dir, "pages"),
        rules.toDF("host", "path", "verdict"),
        blocked_urls,
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 80% Jaccard similarity over 4-word shingles."""
    return minhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=80
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    documents = read_table(spark, data_dir, "documents")
    with_sizes = documents.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    counts = tokens.count_tokens(with_sizes, COUNTING_TOKENIZER)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by log-probability under a trigram model. A seventh of them are held out of training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(7, 2).alias("held_out"), "text"
    )
    model = scoring.train_ngram_model(documents.filter(~F.col("held_out")))
    scored = scoring.score_documents(documents, model).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata."""
    archive = warc.Archive(spark, create_scratch_folder(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"))
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = warc.resolve_revisits(
        archive.read().withColumns(payload_columns).drop("payload"), *payload_columns
    )
    return records.select("page_id", *payload_columns, "record_type", "refers_to")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations that occur at least 10 times."""
    return collocations.mine_collocations(
        read_table(spark, data_dir, "documents"), top=2000, min_count=10
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 8 shards with equal row counts; return each document's shard, slot and text checksum."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharding.assign_shards(metadata, SHARDS).select(
        *metadata.columns, strategy, "shard", "slot", grown_shard
    )
