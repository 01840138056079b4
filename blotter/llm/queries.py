"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import create_local_df, spread
from blotter.llm.backoff import score_by_stupid_backoff
from blotter.llm.corpus import read_corpus_table
from blotter.llm.decontamination import flag_contaminated
from blotter.llm.embedding_dedup import find_near_duplicate_vectors
from blotter.llm.minhash import MinHashSettings, find_near_duplicates
from blotter.llm.packing import list_pieces, pack_documents
from blotter.llm.quality import score_quality
from blotter.llm.sharding import shuffle_into_shards, write_shards
from blotter.llm.token_store import write_token_store
from blotter.llm.tokenizing import Vocabulary
from blotter.llm.url_filter import ALLOW, BLOCK, filter_urls
from blotter.workspace import new_folder

PACKING_END_ID = 2
URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% three-word shingle similarity, and flag one to keep per cluster."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    return find_near_duplicates(
        documents, MinHashSettings(shingle_words=3, threshold_percent=85)
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token ids to an indexed store, then read back every row (by key where possible) and checksum its ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    store = write_token_store(
        documents,
        output or new_folder(spark, "tokens"),
        Vocabulary.load(tokenizer_file),
    )
    return store.read_back(spark).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, and list each piece with a checksum of its packed ids."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    pieces = list_pieces(
        pack_documents(documents, Vocabulary.load(tokenizer_file), PACKING_END_ID)
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or paraphrased."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on `URL_RULES` and the pages it is an alias of."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Shuffle the documents into evenly sized shards, write them, and return a summary of each written row."""
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards
    )
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return write_shards(sharded, output or new_folder(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity of at least 0.93, and flag one to keep per cluster."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text, its source, and its language within that source."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    return score_quality(documents, read_corpus_table(spark, data_dir, "labels"))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a stupid-backoff trigram model built from all other documents."""
    return score_by_stupid_backoff(read_corpus_table(spark, data_dir, "documents"))
