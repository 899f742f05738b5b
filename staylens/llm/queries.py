"""Corpus operators with production settings, each exposed as a function of `(spark, data_dir)`."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    byte_bpe,
    decontamination,
    language_mixture,
    lattice_scoring,
    near_duplicates,
    packing,
    site_templates,
    spot_signatures,
    token_counts,
    url_filter,
)
from staylens.llm.rank_bpe import RankBpe
from staylens.llm.vocabularies import read_pieces, get_tokenizer_path
from staylens.sources import files
from staylens.sources.scratch import create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(
        files.require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")
    )


@cache
def byte_vocabulary() -> byte_bpe.ByteBpe:
    """Load the byte-level BPE vocabulary from TOKENIZER_DIR."""
    return byte_bpe.ByteBpe.from_rank_file(get_tokenizer_path(BYTE_BPE_FILE))


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of `num_folds` deterministic folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write NumPy shards and read them back."""
    tokenizer = RankBpe.from_rank_file(get_tokenizer_path(BYTE_BPE_FILE))
    documents = read_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark, "packed")
    packing.write_packed(
        documents, packing.PackingConfig(end_id=tokenizer.size), folder, tokenizer
    )
    return packing.read_packed(spark, folder)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    chars_covered = F.coalesce(
        F.try_element_at("token_ends", F.lit(-1)), F.lit(0)
    ).cast("bigint")
    return byte_bpe.encode(documents, byte_vocabulary(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        chars_covered.alias("chars_covered"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents at a weighted Jaccard threshold of 0.8."""
    return near_duplicates.assign_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's subword lattice likelihood, training weights on four of five folds."""
    model = lattice_scoring.UnigramModel.from_pieces(
        read_pieces(get_tokenizer_path(PIECES_FILE))
    )
    documents = read_table(spark, data_dir, "documents")
    return lattice_scoring.score_documents(documents, model, held_out(5))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages and their proportions, training on two of three folds."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(3)
    )
    model = language_mixture.train(documents.filter(~F.col("held_out")))
    return language_mixture.identify_languages(
        documents, model, keep=["doc_id", "held_out"]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on the rule matching its URL or an alias."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = spark.range(1).select(F.inline(rule_array)).toDF("verdict", "host", "path")
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find benchmark items with at least 80% of their 5-word shingles in it."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(documents, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return site_templates.extract_text(read_table(spark, data_dir, "pages"))


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by their spot signatures at a Jaccard threshold of 0.8."""
    return spot_signatures.assign_match_classes(
        read_table(spark, data_dir, "documents")
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    automaton = token_counts.LongestMatchAutomaton.from_sentencepiece(
        get_tokenizer_path(PIECES_FILE)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), automaton
    )
