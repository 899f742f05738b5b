"""Four-stage pipeline from raw documents to token ids, checkpointed to Parquet after each stage.

Every stage takes `(spark, docs, sf_dir)`: the session, the previous stage's output, and the data
directory. The first three filter `docs` and preserve all of its columns. All stages process the
full text and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import byte_bpe, decontamination, language_mixture, near_duplicates
from staylens.llm.queries import byte_vocabulary, read_table
from staylens.sources.scratch import IterationCheckpointer, temporary_tables

# Minimum score (dominant language proportion times confidence) required to keep a document.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or no dominant language, using a model trained on labelled rows.

    Null and empty texts are dropped. A null `lang` only excludes a row from training. If no row
    is labelled, every text containing a letter is kept. Duplicate rows are preserved.
    """
    model = language_mixture.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    packed_df = docs.select("text", F.struct("*").dropFields("text").alias("others"))
    scored_df = language_mixture.identify_languages(
        packed_df, model, keep=packed_df.columns
    )
    filtered_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        "text", "others.*"
    )
    return filtered_df.select(*[f"`{name}`" for name in docs.columns])


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster.

    Identical rows collapse to one, null and empty texts count as duplicates, and null ids sort last.
    """
    return near_duplicates.drop_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Null and empty texts count as uncontaminated. Uncontaminated duplicate rows are preserved.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, BPE `token_ids`, token count and lossless round-trip flag.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    hashed_df = docs.select(
        "doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest")
    )
    tokens_df = byte_bpe.encode(
        hashed_df,
        byte_vocabulary(),
        offsets=False,
        round_trip=True,
        keep=["doc_id", "digest"],
    )
    return tokens_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.md5("decoded_bytes") == F.col("digest")).alias("is_lossless"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, deleting each checkpoint once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in PIPELINE_STAGES:
        with temporary_tables():
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
