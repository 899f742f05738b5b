"""Tests that packing is idempotent under task retries, since its tasks write files directly."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from pyspark import TaskContext

from staylens.llm import packing
from staylens.llm.byte_bpe import ByteBpe
from staylens.session import build_session
from tests.llm.corpus import make_documents_df, generate_text


class FailingVocabulary:
    """Vocabulary wrapper that fails a task's first attempt after it has written shards."""

    def __init__(self, vocabulary: ByteBpe, folder: Path):
        self.vocabulary, self.folder = vocabulary, folder

    def encode(self, texts):
        if TaskContext.get().attemptNumber() == 0 and any(self.folder.glob("*.npy")):
            (self.folder / "failed").touch()
            raise RuntimeError("A failure made up for this test")
        return self.vocabulary.encode(texts)


def pack_without_and_with_a_failure(root: Path) -> tuple[list, list]:
    """Return the (shard, sequence hash) pairs from a baseline run and a retried run.

    Uses a dedicated Spark session because the shared one does not retry tasks.
    """
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[2]),
    }
    spark = build_session("local[2,2]", spark_conf)
    base_df = make_documents_df(
        spark, [(n, generate_text(n, 20 + n)) for n in range(100)]
    ).coalesce(1)
    documents_df = base_df.selectExpr("doc_id", "repeat(text, 200) AS text")

    def pack_and_hash(vocabulary, output_dir: Path) -> list[tuple]:
        config = packing.PackingConfig(end_id=256, shard_tokens=1 << 20)
        packing.write_packed(documents_df, config, str(output_dir), vocabulary)
        stored_df = packing.read_packed(spark, str(output_dir))
        return sorted(
            map(tuple, stored_df.selectExpr("shard", "xxhash64(*)").collect())
        )

    with spark:
        byte_vocab = ByteBpe({bytes([byte]): byte for byte in range(256)})
        failing_vocab = FailingVocabulary(byte_vocab, root / "retried")
        return pack_and_hash(byte_vocab, root / "calm"), pack_and_hash(
            failing_vocab, failing_vocab.folder
        )


def test_task_retry_after_partial_write_is_idempotent(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        baseline, retried = pool.submit(
            pack_without_and_with_a_failure, tmp_path
        ).result()
    assert (tmp_path / "retried" / "failed").exists()
    assert retried == baseline and len({shard for shard, _ in baseline}) > 6
