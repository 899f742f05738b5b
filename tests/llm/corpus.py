"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Syllables of three synthetic languages.
SYLLABLES = {
    "north": "th ing er sh ou wh ble nd ly ea".split(),
    "south": "ción ado que ñ rr ía os mente ga ue".split(),
    "east": "ко ст ни ра вы же ль по ть да".split(),
}


def generate_words(seed: int, num_words: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    return " ".join(generate_words(seed, num_words, language))


def make_documents_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return table(spark, DOCUMENTS_SCHEMA, records)


def pages(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a pages DataFrame from (page_id, url, html) tuples."""
    return table(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, records
    )


def make_edge_case_records() -> list[tuple]:
    """Return records with nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(4, 30)),
        (4, generate_text(4, 30)),
        (5, generate_text(5, 30)),
        (5, generate_text(6, 30)),
        (None, generate_text(7, 30)),
        (8, generate_text(8, 30_000)),
        (9, "x" * 3_000),
        (-(2**63), "日本語 😀 \x00 <|endoftext|>"),
        (2**63 - 1, "12 + 3"),
    ]


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *[f"'clash' AS `{name}`" for name in names])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate texts with similarities near 0.8: one large cluster, chains and exact duplicates."""
    rng, texts = random.Random(11), []
    for cluster_id, size in enumerate([70, 25, 12, 6, 3, 2, 2, 1, 1]):
        variants = [generate_words(1000 + cluster_id, 160)]
        while len(variants) < size:
            variant = list(
                rng.choice([variants[0], rng.choice(variants), variants[-1]])
            )
            for _ in range(rng.randrange(6)):
                variant[rng.randrange(len(variant))] = generate_words(
                    rng.getrandbits(30), 1
                )[0]
            variants.append(variant)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(1000), len(texts)), texts))


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
