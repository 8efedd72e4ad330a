"""Small synthetic text corpora for tests."""

import math
import random
from collections.abc import Hashable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from tests.builders import make_df, write_file

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi nu ré sa ti vo ßu ñe zy bo".split()
# A made-up insult, benchmark question and credential.
INSULT = "grubwort"
QUESTION = "which of these rivers flows north through the desert and ends in a salty inland lake"
SECRET = "0123456789abcdef01234567"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc row origin size rows copies bag bucket kept class_id key at tokens template data owner
    digest score secrets host path rule verdict page payload sha1 point position clean _salt
""".split()


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, including a map that cannot be hashed or compared."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"fields": create_map(lit("a"), lit(1))})


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a `DOCUMENT_SCHEMA` DataFrame plus conflicting columns. Rows may omit trailing fields."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(num_partitions)
    )


def write_corpus(folder: Path, empty: bool = False) -> str:
    """Write all corpus tables to a dataset folder, with nulls, duplicates and other edge cases."""
    texts = [
        random_text(100 + n, 20 + n % 50) + f" {INSULT}" * (n % 6 == 0)
        for n in range(300)
    ]
    texts += [
        None,
        "",
        " \n",
        texts[49],
        f"{texts[47]} {QUESTION}",
        f"🙂 Token: '{SECRET}'",
    ]
    sources = ["hot", "hot", "hot", "Z", "a", "é", "", None]
    urls = [
        "HTTP://A.Example.net/en/?x",
        "x://example.com/de/",
        "http://a.org/fr",
        "net/",
        None,
    ]
    htmls = [None, "", "<p>é</p>", "<p>é</p>", "\r\n\r\n", *texts[:6]]
    vectors = [[math.cos(n / 3), math.sin(n / 3)] for n in (0, 1, 2, 2, 6, 7, 12)]
    vectors += [None, [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(n, text, None, sources[n % 8]) for n, text in enumerate(texts)],
        ),
        "labels": (
            "doc_id bigint, toxic int",
            [(n, int(n % 6 == 0)) for n in range(300)],
        ),
        "benchmark": ("item_id bigint, text string", [(1, QUESTION), (2, None)]),
        "pages": (
            "page_id bigint, url string, html string",
            zip(range(11), urls * 3, htmls),
        ),
        "embeddings": ("vec_id bigint, embedding array<float>", enumerate(vectors)),
    }
    for name, (schema, rows) in tables.items():
        write_file(
            folder / f"{name}.parquet",
            StructType.fromDDL(schema),
            [] if empty else rows,
        )
    return str(folder)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components
