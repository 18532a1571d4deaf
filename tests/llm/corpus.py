"""Synthetic corpus builders and brute-force reference implementations for the operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.support import get_sample_data_dir

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    """anchor component_id copies count decoded draw fingerprint group host id key kept
    lang_pred licenses n_links node pii_spans place point root row rows score section size terms
    token_ids tokens turns unit vector weight a.b""".split()
)

_SYLLABLES = {
    "aa": "ka ki ku ma mi na ra ta to".split(),
    "bb": "sch ung ei ver ch ö ß en".split(),
    "cc": "ção lh ão de os nh que é".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language; short words are far more frequent than long ones."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], [3, 3, 2, 1], k=num_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=length)) for length in lengths
    )


EDGE_CASE_DOCUMENTS = [
    *(
        (n, generate_text(n, 30 + n, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*_SYLLABLES] * 8)
    ),
    (-5, generate_text(3, 33), "aa", "s0"),
    (30, None, "aa", "s0"),
    (31, "", None, None),
    (32, " \t\r\n", "bb", "s1"),
    (33, "12 + 34 = 46", "bb", "É"),
    (34, "Ka", None, "s2"),
    (35, "İstanbul ΟΔΟΣ 漢字 😀 é a\xa0b \x00 x\x0by\x1cz", None, None),
    (36, generate_text(99, 80_000, "cc"), "cc", "s3"),
    *[(37, generate_text(37, 50, "bb"), "bb", "s1")] * 2,
    (None, generate_text(38, 40), "aa", "s2"),
    (None, None, None, None),
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`, with an extra column for each of `COLLIDING_COLUMN_NAMES`."""
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = (F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    return spark.createDataFrame(arrow_table).select("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame; trailing columns omitted from a row are null."""
    return table(spark, DOCUMENT_COLUMNS, rows)


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{get_sample_data_dir(scale)}/{name}.parquet").to_pylist()


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components with a simple union-find."""
    parent = {id_: id_ for id_ in ids}

    def find(id_: int) -> int:
        while parent[id_] != id_:
            parent[id_] = id_ = parent[parent[id_]]
        return id_

    for left, right in edges:
        low, high = sorted([find(left), find(right)])
        parent[high] = low
    return {id_: find(id_) for id_ in parent}
