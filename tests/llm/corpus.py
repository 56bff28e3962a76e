"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablesync.operators.skew import MIN_SPLIT_ROWS_SETTING

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\v\f",
    "x",
    "12345 !!! ...",
    "  leading and trailing  ",
    "line one\r\nline two\n\n\nline one\r\n",
    "no\u00a0break\u2003em space \u0085 next\u2028line \x1c \u3000 end",
    "e\u0301 é Å ΟΔΟΣ İstanbul ﬁ ǅ ẞ \u0301",
    "日本語のテキスト、한국어 👩‍👩‍👧‍👦 🙂",
    "It's they'RE we'll 'd ''s <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s></s><unk>",
    "nul\x00byte \x7f \ufeff \ufffd ▁marked▁▁ <0x0A>",
    "a" * 5000 + "thtionthe" * 500,
    "ab " * 3000,
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row rank key tie hash of node root first lone variant outcome digest further count n "
    "set_key class_id n_links pre_token n_words score leaks ids host slot _block a.b"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(count: int, seed: int, variety: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(variety)}" for _ in range(count)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(num_partitions)


def create_uncoalesced_session(spark: SparkSession) -> SparkSession:
    """Create a session that exposes partitioning: small groups are split, AQE coalescing is off."""
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
