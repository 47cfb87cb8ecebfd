"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ba ke di mo ru sa ne vi lo pu ga fe".split()

# Edge cases for text splitting, counting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "word",
    "I'm sure they'll say it's DON'T, isn't it?!  Two  spaces,\ttab\x0bvertical\x0cfeed\x1cseparator ",
    "no\u00a0break\u00a0 space\u2003 em\u2028 line\u0085 next\u3000 wide\u200b zero\u180e vowel\u00a0\u00a0\n\n",
    "Grüße, naïve café: İstanbul ΣΊΣΥΦΟΣ привет 你好，世界 مرحبا e\u0301 👩\u200d👩\u200d👧 \U0001f600\U0001f600",
    "a  <|endoftext|>b<|endoftext|><|endoftext|> <|endoftext| c\n\n<|endoftext|>.",
    "1234567890 3.14 ½ ٣٤ x1y2 #$%&|<>* \x00 \x7f \ufffd",
    "aaaaaaa ======= ........... abababab",
    "a" * 20_001,
]


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate synthetic text that is reproducible and varies by seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering ``EDGE_CASE_TEXTS``, a very long text, a duplicate row, and extreme, duplicate and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (2**63 - 1, generate_text(1, 60_000)),
        (-(2**63), generate_text(2, 70)),
        (100, generate_text(3, 70)),
        (100, generate_text(3, 70)),
        (101, generate_text(4, 70)),
        (101, generate_text(5, 70)),
        (None, generate_text(6, 70)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with multiple partitions."""
    return create_df(spark, rows, "doc_id bigint, text string").repartition(3)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's output or intermediate columns, plus one with a dotted name."""
    return df.withColumns(
        {name: lit("mine") for name in (*column_names, "dotted.name")}
    )
