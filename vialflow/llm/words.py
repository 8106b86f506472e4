"""Word columns shared by the operators that look for known passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# A table up to this estimated size is sent to every executor; a larger one is
# joined by shuffle.
BROADCAST_BYTES = 100_000_000
# Bytes that a row takes in a hash table besides its columns.
ROW_BYTES = 32


# Scripts written without blanks between words; each of their letters is a word.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
# The script of a letter is slow to look up, so it's asked last. Texts are lower-case.
WORD = rf"[a-z0-9[\p{{L}}\p{{N}}&&[^{UNSPACED}]]]+|[\p{{L}}&&[{UNSPACED}]]"


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits, and single letters of scripts without
    blanks; NULL and empty texts have none."""
    lowered = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def with_positions(df: DataFrame, words: str, span: int) -> DataFrame:
    """One row per position ``at`` (from 0) where ``span`` words of the column
    ``words`` begin."""
    last = F.size(words) - span
    return df.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))


def hash_at(words: str, offsets: list[int], mark: int) -> Column:
    """Hash of the words at ``at`` plus each offset; ``mark`` tells hash families apart."""
    return F.xxhash64(F.lit(mark), *[F.get(words, F.col("at") + k) for k in offsets])


def bytes_of(df: DataFrame) -> int:
    """Estimated size of ``df`` in a hash table. Columns are numbers, strings or
    arrays of strings."""
    size = F.lit(ROW_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            held = F.octet_length(F.array_join(field.name, "")) + 16 * F.size(field.name)
        elif isinstance(field.dataType, StringType):
            held = F.octet_length(field.name)
        else:
            continue
        size += F.coalesce(held, F.lit(0))
    return df.agg(F.sum(size)).first()[0] or 0


def small_enough_to_broadcast(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its size is within the bound."""
    return F.broadcast(df) if bytes_of(df) <= BROADCAST_BYTES else df
