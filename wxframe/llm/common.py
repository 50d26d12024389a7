"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.session import new_location

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"

# Documents are learnt from unless their fold is the held-out one.
FOLDS = 3
HELD_OUT_FOLD = 1


class Memo(dict):
    """A bounded cache: ``memo[key]`` computes a missing value and keeps it.

    Two generations of at most ``limit`` entries each are held, so entries in
    use survive when the older generation is dropped.
    """

    def __init__(self, compute: Callable, limit: int = 1 << 18):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key: Hashable):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self.keep_all([(key, value)])
        return value

    def keep_all(self, items: Iterable[tuple[Hashable, object]]) -> None:
        """Keep values, also such as were computed elsewhere."""
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self.update(items)


def written(df: DataFrame, kind: str) -> DataFrame:
    """The rows of ``df``, stored once in the cluster's shared folder.

    Later uses read the files instead of computing the rows again, also after
    an executor is lost.
    """
    path = new_location(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used.

    The optimizer would otherwise copy the expression into every use, also
    into lambdas that run for each element of an array.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def row_key(df: DataFrame, prefix: str) -> tuple[DataFrame, list[str]]:
    """Add two never-NULL columns that identify a document by id and text.

    Repeated rows of one document share the key. Two independent hashes (96
    bits) keep different documents apart at any realistic size.
    """
    names = [f"{prefix}_a", f"{prefix}_b"]
    cols = [F.col("doc_id"), F.col("text")]
    return df.withColumns({names[0]: F.xxhash64(*cols), names[1]: F.hash(*cols)}), names


def fold(doc_id: Column) -> Column:
    """Fold 0 to 2 of a document; fold 1 is held out from learning."""
    return F.crc32(doc_id.cast("string")) % FOLDS


def held_out(doc_id: Column) -> Column:
    """Whether labels of the document must not be learnt (NULL ids: false)."""
    return F.coalesce(fold(doc_id) == HELD_OUT_FOLD, F.lit(False))


def hashed_sample(rows: DataFrame, limit: int, *ties: str) -> DataFrame:
    """At most ``limit`` rows, those whose doc_id has the smallest hash.

    Spark sends ``limit`` rows of every partition to one task. Rows above a bound
    that leaves about twice the limit are dropped first, so that this task gets no
    more as the table grows.
    """
    place = F.xxhash64("doc_id")
    total = rows.count()
    if total > 2 * limit:
        rows = rows.where(place < (2 * limit << 64) // total - (1 << 63))
    return rows.orderBy(place, *ties).limit(limit)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Columns text and label of at most ``limit`` rows that may be learnt from.

    The rows with the smallest id hashes are taken, so the choice does not
    depend on partitioning. Their ids, bounded by ``limit``, are broadcast.
    """
    chosen = hashed_sample(
        labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull()
                     & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("double").alias("label")), limit, "doc_id", "label")
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))
