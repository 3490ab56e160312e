"""From raw documents to training shards.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``. All but the last
return the columns of documents: doc_id, text, lang, source, n_chars.

Stages remove rows one by one, whatever their doc_id: of equal texts one stays also
where doc_ids are null or shared. Empty tables pass all stages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyranges.llm.decontamination import contained_items
from keyranges.llm.mixing import mixed_documents
from keyranges.llm.queries import held_out
from keyranges.llm.sharding import shard_documents
from keyranges.llm.simhash import near_duplicate_groups
from keyranges.llm.storage import kept, small
from keyranges.llm.toxicity import toxicity, train_classifier

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def numbered(docs: DataFrame) -> DataFrame:
    """The columns of documents, with each row's own number as doc_id and the given one as ``given_id``.

    Rows are numbered by their place in the table's files, so every read gives the
    same numbers. A table that does not come from files is written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = kept(docs, "documents")
    rows = docs.select(*COLUMNS, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.select("_file").distinct().withColumn("_place", F.row_number().over(Window.orderBy("_file")).cast("long"))
    return (rows.join(F.broadcast(files), "_file").withColumnRenamed("doc_id", "given_id")
            .select((F.shiftleft("_place", 40) + F.col("_row")).alias("doc_id"), "given_id", *COLUMNS[1:]))


def without(rows: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The rows of ``numbered`` documents whose number is not in ``rejected``, with their given doc_id."""
    left = rows.join(small(kept(rejected.select("doc_id").distinct(), name)), "doc_id", "left_anti")
    return left.select(F.col("given_id").alias("doc_id"), *COLUMNS[1:])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    model = train_classifier(docs, labels)
    return docs.select(*COLUMNS).where(toxicity(model, F.col("text")) < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the first in the table."""
    rows = numbered(docs)
    groups = near_duplicate_groups(rows, width=3, max_distance=3)
    return without(rows, groups.where("doc_id <> component_id"), "copies-dropped")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = numbered(docs)
    return without(rows, contained_items(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet")), "contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts of a mix in which the sources weigh 1, 2, 3 in turn."""
    return mixed_documents(docs).select(*COLUMNS)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All texts with their place in 24 shards of near equal bytes."""
    return shard_documents(docs, n_shards=24, carry=COLUMNS[1:])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
