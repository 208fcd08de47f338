"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. Its output is
written as Parquet to the shared directory and read back as the next stage's `docs`. Every stage except the
last preserves the input columns, including extra columns with arbitrary names.

All stages process texts without truncation and return an empty output for an empty input.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.llm.minhash import drop_near_duplicates
from dimledger.llm.packing import pack
from dimledger.llm.queries import (
    fit_toxicity,
    create_ledger,
    plan_mixture,
    read,
    get_tokenizer_path,
)
from dimledger.llm.tokens import tokenize_documents
from dimledger.llm.work import Workspace, passing_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop documents that score 0.5 or higher.

    The score depends only on the text, so duplicate rows get the same result. Null text is scored as empty.
    """
    return fit_toxicity(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Texts that are null or have no words are never treated as duplicates. Rows with a null id are dropped,
    and rows that share an id are deduplicated by keeping the greatest text in sort order.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. All rows are kept, including duplicates.

    Rows without secrets, such as those with null or empty text, pass through unchanged.
    """
    return create_ledger(spark).redact(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents sampled by the curriculum in training order, one row per draw, with their original ids.

    Null is a valid source. Rows with a null id or no words are never sampled, rows are deduplicated by id,
    and ties in scheduled time are broken by ascending id.
    """
    return plan_mixture(docs).training_stream()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks of token ids and assign each chunk a position in a 2048-token sequence.

    Sequence ids follow input file order, pool by pool. `packing.assemble_sequences` concatenates the chunks.
    Null or empty text yields only the end token. Duplicate rows and rows with a null id are packed as
    usual, and chunks of equal length are placed in input order.
    """
    input_order = F.struct(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row")
    ).alias("place")
    chunks = tokenize_documents(
        docs.select("doc_id", "text", input_order),
        get_tokenizer_path(),
        carry=["doc_id", "place"],
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")), order=["place"]).drop(
        "place"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read(spark, sf_dir, "documents")
    previous_workspace = nullcontext()
    for name, stage in STAGES:
        workspace = Workspace(spark, f"corpus-after-{name}")
        with previous_workspace, passing_tables():
            docs = workspace.save(stage(spark, docs, sf_dir))
        previous_workspace = workspace
    return docs
