"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.llm import curriculum, minhash, packing, thresholds
from dimledger.llm.html_text import extract_text
from dimledger.llm.repeats import RepeatIndex
from dimledger.llm.search import BlockIndex, quantize
from dimledger.llm.secret_ledger import BASE_RULES, BlobLedger
from dimledger.llm.tokens import tokenize_documents
from dimledger.llm.toxicity import ToxicityModel
from dimledger.llm.weak_labels import QualityScorer
from dimledger.sources.folders import new_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = 1, 2, 3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def plan_mixture(docs_df: DataFrame) -> curriculum.Mixture:
    """Plan a curriculum with the corpus's word count, ramping from a near-uniform mix toward higher-weight sources."""
    return curriculum.plan_curriculum(
        docs_df, curriculum.build_ramped_schedules(docs_df, SOURCE_WEIGHTS)
    )


def create_ledger(spark: SparkSession) -> BlobLedger:
    """Create an empty ledger in the shared folder. A recurring job would use a fixed location instead."""
    return BlobLedger(spark, new_work_folder(spark, "secret-ledger").uri)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose toxicity labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, excluding the held-out labels."""
    return ToxicityModel.fit(docs_df, labels_df.filter(~is_held_out()))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the curriculum."""
    usage_df = plan_mixture(read(spark, data_dir, "documents")).usage()
    return usage_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "n_draws",
        "first_position",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return extract_text(read(spark, data_dir, "pages"), carry=["page_id", "url"])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 2048-token sequences, with a checksum of its token ids."""
    chunks_df = tokenize_documents(
        read(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return minhash.near_duplicates(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of at least 50 bytes that occur in an earlier one."""
    deduplicated_df = RepeatIndex.build(
        read(spark, data_dir, "documents")
    ).deduplicated()
    n_removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        n_removed,
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules, and spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned_df = create_ledger(spark).scan(read(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and its quality verdict under the thresholds certified for its language."""
    positive_labels_df = read(spark, data_dir, "labels").filter("quality = 1")
    verdicts_df = thresholds.screen_documents(
        read(spark, data_dir, "documents"), positive_labels_df
    ).verdicts
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return verdicts_df.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    docs_df = read(spark, data_dir, "documents")
    scored_df = fit_toxicity(docs_df, read(spark, data_dir, "labels")).score(docs_df)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbors of every 100th embedding, quantizing components in steps of 1/1024."""
    vectors_df = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return BlockIndex.build(vectors_df).top_k(
        vectors_df.filter(F.col("vec_id") % 100 == 0), k=10
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag from a model trained only on heuristic labels."""
    docs_df = read(spark, data_dir, "documents")
    return QualityScorer.fit(docs_df).score(docs_df)
