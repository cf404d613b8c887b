"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. All but the last filter `documents` without modifying rows.
"""

from pyspark.sql import DataFrame, SparkSession

from voltrail.llm.decontamination import drop_contaminated
from voltrail.llm.exact_dedup import drop_exact_duplicates
from voltrail.llm.jaccard import drop_near_duplicates
from voltrail.llm.packing import pack_best_fit, split_into_pieces
from voltrail.llm.queries import SEQUENCE_TOKENS, train_severity_model, word_vocabulary
from voltrail.llm.toxicity import drop_toxic
from voltrail.sources.inputs import read_with_inferred_schema
from voltrail.sources.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Null and empty texts are kept."""
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group. Rows with no words or a null ID are never grouped."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token IDs and sequence position. A null text yields only the end token."""
    packed = pack_best_fit(
        split_into_pieces(docs, word_vocabulary(), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )
    piece_columns = ("doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32")
    return packed.selectExpr(*piece_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
