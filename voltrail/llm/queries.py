"""Predefined corpus queries over a folder of Parquet tables, some with an equivalent DuckDB SQL query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.llm.decontamination import find_contamination
from voltrail.llm.exact_dedup import find_exact_duplicates
from voltrail.llm.jaccard import find_similar_documents
from voltrail.llm.licenses import scan_licenses
from voltrail.llm.main_text import extract_main_text
from voltrail.llm.packing import pack_best_fit, split_into_pieces
from voltrail.llm.quality import fit_quality, score_quality
from voltrail.llm.token_files import read_token_files, write_token_files
from voltrail.llm.tokens import ID_TYPE, Vocabulary
from voltrail.llm.toxicity import SeverityModel, fit_severity, grade_toxicity
from voltrail.sources.inputs import read_with_inferred_schema
from voltrail.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 4_096
MIN_QUALITY_SCORE = 0.3

# Hold out 20% of the documents for evaluation; no model is trained on their labels.
_IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 <=> 0"


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding those of held-out documents."""
    return read_with_inferred_schema(spark, data_dir, "labels").filter(
        f"NOT ({_IS_HELD_OUT})"
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train the severity model (harmless, mild, moderate, severe) on the binary `toxic` label."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return fit_severity(
        docs, read_training_labels(spark, data_dir), "toxic", top_grades=3
    )


def word_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used to prepare the corpus."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return scan_licenses(read_with_inferred_schema(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_with_inferred_schema(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out from training."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    scores = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, data_dir))
    )
    prediction_expr = f"int(score >= double({MIN_QUALITY_SCORE})) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", prediction_expr
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 to 3, and whether it is classified as toxic."""
    return grade_toxicity(
        read_with_inferred_schema(spark, data_dir, "documents"),
        train_severity_model(spark, data_dir),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matching item ids."""
    contamination = find_contamination(
        *(
            read_with_inferred_schema(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return find_similar_documents(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_with_inferred_schema(spark, data_dir, "documents"),
        folder,
        word_vocabulary(),
        SEQUENCE_TOKENS,
    )
    summary_exprs = (
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
    return read_token_files(spark, folder).selectExpr("doc_id", "start", *summary_exprs)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(
        read_with_inferred_schema(spark, data_dir, "documents"),
        word_vocabulary(),
        SEQUENCE_TOKENS,
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LETTER_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_LETTER_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 10) AS n,
           unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(w) > 0),
docs AS (SELECT doc_id, {_LETTER_WORDS} AS w FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS i,
           unnest([array_to_string(w[j:j + n - 1], ' ') FOR j IN range(1, len(w) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(i, i + n)) AS word FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 4, 1) + 1)]) AS shingle
    FROM docs WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = sizes.doc_id) AS n_links
FROM sizes
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
